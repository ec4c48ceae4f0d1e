"""SparkSession setup for jobs launched from the command line."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Jobs run unattended, so the Spark UI is disabled. DataFrame debugging is also off: capturing the Python
# call site costs several JVM calls per expression, which adds up on a wide feature table.
_FIXED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Sales compress to a few bytes per row, so even a file of a few megabytes is worth splitting across tasks.
_DEFAULT_SETTINGS = {"spark.sql.files.openCostInBytes": "512k"}


def get_or_create_session(builder: SparkSession.Builder) -> SparkSession:
    """Get or create a session from ``builder``. Submitted tuning settings take precedence over the defaults."""
    spark = builder.config(map=_FIXED_SETTINGS).getOrCreate()
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
