"""Row-level assertions that run inside the query plan, without an extra scan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import raise_error, when


def require(condition: Column, message: Column) -> Column:
    """Return a predicate that is true where ``condition`` holds and otherwise fails the job with ``message``."""
    return when(condition, True).otherwise(raise_error(message))
