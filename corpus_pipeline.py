"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcast.llm import recipe

STAGES = [
    ("toxicity", recipe.remove_toxic),
    ("line_dedup", recipe.remove_repeated_lines),
    ("near_dedup", recipe.remove_near_duplicates),
    ("mixing", recipe.mix),
    ("packing", recipe.pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output table is written under ``output_dir``.
    """
    return recipe.run_stages(spark, sf_dir, STAGES, output_dir)
