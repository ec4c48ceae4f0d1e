"""Jobs that encode and summarize the product and store dimension tables."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from demandcast.operators import encoding
from demandcast.sources.csv_files import (
    read_csv_inferred,
    read_indicator_csv,
    write_csv,
)
from demandcast.sources.tables import TableCatalog
from demandcast.workspace import checkpoint, resolve_output_path


def label_encode_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode the family column and write the products table as CSV."""
    path = resolve_output_path(spark, output_dir, "coded_products")
    return _label_encode_as_csv(
        TableCatalog(spark, data_dir)["products"], encoding.CODED_PRODUCT_COLUMNS, path
    )


def label_encode_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode city, state and type independently and write the stores table as CSV."""
    path = resolve_output_path(spark, output_dir, "coded_stores")
    return _label_encode_as_csv(
        TableCatalog(spark, data_dir)["stores"], encoding.CODED_STORE_COLUMNS, path
    )


def one_hot_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write products as CSV with family and class one-hot encoded, and return the active indicators."""
    products_df = TableCatalog(spark, data_dir)["products"].withColumn(
        "perishable", col("perishable") == 1
    )
    path = resolve_output_path(spark, output_dir, "one_hot_products")
    sparse_df = _one_hot_as_csv(
        products_df,
        "item_nbr",
        encoding.PRODUCT_INDICATORS,
        path,
        own_flags=["perishable"],
    )
    return sparse_df.select(
        "item_nbr", "indicator", "position", "width", col("perishable").cast("int")
    )


def one_hot_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write stores as CSV with city, type and cluster one-hot encoded, and return the active indicators."""
    path = resolve_output_path(spark, output_dir, "one_hot_stores")
    return _one_hot_as_csv(
        TableCatalog(spark, data_dir)["stores"],
        "store_nbr",
        encoding.STORE_INDICATORS,
        path,
    )


def perishable_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count perishable and non-perishable items per family."""
    is_perishable = col("perishable") == 1
    by_family = (
        TableCatalog(spark, data_dir)["products"]
        .dropna(subset="family")
        .groupBy("family")
    )
    return by_family.agg(
        count_if(is_perishable).alias("n_perishable"),
        count_if(~is_perishable).alias("n_not_perishable"),
    )


def _label_encode_as_csv(df: DataFrame, columns: Sequence[str], path: str) -> DataFrame:
    """Write ``df`` to ``<path>/plain``, read it back, and write it label-encoded to ``<path>/coded``."""
    plain_path = posixpath.join(path, "plain")
    write_csv(df, plain_path)
    inferred_df = read_csv_inferred(df.sparkSession, plain_path, text_columns=columns)
    # Schema inference picks the narrowest type that fits the data, so cast back to keep the output schema stable.
    typed_df = inferred_df.select(
        *(col(name).cast(data_type) for name, data_type in df.dtypes)
    )
    encoded_df = checkpoint(encoding.label_encode(typed_df, columns))
    write_csv(encoded_df, posixpath.join(path, "coded"))
    return encoded_df


def _one_hot_as_csv(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    path: str,
    own_flags: Sequence[str] = (),
) -> DataFrame:
    indicators = encoding.levels(df, columns)
    passthrough_cols = [key, *own_flags]
    write_csv(encoding.one_hot(df, indicators, passthrough_cols), path)
    return encoding.one_hot_to_sparse(
        read_indicator_csv(df.sparkSession, path, key), indicators, passthrough_cols
    )
