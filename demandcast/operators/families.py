"""Daily sales totals by item family: full and incremental aggregation, pivoting and correlation."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    explode,
    lit,
    map_from_arrays,
    regr_sxx,
    regr_sxy,
    regr_syy,
    shiftright,
    signum,
    sqrt,
    trunc,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from demandcast.functions.arrays import array_literal
from demandcast.operators.encoding import CategoryLevel
from demandcast.operators.grid import TradingDays
from demandcast.operators.running import RunningAggregate
from demandcast.periods import Period
from demandcast.sources.schemas import CELL_KEY
from demandcast.sources.stored_table import VersionedTable
from demandcast.workspace import checkpoint, map_concurrently, run_concurrently


def deduplicate_cells(sales: DataFrame) -> DataFrame:
    """Deduplicate sales on ``CELL_KEY``, returning the key columns and ``unit_sales``."""
    return sales.select(*CELL_KEY, "unit_sales").dropDuplicates(CELL_KEY)


def family_totals(cells: DataFrame, products: DataFrame) -> DataFrame:
    """Sum unit sales by date and family, including returns.

    Items without a family are grouped under null so their dates are preserved.
    """
    return sum_totals(
        cells.join(products.select("item_nbr", "family"), "item_nbr", "left")
    )


def sum_totals(totals: DataFrame) -> DataFrame:
    """Sum ``unit_sales`` by date and family."""
    return totals.groupBy("date", "family").agg(F.sum("unit_sales").alias("unit_sales"))


def fill_totals(totals: DataFrame, products: DataFrame) -> DataFrame:
    """Return a total for each date in ``totals`` and each family in ``products``, filling gaps with 0."""
    has_family = col("family").isNotNull()
    trading_day = explode(TradingDays.of(totals).as_array())
    zeros_df = (
        products.select("family")
        .filter(has_family)
        .distinct()
        .withColumns({"date": trading_day, "unit_sales": lit(0.0)})
    )
    return sum_totals(totals.filter(has_family).unionByName(zeros_df))


def pivot_totals(totals: DataFrame, families: Sequence[CategoryLevel]) -> DataFrame:
    """Pivot ``totals`` to one row per date and one column per family, filling gaps with 0."""
    names = [family.wide_name for family in families]
    name_map = map_from_arrays(
        array_literal((f.value for f in families), "string"),
        array_literal(names, "string"),
    )
    labelled_df = totals.withColumn("wide_name", try_element_at(name_map, "family"))
    return (
        labelled_df.groupBy("date")
        .pivot("wide_name", names)
        .sum("unit_sales")
        .fillna(0.0)
    )


def correlate_families(totals: DataFrame) -> DataFrame:
    """Compute ``n_days`` and the Pearson ``correlation`` for each pair of families.

    Expects zero-filled totals. The correlation is null if either series is constant.
    """
    a, b = (
        totals.select(
            "date", col("family").alias(f"family_{s}"), col("unit_sales").alias(s)
        )
        for s in "ab"
    )
    denominator = sqrt(regr_sxx("a", "b")) * sqrt(regr_syy("a", "b"))
    has_variance = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    coefficient = when(has_variance, try_divide(regr_sxy("a", "b"), denominator))
    clipped = when(F.abs(coefficient) > 1, signum(coefficient)).otherwise(coefficient)
    pairs = a.join(b, "date").groupBy("family_a", "family_b")
    return pairs.agg(count("*").alias("n_days"), clipped.alias("correlation"))


def refresh_totals(
    table: VersionedTable,
    read_sales: Callable[[Period | None], DataFrame],
    products: DataFrame,
) -> DataFrame:
    """Incrementally refresh the stored totals by quarter and return them zero-filled.

    Each commit replaces one quarter and records a checksum of its source sales and item families, so a rerun
    or resumed run recomputes only the quarters whose input changed. Quarters are aggregated concurrently.
    """
    spark = products.sparkSession
    quarter = trunc("date", "quarter").cast("string")
    quarter_stats = (
        read_sales(None)
        .groupBy(quarter)
        .agg(F.min("date"), F.max("date"), _checksum(*CELL_KEY, "unit_sales"))
    )
    family_checksum_df = products.agg(_checksum("item_nbr", "family"))
    quarter_stats, [family_checksum] = run_concurrently(
        spark, quarter_stats.collect, family_checksum_df.first
    )
    periods = {name: Period(first, last) for name, first, last, _ in quarter_stats}
    source_checksums = {
        name: f"sales {checksum}, families {family_checksum}"
        for name, _, _, checksum in quarter_stats
    }

    stored_checksums = table.version().notes.get("quarters")
    committed = {
        name: checksum
        for name, checksum in (stored_checksums or {}).items()
        if name in source_checksums
    }
    if (
        stored_checksums is None
        and not source_checksums
        or stored_checksums
        and stored_checksums != committed
    ):
        empty_df = family_totals(read_sales(None).limit(0), products)
        table.replace(
            table.including(empty_df).filter(quarter.isin(list(committed))),
            quarters=committed,
        )
    commit_lock = threading.Lock()

    def refresh_quarter(name: str) -> None:
        totals = checkpoint(
            family_totals(deduplicate_cells(read_sales(periods[name])), products)
        )
        with commit_lock:
            merged_df = (
                totals.unionByName(table.read().filter(quarter != name))
                if table.exists()
                else totals
            )
            table.replace(
                merged_df.hint("rebalance"),
                quarters=committed | {name: source_checksums[name]},
            )
            committed[name] = source_checksums[name]

    map_concurrently(
        spark,
        refresh_quarter,
        [
            name
            for name in sorted(source_checksums)
            if committed.get(name) != source_checksums[name]
        ],
    )
    return fill_totals(table.read(), products)


def _checksum(*columns: str) -> Column:
    """Build a checksum from the row count and the XOR and sum of row hashes. With XOR alone, duplicates cancel out."""
    row_hash = xxhash64(*columns)
    return concat_ws(
        "/", count("*"), bit_xor(row_hash), F.sum(shiftright(row_hash, 40))
    )


class RunningTotals(RunningAggregate):
    """Incremental family totals in ``<path>/totals``. Each cell keeps the family its item had at aggregation time."""

    def __init__(self, path: str, products: DataFrame):
        super().__init__(products.sparkSession, path, "totals")
        self._products = products

    def summarise(self, cells: DataFrame) -> DataFrame:
        return family_totals(cells, self._products)

    def combine(self, summaries: DataFrame) -> DataFrame:
        return sum_totals(summaries)

    def read(self) -> DataFrame:
        """Return the zero-filled totals of all merged batches."""
        return fill_totals(super().read(), self._products)
