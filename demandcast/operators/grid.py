"""Densify sales by filling in the missing days.

Sales are sparse: a (date, store, item) cell with no row has zero sales. The dense grid is many times
larger, so it is never joined or shuffled here. The recorded rows are shuffled once into one array per
store-item pair, and the missing cells are generated when that array is read.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    datediff,
    explode,
    flatten,
    format_string,
    get,
    lit,
    nullifzero,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from demandcast.functions.arrays import array_literal
from demandcast.functions.checks import require
from demandcast.periods import Period
from demandcast.sources.schemas import PAIR_KEY, SALES_COLUMNS

SPAN_TYPE = "struct<start: int, length: int>"
# Also bounds the fan-out when a task explodes each item into store-item pairs.
MAX_LISTED_STORES = 256
_TILES_PER_SIDE = 64
# A mistyped year can make the date range span centuries. Above this limit, search the days instead of indexing them.
_MAX_INDEXED_DAYS = 20_000


@dataclass(frozen=True)
class TradingDays:
    """The time axis of every series: the dates with at least one sales row, in ascending order.

    There is at most one entry per calendar day, regardless of the number of sales rows.
    """

    days: tuple[date, ...]

    @classmethod
    def of(cls, sales: DataFrame) -> TradingDays:
        """Collect the trading days with one scan of the date column."""
        return cls(
            tuple(sorted(row.date for row in sales.select("date").distinct().collect()))
        )

    def within(self, period: Period) -> TradingDays:
        """Return the trading days within ``period``."""
        return TradingDays(
            self.days[
                bisect_left(self.days, period.first) : bisect_right(
                    self.days, period.last
                )
            ]
        )

    def as_array(self) -> Column:
        """Return the trading days as an array literal."""
        return array_literal(self.days, "date")

    def span(self, period: Period) -> dict[str, int]:
        """Return the zero-based ``start`` position and ``length`` of ``period`` on the time axis."""
        start = bisect_left(self.days, period.first)
        return {
            "start": start,
            "length": max(bisect_right(self.days, period.last) - start, 0),
        }

    def position(self, day: Column) -> Column:
        """Return the zero-based position of a date on the time axis, or null if it is not a trading day."""
        if not self.days:
            return lit(None).cast("int")
        first_day = self.days[0]
        if (self.days[-1] - first_day).days > _MAX_INDEXED_DAYS:
            return (nullifzero(array_position(self.as_array(), day)) - 1).cast("int")
        position_by_offset = {
            (trading_day - first_day).days: position
            for position, trading_day in enumerate(self.days)
        }
        positions = array_literal(
            map(position_by_offset.get, range(max(position_by_offset) + 1)), "int"
        )
        return get(positions, datediff(day, lit(first_day)))


def grid_pairs(
    sales: DataFrame, max_listed_stores: int = MAX_LISTED_STORES
) -> DataFrame:
    """Return the Cartesian product of the distinct stores and items in ``sales``.

    Items stay distributed. Up to ``max_listed_stores`` stores are inlined in the plan as an array literal.
    Above that, stores and items are joined in hash-bucketed tiles so no task holds all of either side.
    """
    items = sales.select("item_nbr").distinct()
    stores = sales.select("store_nbr").distinct()
    store_ids = [row.store_nbr for row in stores.limit(max_listed_stores + 1).collect()]
    if len(store_ids) <= max_listed_stores:
        return items.select(
            explode(array_literal(sorted(store_ids), "bigint")).alias("store_nbr"),
            "item_nbr",
        )
    join_keys = ["store_tile", "item_tile"]

    def replicate_to_tiles(
        keys_df: DataFrame, bucket_col: str, replica_col: str
    ) -> DataFrame:
        bucket = pmod(F.hash(*keys_df.columns), lit(_TILES_PER_SIDE))
        replica = explode(array_literal(range(_TILES_PER_SIDE), "int"))
        replicated_df = keys_df.select(
            "*", bucket.alias(bucket_col), replica.alias(replica_col)
        )
        # The join output is far larger than its inputs, so input size must not determine the partition count.
        return replicated_df.repartition(
            sales.sparkSession.sparkContext.defaultParallelism, *join_keys
        )

    store_tiles = replicate_to_tiles(stores, "store_tile", "item_tile").hint("merge")
    return store_tiles.join(
        replicate_to_tiles(items, "item_tile", "store_tile"), join_keys
    ).select(PAIR_KEY)


def collect_daily_records(
    sales: DataFrame,
    days: TradingDays,
    value_cols: Sequence[str],
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Collect each recorded day's ``position`` and ``value_cols`` into a sorted ``records`` array per store-item pair.

    The result covers the given ``pairs``, defaulting to those in ``sales``. Duplicates are removed
    before the shuffle, so a group never exceeds the number of days, however often a cell is duplicated.
    Rows for the same cell with conflicting ``value_cols`` fail the job.
    """
    df = sales.select(
        *PAIR_KEY,
        struct(days.position(col("date")).alias("position"), *value_cols).alias(
            "record"
        ),
    )
    df = df.withColumn("wanted", lit(pairs is None))
    if pairs is not None:
        df = df.unionByName(
            pairs.select(*PAIR_KEY, lit(True).alias("wanted")), allowMissingColumns=True
        )
    # Joins push this filter down anyway. Applying it here gives all consumers the same plan, so they reuse the shuffle.
    valid_df = df.filter(col("store_nbr").isNotNull() & col("item_nbr").isNotNull())
    grouped_df = valid_df.groupBy(PAIR_KEY).agg(
        sort_array(collect_set("record")).alias("records"),
        bool_or("wanted").alias("wanted"),
    )
    return grouped_df.filter(
        col("wanted") & _require_unique_daily_records(col("records"))
    ).drop("wanted")


def fill_gaps(records: Column, days: TradingDays, absent: Column) -> Column:
    """Return an array with one record per trading day, using ``absent`` as the fill value.

    Each gap is filled in one operation, so the work scales with the number of records rather than days.
    """

    def pad_before(index: Column, position: Column | int) -> Column:
        prev_position = coalesce(get(records, index - 1)["position"], lit(-1))
        return array_repeat(absent, position - prev_position - 1)

    segments = transform(
        records,
        lambda record, i: array(pad_before(i, record["position"]), array(record)),
    )
    return concat(flatten(flatten(segments)), pad_before(size(records), len(days.days)))


def densify(sales: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Return one sales row per trading day for each of ``pairs``, defaulting to the full store-item grid.

    Added rows have a null id. Missing or null sales become 0, and missing or null promotions become false.
    """
    days = TradingDays.of(sales)
    value_cols = ["id", "unit_sales", "onpromotion"]
    series = collect_daily_records(
        sales, days, value_cols, grid_pairs(sales) if pairs is None else pairs
    )
    series = series.withColumn("records", fill_gaps(col("records"), days, lit(None)))
    cells = series.select(*PAIR_KEY, posexplode("records").alias("position", "record"))
    cells = cells.select(
        *PAIR_KEY, get(days.as_array(), "position").alias("date"), "record.*"
    )
    return cells.select(SALES_COLUMNS).fillna({"unit_sales": 0.0, "onpromotion": False})


def _require_unique_daily_records(records: Column) -> Column:
    has_unique_dates = size(array_distinct(records["position"])) == size(records)
    message = format_string(
        "store %d and item %d have differing sales rows on one date", *PAIR_KEY
    )
    return require(has_unique_dates, message)
