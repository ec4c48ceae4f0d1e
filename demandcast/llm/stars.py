"""Cluster LSH candidates into connected components of similar sets, using only DataFrame operations.

Each bucket becomes a star graph: its most widely shared member is the centre, the others are leaves, and only
centre-leaf edges are compared. This costs one comparison per member and fully resolves buckets of exact duplicates.

Star edges alone would miss two leaves that are similar to each other but not to the centre. Each edge therefore
stores the symmetric difference of its endpoints' shingles, and each unmatched leaf (one outside its centre's
component, flagged in the ``stray`` column) is compared with the star's leaves in other components. The difference
between two leaves follows exactly from their differences from the centre, so no text is needed. This pass runs in
tiles of bounded size with a bitmap prefilter, and emits only edges that merge components.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    bit_count,
    bit_xor,
    call_function,
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
)

from demandcast.llm.components import connected_components, add_component_root
from demandcast.llm.staging import lookup, staged
from demandcast.workspace import repartition_by_keys

TILE_SIDE = 512
_PARITY_WORDS = 8
# Up to this many unmatched leaves, comparing a leaf with them directly is cheaper than building its bitmap.
_FEW_STRAYS = 12


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters for linking sets with a Jaccard similarity of at least ``percent``, with ``rows`` hashes per band.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold shares no band. That probability drops
    quickly above the threshold.
    """

    percent: int
    rows: int
    miss_rate: float

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and self.rows > 0 and 0 < self.miss_rate < 1):
            raise ValueError(
                f"need a percent in 1..100, some rows and a miss rate between 0 and 1: {self}"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_rate``."""
        band_miss_rate = 1 - (self.percent / 100) ** self.rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def links(self, total_size: Column, diff_size: Column) -> Column:
        """Return whether two sets meet the threshold, given their summed sizes and symmetric difference size."""
        total_size = total_size.cast("long")
        return 100 * (total_size - diff_size) >= self.percent * (total_size + diff_size)


def similar_components(
    items: DataFrame,
    banding: LshBanding,
    get_contents: Callable[[DataFrame], DataFrame],
    get_shingles: Callable[[Column], Column] = lambda content: content,
) -> DataFrame:
    """Return the connected components (``node``, ``root``) formed by similar items that share a bucket.

    ``items`` has a unique numeric ``item`` and an array column ``buckets``. ``get_contents`` takes the candidate rows
    of ``items`` and returns their ``item`` and ``content``. ``get_shingles`` maps content to an array of hashes.
    """
    edges = _build_star_edges(items, banding.bands)
    endpoints = edges.select(explode(array("centre", "leaf")).alias("item"), "centre")
    degrees = lookup(
        endpoints.groupBy("item").agg(
            count_if(col("item") == col("centre")).alias("leaves")
        ),
        "degrees",
    )
    contents = staged(
        get_contents(items.join(degrees, "item", "left_semi")), "contents"
    )
    comparisons = _compare_star_edges(edges, contents, degrees, get_shingles)

    is_link = banding.links(col("centre_size") + col("size"), col("differing"))
    star_components = connected_components(
        comparisons.filter(is_link).select("centre", "leaf")
    )
    component_merges = connected_components(
        _find_leaf_links(comparisons.filter("leaves > 1"), star_components, banding)
    )
    if component_merges.isEmpty():
        return star_components
    remapped = add_component_root(
        star_components, component_merges, "root", "merged"
    ).select("node", col("merged").alias("root"))
    return staged(remapped.unionByName(component_merges), "components")


def _build_star_edges(items: DataFrame, bands: int) -> DataFrame:
    """Return the distinct (``centre``, ``leaf``) edges from each bucket's centre to its other members."""
    entries = items.select("item", explode("buckets").alias("bucket")).filter(
        "bucket IS NOT NULL"
    )
    # The aggregation and the join read the same columns, so they reuse a single shuffle of the entries.
    entries = repartition_by_keys(entries, ["bucket"], items.count() * bands)
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("item").alias("count"))
        .filter("count > 1")
        .hint("shuffle_hash")
    )
    # An item with many variants appears in the largest buckets, so it tends to be chosen as the centre of all of them.
    item_window = Window.partitionBy("item")
    priority = struct(
        F.sum("count").over(item_window).alias("reach"),
        bit_xor("bucket").over(item_window).alias("draw"),
        "item",
    )
    members = staged(
        entries.join(shared_buckets, "bucket").select(
            "bucket", "item", priority.alias("standing")
        ),
        "members",
    )
    centres = staged(
        members.groupBy("bucket").agg(F.max("standing")["item"].alias("centre")),
        "centres",
    )
    edges = (
        members.join(centres, "bucket")
        .filter("item != centre")
        .select("centre", col("item").alias("leaf"))
    )
    return staged(edges.distinct(), "spokes")


def _compare_star_edges(
    edges: DataFrame,
    contents: DataFrame,
    degrees: DataFrame,
    get_shingles: Callable[[Column], Column],
) -> DataFrame:
    """Compute each edge's set sizes and symmetric difference size, plus the difference itself for multi-leaf stars.

    A centre's shingle set is built once per tile of leaves, after the shuffle, so only the contents are shuffled.
    """
    stars = degrees.filter("leaves > 0").withColumnRenamed("item", "centre")
    n_tiles = ceil(col("leaves") / TILE_SIDE)
    tile_key = ["centre", "tile"]
    centres = (
        contents.withColumnRenamed("item", "centre")
        .join(stars, "centre")
        .select(
            "centre", "content", explode(sequence(lit(0), n_tiles - 1)).alias("tile")
        )
        .repartition(*tile_key)
        .select(
            *tile_key, array_distinct(get_shingles(col("content"))).alias("central")
        )
    )
    shingle_sets = (
        edges.join(stars, "centre")
        .join(contents.withColumnRenamed("item", "leaf"), "leaf")
        .withColumn("tile", pmod(xxhash64("leaf"), n_tiles))
        .join(centres.hint("merge"), tile_key)
        .withColumns(
            {"own": get_shingles(col("content")), "centre_size": size("central")}
        )
        .withColumns(
            {
                "extra": array_except("own", "central"),
                "missing": array_except("central", "own"),
            }
        )
    )
    comparisons = shingle_sets.select(
        "centre",
        "leaf",
        "leaves",
        "centre_size",
        (col("centre_size") + size("extra") - size("missing")).alias("size"),
        (size("extra") + size("missing")).alias("differing"),
        when(col("leaves") > 1, concat("extra", "missing")).alias("difference"),
    )
    return staged(comparisons, "comparisons")


def _find_leaf_links(
    comparisons: DataFrame, components: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return the pairs of components connected by two similar leaves of the same star."""
    assignments = add_component_root(
        comparisons.select("centre", "leaf"), components, "leaf", "component"
    )
    assignments = add_component_root(
        assignments, components, "centre", "home"
    ).withColumn("stray", col("component") != col("home"))
    assignments = staged(assignments, "leaves")
    n_unmatched = count_if("stray")
    n_leaves = count("*")
    star_stats = assignments.groupBy("centre").agg(
        n_unmatched.alias("strays"),
        ceil(n_unmatched / TILE_SIDE).alias("rows"),
        ceil(n_leaves / TILE_SIDE).alias("columns"),
    )
    parity_cols = {
        f"parity_{word_index}": when(
            col("strays") > _FEW_STRAYS,
            _parity_bitmap_word(col("difference"), word_index),
        ).otherwise(0)
        for word_index in range(_PARITY_WORDS)
    }
    leaves = assignments.join(
        staged(star_stats.filter("strays > 0"), "unsettled"), "centre"
    )
    leaves = leaves.join(
        comparisons.select("centre", "leaf", "size", "difference"), ["centre", "leaf"]
    )
    leaves = staged(leaves.withColumns(parity_cols), "parities")

    def assign_tiles(
        df: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        tile_indices = explode(sequence(lit(0), col(f"{replicated_axis}s") - 1))
        return df.withColumn(
            hashed_axis, pmod(xxhash64("leaf"), f"{hashed_axis}s")
        ).withColumn(replicated_axis, tile_indices)

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"one.{name}"), col(f"other.{name}")

    total_size = sum(get_column_pair("size"))
    hamming_distance = sum(
        bit_count(left.bitwiseXOR(right))
        for left, right in map(get_column_pair, parity_cols)
    )
    min_diff_size = greatest(
        hamming_distance, F.abs(size("one.difference") - size("other.difference"))
    )
    diff_size = sum(map(size, get_column_pair("difference"))) - 2 * size(
        array_intersect(*get_column_pair("difference"))
    )
    left, right = get_column_pair("component")
    is_candidate = when(col("other.stray"), left < right).otherwise(True)
    is_link = when(
        is_candidate & banding.links(total_size, min_diff_size),
        banding.links(total_size, diff_size),
    )
    same_tile = [
        left == right
        for left, right in map(get_column_pair, ("centre", "row", "column"))
    ]
    by_row = assign_tiles(leaves.filter("stray"), "row", "column")
    by_column = assign_tiles(leaves, "column", "row")
    matches = by_row.alias("one").join(
        by_column.alias("other").hint("merge"), [*same_tile, is_link]
    )
    return matches.select(left.alias("one"), right.alias("other")).distinct()


def _parity_bitmap_word(hashes: Column, word_index: int) -> Column:
    """Compute one 64-bit word of a parity bitmap in which each hash toggles a bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
    """
    hashes_in_word = F.filter(
        hashes, lambda value: pmod(shiftright(value, 6), _PARITY_WORDS) == word_index
    )

    def toggle_bit(bits: Column, value: Column) -> Column:
        return bits.bitwiseXOR(
            call_function(
                "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
            )
        )

    return aggregate(hashes_in_word, lit(0).cast("long"), toggle_bit)
