"""Fuzzy line deduplication with MinHash over character shingles, using only DataFrame operations.

Exact duplicates are merged first. Each distinct line gets a banded LSH signature, ``stars`` verifies candidates by
exact Jaccard similarity and builds connected components, and each component keeps its first line in corpus order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    explode,
    expr,
    first,
    get,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from demandcast.llm.documents import DOC_KEY, WORD_PATTERN, add_document_key
from demandcast.llm.staging import lookup, staged
from demandcast.llm.stars import LshBanding, similar_components

BANDING = LshBanding(percent=80, rows=4, miss_rate=1e-4)
SHINGLE_CHARS = 8

_LINE_KEY = [*DOC_KEY, "line_no"]
_CHAR_BYTES = 4
# Number of shingles hashed and sorted per row, so the aggregate is updated once per stride instead of per shingle.
_STRIDE = 32
_COUNTER_BITS = _STRIDE.bit_length()
_CUTS_PER_WORD = 63 // _COUNTER_BITS * _COUNTER_BITS


@dataclass(frozen=True)
class _Shingler:
    """Extracts shingles of ``chars`` characters from UTF-32 text, whose fixed width allows random access."""

    chars: int

    def encoded(self, line: Column) -> Column:
        return encode(line, "UTF-32")

    def last_start(self, encoded: Column) -> Column:
        return greatest(length(encoded) - self.chars * _CHAR_BYTES, lit(0)) + 1

    def at(self, encoded: Column, start: Column) -> Column:
        return substring(encoded, start, self.chars * _CHAR_BYTES)

    def hashes(self, line: Column) -> Column:
        """Return the 64-bit hash of each shingle in a line."""

        def hash_shingles(encoded: Column) -> Column:
            starts = sequence(lit(1), self.last_start(encoded), lit(_CHAR_BYTES))
            return transform(starts, lambda start: xxhash64(self.at(encoded, start)))

        # Bind the encoded line to a lambda argument so it is encoded once rather than per shingle.
        return transform(array(self.encoded(line)), hash_shingles)[0]


def dedup_lines(
    docs: DataFrame, shingle_chars: int = SHINGLE_CHARS, banding: LshBanding = BANDING
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_removed`` and the deduplicated ``text`` for each input row.

    Text is split on line feeds, and two lines are linked if their shingle sets meet the similarity threshold of
    ``banding``. A line shorter than a shingle only matches exact duplicates. Each connected component keeps its first
    line, ordered by document and then line number, so duplicates within a document are removed too. Lines without
    words are neither counted nor removed, and null text stays null. Duplicate rows are treated as one document and
    keep the same lines.
    """
    return _remove_duplicate_lines(
        docs.select("doc_id", "text"), shingle_chars, banding
    ).drop("row")


def drop_repeated_lines(
    docs: DataFrame, shingle_chars: int = SHINGLE_CHARS, banding: LshBanding = BANDING
) -> DataFrame:
    """Return full rows with text deduplicated as in ``dedup_lines``, dropping documents that lost every line."""
    deduped = _remove_duplicate_lines(docs, shingle_chars, banding).filter(
        "n_removed = 0 OR n_removed < n_lines"
    )
    return deduped.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _remove_duplicate_lines(
    docs: DataFrame, shingle_chars: int, banding: LshBanding
) -> DataFrame:
    if shingle_chars < 1:
        raise ValueError("a shingle needs at least one character")
    rows = add_document_key(docs)
    shingler = _Shingler(shingle_chars)
    items = staged(_distinct_lines(rows, shingler, banding), "lines")
    components = similar_components(
        items, banding, partial(_fetch_candidate_lines, rows), shingler.hashes
    )
    retained = (
        _first_line_per_component(items, components)
        .groupBy(DOC_KEY)
        .agg(collect_list("line_no").alias("kept"))
    )

    doc_lines = (
        rows.drop("text")
        .join(retained, DOC_KEY, "left")
        .withColumn("lines", split("row.text", "\n"))
    )
    blank_line_nos = array_compact(
        transform("lines", lambda line, line_no: when(~_has_word(line), line_no))
    )
    doc_lines = doc_lines.withColumns(
        {"blank": blank_line_nos, "kept": coalesce("kept", array())}
    )
    output_lines = transform(
        sort_array(concat("blank", "kept")), lambda line_no: col("lines")[line_no]
    )
    n_lines = coalesce(array_size("lines") - array_size("blank"), lit(0)).cast("long")
    return doc_lines.select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - size("kept")).alias("n_removed"),
        array_join(output_lines, "\n").alias("text"),
        "row",
    )


def _explode_lines(rows: DataFrame) -> DataFrame:
    return rows.select(
        *DOC_KEY, posexplode(split("text", "\n")).alias("line_no", "line")
    )


def _has_word(line: Column) -> Column:
    return (F.ascii(line) > ord(" ")) | line.rlike(WORD_PATTERN)


def _distinct_lines(
    rows: DataFrame, shingler: _Shingler, banding: LshBanding
) -> DataFrame:
    """Return each distinct line's ``item`` id, first occurrence in the corpus and LSH ``buckets``."""
    digest = xxhash64("line").alias("high"), xxhash64(lit(1), "line").alias("low")
    lines = _explode_lines(rows).filter(_has_word(col("line"))).groupBy(*digest)
    lines = lines.agg(
        F.min(struct(*_LINE_KEY)).alias("first"),
        shingler.encoded(first("line")).alias("encoded"),
    )
    lines = lines.select(
        "high",
        "low",
        "first.*",
        "encoded",
        shingler.last_start(col("encoded")).alias("last"),
    )

    strides = lines.withColumn(
        "at", explode(sequence(lit(1), "last", lit(_STRIDE * _CHAR_BYTES)))
    )
    starts = (least(col("at") + step * _CHAR_BYTES, "last") for step in range(_STRIDE))
    hashes = sort_array(
        array(*(F.hash(shingler.at(col("encoded"), start)) for start in starts))
    )
    strides = _split_codegen_method(
        strides.select("high", "low", *_LINE_KEY, hashes.alias("hashes"))
    )

    # Each signature value is the first hash at or after one of the evenly spaced cut points on a hash ring.
    strides, cut_indices = _count_hashes_below_cuts(
        strides, banding.bands * banding.rows
    )
    min_hashes = [F.min(get("hashes", index)) for index in cut_indices]
    # Each band uses every second cut point of one arc. If bands spanned the whole ring, those of a short line would
    # all sample the same few shingles, making their false negatives correlated.
    signature = [
        coalesce(min_hash, min_hashes[0])
        for min_hash in min_hashes[::2] + min_hashes[1::2]
    ]
    buckets = array(
        *(
            xxhash64(lit(band), *values)
            for band, values in enumerate(batched(signature, banding.rows))
        )
    )
    # The lines are still partitioned by digest, so aggregating their strides needs no extra shuffle.
    bucketed = strides.groupBy("high", "low", *_LINE_KEY).agg(buckets.alias("buckets"))
    return bucketed.select(
        monotonically_increasing_id().alias("item"), *_LINE_KEY, "buckets"
    )


def _count_hashes_below_cuts(
    strides: DataFrame, n_cuts: int
) -> tuple[DataFrame, list[Column]]:
    """Return ``strides`` with helper columns, and expressions counting the sorted ``hashes`` below each cut point.

    Bit-sliced counters handle all cut points at once, using one bit of a word for each. Every hash has a bitmask of
    the cut points above it. As in any binary counter, every hash flips their first digit, every second hash their
    second digit, and so on. The digits are then transposed so that each count is contiguous and can be read with
    one shift.
    """
    # Index of the last cut point at or below each hash, where cut point n is at n * 2**32 // n_cuts - 2**31.
    offset = n_cuts * (2**31 + 1) - 1
    arcs = [
        f"int(shiftright(hashes[{i}] * {n_cuts}L + {offset}L, 32))"
        for i in range(_STRIDE)
    ]
    bit_slices = {}
    packed_counts = {}
    counts_below = []
    for cuts in batched(range(n_cuts), _CUTS_PER_WORD):
        above_masks = [_cuts_above_mask(arc, cuts, n_cuts) for arc in arcs]
        digit_cols = {
            digit: f"digit_{cuts[0]}_{digit}" for digit in range(_COUNTER_BITS)
        }
        for digit, name in digit_cols.items():
            bit_slices[name] = expr(" ^ ".join(above_masks[2**digit - 1 :: 2**digit]))
        lane_mask = sum(1 << bit for bit in range(0, len(cuts), _COUNTER_BITS))
        for lane in range(_COUNTER_BITS):
            terms = (
                f"shiftleft(shiftright({name}, {lane}) & {lane_mask}L, {digit})"
                for digit, name in digit_cols.items()
            )
            packed_counts[f"counts_{cuts[0]}_{lane}"] = expr(" | ".join(terms))
        for bit in range(len(cuts)):
            lane = bit % _COUNTER_BITS
            counts_below.append(
                expr(
                    f"int(shiftright(counts_{cuts[0]}_{lane}, {bit - lane}) & {2**_COUNTER_BITS - 1})"
                )
            )
    return (
        _split_codegen_method(strides.withColumns(bit_slices)).withColumns(
            packed_counts
        ),
        counts_below,
    )


def _cuts_above_mask(arc: str, cuts: tuple[int, ...], n_cuts: int) -> str:
    """Return SQL for a bitmask whose low bits mark which of the consecutive ``cuts`` follow cut point ``arc``."""
    if cuts[-1] < n_cuts - 1:
        arc = f"least({arc}, {cuts[-1]})"
    if not cuts[0]:
        return f"shiftleft(-2L, {arc})"
    return f"shiftleft(-1L, greatest({arc} - {cuts[0] - 1}, 0))"


def _split_codegen_method(rows: DataFrame) -> DataFrame:
    """Force a new whole-stage codegen method by adding a no-op, single-row generator that reads all columns.

    Consecutive projections would otherwise share one method, and the JVM does not JIT-compile very large methods.
    """
    return rows.withColumn("whole", explode(array(struct("*")))).drop("whole")


def _fetch_candidate_lines(rows: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch the text of each candidate line from the document where it first occurs."""
    matched = _explode_lines(rows).join(
        lookup(candidates.select("item", *_LINE_KEY), "candidates"), _LINE_KEY
    )
    return matched.select("item", col("line").alias("content")).dropDuplicates(["item"])


def _first_line_per_component(items: DataFrame, components: DataFrame) -> DataFrame:
    """Return the key of each component's first line, treating unlinked lines as singleton components."""
    nodes = components.union(
        components.select("root", "root").distinct()
    ).withColumnRenamed("node", "item")
    nodes = lookup(nodes, "linked")
    first_lines = (
        items.join(nodes, "item")
        .groupBy("root")
        .agg(F.min(struct(*_LINE_KEY)).alias("first"))
    )
    return (
        items.join(nodes, "item", "left_anti")
        .select(_LINE_KEY)
        .unionByName(first_lines.select("first.*"))
    )
