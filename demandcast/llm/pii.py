"""Information-theoretic PII sanitisation (Sánchez and Batet, 2016), using only DataFrame operations.

Regex patterns detect the protected entities. Masking them is not enough if another term is a quasi-identifier, such
as a surname that always co-occurs with one address. A term's *disclosure* is the fraction of an entity's information
content that it reveals, ``PMI(entity; term) / -log p(entity)``, with probabilities estimated over all documents. It
is 1 for a term that occurs only in the entity's documents, and such a term is masked wherever it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    contains,
    count,
    count_distinct,
    decode,
    desc,
    element_at,
    encode,
    explode,
    format_string,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    map_contains_key,
    map_from_entries,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from demandcast.llm.documents import DOC_KEY, add_document_key
from demandcast.llm.pii_patterns import BASE_KINDS, PiiKind, locate_matches
from demandcast.llm.staging import lookup, staged

TERM_KIND = "term"
_ALPHANUMERIC = r"[\p{L}\p{M}\p{N}]"
_SPAN = ["kind", "start", "end"]
_CHAR_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"
# Minimum Jaccard similarity between term sets for two documents to be considered duplicates.
_DUPLICATE_SIMILARITY_PERCENT = 80


@dataclass(frozen=True)
class Sanitiser:
    """Masks PII entities and the terms that disclose them.

    Terms are replaced with their class once their disclosure reaches ``generalise_at``, and removed at ``remove_at``.
    A term co-occurs with an entity if one document contains both, at any distance. They must co-occur in at least
    ``min_contexts`` distinct contexts, since a single occurrence is not evidence, however often it is duplicated.
    Documents share a context only if the ``context_chars`` on each side of the entity and most of their terms match.
    """

    kinds: Sequence[PiiKind] = BASE_KINDS
    context_chars: int = 60
    min_contexts: int = 2
    generalise_at: float = 0.95
    remove_at: float = 0.999

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``spans`` (``kind``, ``start``, ``end``) and the sanitised ``text`` for each row.

        Span offsets are in code points. Spans are sorted by kind, with revealing terms last, and then by start.
        Spans of different kinds may overlap, in which case they are masked as one. Null text is treated as empty and
        has no spans. Duplicate rows count once.
        """
        texts = add_document_key(docs).drop("row")
        mentions = staged(self._mentions(texts), "mentions")
        entity_spans = mentions.select(
            *DOC_KEY, *_SPAN, format_string("[%s]", upper("kind")).alias("mask")
        )
        spans = entity_spans.unionByName(
            self._term_spans(texts, self._revealing(texts, mentions))
        )

        span_window = Window.partitionBy(DOC_KEY).orderBy("start", desc("end"), "place")
        preceding = span_window.rowsBetween(Window.unboundedPreceding, -1)
        kind_rank = array_position(
            lit([*(kind.name for kind in self.kinds), TERM_KIND]), col("kind")
        )
        spans = spans.withColumn("place", kind_rank).withColumn(
            "covered", coalesce(F.max("end").over(preceding), lit(0))
        )
        extends_coverage = col("end") > col("covered")
        edit = when(extends_coverage, struct("start", "end", "covered", "mask"))
        spans = spans.filter(extends_coverage | (col("kind") != TERM_KIND)).groupBy(
            DOC_KEY
        )
        spans = spans.agg(
            sort_array(collect_list(struct("place", struct(*_SPAN).alias("span"))))[
                "span"
            ].alias("spans"),
            sort_array(collect_list(edit)).alias("edits"),
        )
        # Force a sort-merge join: span lists compress so well that even a small file may be too large to broadcast.
        return texts.join(staged(spans, "spans").hint("merge"), DOC_KEY, "left").select(
            "doc_id",
            coalesce("spans", array()).alias("spans"),
            when(col("edits").isNull(), col("text"))
            .otherwise(_apply_edits())
            .alias("text"),
        )

    def _mentions(self, texts: DataFrame) -> DataFrame:
        """Return each valid PII match with its ``entity`` hash."""

        def apply_by_kind(
            get_rule: Callable[[PiiKind], Callable[[Column], Column]],
        ) -> Column:
            return coalesce(
                *(
                    when(col("kind") == kind.name, get_rule(kind)(col("match")))
                    for kind in self.kinds
                )
            )

        searches = [
            struct(lit(kind.name), lit(kind.pattern), lit(kind.marker))
            for kind in self.kinds
        ]
        searches = texts.select(
            *DOC_KEY,
            "text",
            inline(array(*searches)).alias("kind", "pattern", "marker"),
        )
        matches = locate_matches(searches.filter(contains("text", "marker")))
        entity = xxhash64("kind", apply_by_kind(lambda kind: kind.entity))
        return matches.filter(apply_by_kind(lambda kind: kind.valid)).select(
            *DOC_KEY, *_SPAN, entity.alias("entity")
        )

    def _holders(self, texts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return each document with recurring entities, with all its ``terms`` and those ``mentions``' context hashes."""
        recurring = mentions.groupBy("entity").agg(
            count_distinct(*DOC_KEY).alias("documents")
        )
        recurring = lookup(
            recurring.filter(col("documents") >= self.min_contexts), "recurring"
        )
        spans = mentions.join(recurring, "entity", "left_semi").groupBy(DOC_KEY)
        spans = staged(
            spans.agg(collect_list(struct("entity", "start", "end")).alias("places")),
            "places",
        )

        def hash_contexts(encoded: Column) -> Column:
            def hash_context(span: Column) -> Column:
                context = _extract_context(
                    encoded, span["start"], span["end"], self.context_chars
                )
                return struct(
                    span["entity"].alias("entity"), xxhash64(context).alias("around")
                )

            return transform("places", hash_context)

        entity_docs = texts.join(
            lookup(spans.select(DOC_KEY), "keys"), DOC_KEY, "left_semi"
        ).dropDuplicates(DOC_KEY)
        entity_docs = entity_docs.join(spans.hint("merge"), DOC_KEY)
        terms = sort_array(_extract_terms(lower("text"))).alias("terms")
        return staged(
            entity_docs.select(
                *DOC_KEY, terms, _with_utf32_text(hash_contexts).alias("mentions")
            ),
            "holders",
        )

    def _revealing(self, texts: DataFrame, mentions: DataFrame) -> DataFrame:
        """Return a ``disclosures`` map from term to maximum disclosure for each document with revealing terms."""
        entity_docs = self._holders(texts, mentions)
        occurrences = _entity_occurrences(entity_docs)
        has_min_contexts = (count_distinct("context") >= self.min_contexts).alias(
            "is_evidence"
        )
        entities = occurrences.groupBy("entity").agg(
            count("*").alias("with_entity"), has_min_contexts
        )
        entities = lookup(
            entities.filter("is_evidence").drop("is_evidence"), "entities"
        )
        occurrences = staged(occurrences.join(entities, "entity"), "evidence")

        doc_terms = entity_docs.join(
            lookup(occurrences.select(DOC_KEY).distinct(), "keys"), DOC_KEY, "left_semi"
        )
        doc_terms = doc_terms.select(*DOC_KEY, explode("terms").alias("term"))
        candidate_terms = (
            doc_terms.groupBy("term").count().filter(col("count") >= self.min_contexts)
        )
        candidate_terms = lookup(candidate_terms.select("term"), "suspects")
        postings = texts.select(*DOC_KEY, _explode_terms(lower("text"))).join(
            candidate_terms, "term", "left_semi"
        )
        postings = staged(postings, "postings")

        # Duplicate rows produce identical postings, so weight them to count each document once.
        row_counts = staged(texts.groupBy(DOC_KEY).count(), "copies")
        weighted = postings.join(
            lookup(row_counts.filter("count > 1"), "repeated"), DOC_KEY, "left"
        )
        doc_freqs = weighted.groupBy("term").agg(
            F.round(F.sum(1 / coalesce("count", lit(1)))).alias("with_term")
        )
        information_content = -log(col("with_entity") / max(row_counts.count(), 1))
        threshold = min(self.generalise_at, self.remove_at)

        def compute_disclosure(cooccurrence_col: str) -> Column:
            pmi = information_content + log(
                least(col(cooccurrence_col) / col("with_term"), lit(1.0))
            )
            return try_divide(pmi, information_content)

        # Prune terms that are too common to reach the threshold even if all of the entity's documents contained them.
        doc_terms = staged(doc_terms.join(lookup(doc_freqs, "terms"), "term"), "held")
        pairs = doc_terms.join(occurrences, DOC_KEY).filter(
            compute_disclosure("with_entity") >= threshold
        )
        pairs = pairs.groupBy("entity", "with_entity", "term", "with_term")
        pairs = pairs.agg(count("*").alias("together"), has_min_contexts).filter(
            "is_evidence"
        )
        scores = pairs.groupBy("term").agg(
            F.max(compute_disclosure("together")).alias("disclosure")
        )
        revealing_terms = lookup(
            scores.filter(col("disclosure") >= threshold), "revealing"
        )
        disclosures = map_from_entries(collect_set(struct("term", "disclosure")))
        return staged(
            postings.join(revealing_terms, "term")
            .groupBy(DOC_KEY)
            .agg(disclosures.alias("disclosures")),
            "affected",
        )

    def _term_spans(self, texts: DataFrame, disclosures: DataFrame) -> DataFrame:
        """Return the span and ``mask`` of every occurrence of a revealing term, ignoring case."""
        variants = F.filter(
            _extract_terms(col("text")),
            lambda term: map_contains_key("disclosures", lower(term)),
        )
        pattern = format_string(
            f"(?<!{_ALPHANUMERIC})(?={_ALPHANUMERIC})(?:%s)(?!{_ALPHANUMERIC})",
            array_join(variants, "|"),
        )
        affected_docs = texts.join(
            lookup(disclosures.select(DOC_KEY), "keys"), DOC_KEY, "left_semi"
        )
        searches = affected_docs.join(disclosures, DOC_KEY).withColumns(
            {"kind": lit(TERM_KIND), "pattern": pattern}
        )
        searches = staged(searches.dropDuplicates(DOC_KEY), "searches")
        scores = searches.select(
            *DOC_KEY, explode("disclosures").alias("term", "disclosure")
        )
        matches = (
            locate_matches(searches)
            .withColumn("term", lower("match"))
            .join(scores, [*DOC_KEY, "term"])
        )
        match = col("match")
        placeholder = (
            when(match.rlike(r"\p{N}"), "[NUMBER]")
            .when(match.rlike(r"\A\p{Lu}"), "[NAME]")
            .otherwise("[WORD]")
        )
        mask = when(col("disclosure") >= self.remove_at, "").otherwise(placeholder)
        return matches.select(*DOC_KEY, *_SPAN, mask.alias("mask"))


def _entity_occurrences(entity_docs: DataFrame) -> DataFrame:
    """Return one row per document and ``entity``, with a ``context`` hash that near-duplicates share.

    Identical surrounding text does not imply a duplicate: different letters can end with the same signature. Each
    document is therefore compared with the first one that has the same surrounding text, and if the two are not
    similar, its terms are included in its context hash.
    """
    contexts = entity_docs.select(*DOC_KEY, inline("mentions")).groupBy(
        *DOC_KEY, "entity"
    )
    contexts = staged(
        contexts.agg(xxhash64(sort_array(collect_set("around"))).alias("around")),
        "seen",
    )
    first_docs = contexts.groupBy("entity", "around").agg(
        F.min(struct(*DOC_KEY)).alias("first")
    )
    contexts = staged(
        contexts.join(lookup(first_docs, "firsts"), ["entity", "around"]), "followers"
    )

    candidate_pairs = (
        contexts.filter(struct(*DOC_KEY) != col("first"))
        .select(*DOC_KEY, "first")
        .distinct()
    )
    reference_terms = entity_docs.select(
        struct(*DOC_KEY).alias("first"), col("terms").alias("original")
    )
    comparisons = entity_docs.join(lookup(candidate_pairs, "later"), DOC_KEY).join(
        reference_terms.hint("merge"), "first"
    )
    intersection_size, union_size = (
        size(set_op("terms", "original")).cast("long")
        for set_op in (array_intersect, array_union)
    )
    terms_hash = when(
        100 * intersection_size < _DUPLICATE_SIMILARITY_PERCENT * union_size,
        xxhash64("terms"),
    )
    comparisons = lookup(
        comparisons.select(*DOC_KEY, "first", terms_hash.alias("own")), "compared"
    )
    contexts = contexts.join(comparisons, [*DOC_KEY, "first"], "left")
    return staged(
        contexts.select(*DOC_KEY, "entity", xxhash64("around", "own").alias("context")),
        "sightings",
    )


def _extract_context(
    encoded: Column, start: Column, end: Column, context_chars: int
) -> Column:
    """Return the lowercased text within ``context_chars`` of a span, excluding truncated terms."""

    # Read one extra character on each side to detect whether the outermost term is truncated.
    def trim_partial_term(side: Column, edge_pattern: str) -> Column:
        return when(
            length(side) > context_chars, regexp_replace(side, edge_pattern, "")
        ).otherwise(side)

    before = trim_partial_term(
        _slice_utf32(encoded, greatest(start - context_chars - 1, lit(0)), start),
        rf"\A{_ALPHANUMERIC}+",
    )
    after = trim_partial_term(
        _slice_utf32(encoded, end, end + context_chars + 1), rf"{_ALPHANUMERIC}+\z"
    )
    return lower(concat_ws(" ", before, after))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"{_ALPHANUMERIC}+"), 0))


def _explode_terms(text: Column) -> Column:
    return explode(_extract_terms(text)).alias("term")


def _with_utf32_text(func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``text`` encoded as UTF-32, whose fixed width allows random access."""
    # Bind the encoded text to a lambda argument so it is encoded once rather than per slice.
    return transform(array(encode("text", "UTF-32")), func)[0]


def _slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    byte_slice = substring(
        encoded, start * _CHAR_BYTES + 1, (end - start) * _CHAR_BYTES
    )
    return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def _apply_edits() -> Column:
    """Return ``text`` with its ``edits`` applied."""

    def rebuild_text(encoded: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            covered_end = edit["covered"]
            start = edit["start"]
            return when(
                start >= covered_end,
                concat(_slice_utf32(encoded, covered_end, start), edit["mask"]),
            )

        suffix = _slice_utf32(encoded, element_at("edits", -1)["end"], length("text"))
        return concat(array_join(transform("edits", render_segment), ""), suffix)

    return _with_utf32_text(rebuild_text)
