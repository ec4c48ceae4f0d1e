"""Small synthetic corpora and plain Python reference implementations of logic shared by several operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import combinations

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from demandcast.llm.documents import WORD_PATTERN
from demandcast.llm.recipe import VOCABULARY
from demandcast.llm.tokenizer import tokenizer_path
from tests.support import collect_sorted_rows

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc_order",
    "size",
    "score",
    "kept",
    "count",
    "item",
    "shard",
    "offset",
    "lines",
    "kind",
    "a.b",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def replace_words(text: str, positions: Iterable[int], prefix: object = "x") -> str:
    """Replace the words at ``positions`` with ``<prefix>_<position>`` placeholders."""
    positions = set(positions)
    return " ".join(
        f"{prefix}_{index}" if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    " two  words\n",
    "Ünï çödé 😀 漢字 no break\x00 \x1c İΣ é ́",
    "it's <|endoftext|> and<|startoftext|>on",
    "x" * 100_000,
    "ha " * 3_000,
    generate_text(1, 30_000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CONFLICTING_COLUMNS``."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def token_ids(
    texts: Iterable[str | None], eos_id: int, vocabulary: str = VOCABULARY
) -> list[list[int]]:
    """Encode each full text directly with the ``tokenizers`` library and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(tokenizer_path(vocabulary))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def brute_force_components(sets: Sequence[set], threshold_pct: int) -> list[int]:
    """Return the lowest index in each set's connected component, using all-pairs Jaccard similarity."""
    roots = list(range(len(sets)))
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        overlap = len(left & right)
        if (
            overlap
            and roots[i] != roots[j]
            and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
        ):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def assert_equals_sql(result: DataFrame, sql: str, docs: DataFrame) -> None:
    """Assert that ``result`` has the same column names and rows as running ``sql`` on ``docs`` in DuckDB."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.register("documents", docs.toArrow())
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert collect_sorted_rows(result) == sorted(expected.fetchall())
