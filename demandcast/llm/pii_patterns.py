"""Regex patterns and validators for PII, and a helper that locates their matches in text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    forall,
    get,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    transform,
    when,
)

from demandcast.llm.documents import DOC_KEY


@dataclass(frozen=True)
class PiiKind:
    """A type of PII, detected as matches of ``pattern`` that pass the ``valid`` check.

    Matches that normalise to the same ``entity`` refer to the same person or thing. A text is searched only if it
    contains ``marker``. The pattern must not match the empty string.
    """

    name: str
    pattern: str
    marker: str = ""
    valid: Callable[[Column], Column] = lambda match: lit(True)
    entity: Callable[[Column], Column] = lower


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ipv4_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _is_card(match: Column) -> Column:
    """Check for 16 to 19 digits with a valid Luhn checksum.

    Every second digit from the right is doubled, and 9 is subtracted if the result exceeds 9.
    """

    def luhn_value(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    digits = _extract_digits(match)
    checksum = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return length(digits).between(16, 19) & (checksum % 10 == 0)


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(8, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear and avoid stack
# overflows on very long runs of letters or digits.
EMAIL = PiiKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
)
IP = PiiKind(
    "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", ".", _is_ipv4_address
)
CARD = PiiKind("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_card, _extract_digits)
PHONE = PiiKind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", _is_phone, _extract_digits)
BASE_KINDS = (EMAIL, IP, CARD, PHONE)


def locate_matches(searches: DataFrame) -> DataFrame:
    """Find the leftmost non-overlapping matches for rows with ``DOC_KEY``, ``text``, ``kind`` and ``pattern``.

    Each output row has the ``match`` and its ``start`` and ``end`` offsets in code points.
    """
    # A match's start offset is the cumulative length of all preceding matches and gaps.
    extracted = searches.withColumn(
        "matches", regexp_extract_all("text", col("pattern"), 0)
    )
    extracted = extracted.withColumn(
        "gaps", when(size("matches") > 0, split("text", col("pattern")))
    )
    matches = extracted.select(
        *DOC_KEY, "kind", "gaps", posexplode_outer("matches").alias("number", "match")
    )
    gap_length = length(get("gaps", col("number")))
    matches = matches.filter(col("match").isNotNull()).select(
        *DOC_KEY, "kind", "number", "match", gap_length.alias("skipped")
    )
    end = F.sum(col("skipped") + length("match")).over(
        Window.partitionBy(*DOC_KEY, "kind").orderBy("number")
    )
    spans = matches.distinct().withColumns(
        {"start": (end - length("match")).cast("int"), "end": end.cast("int")}
    )
    return spans.drop("number", "skipped")
