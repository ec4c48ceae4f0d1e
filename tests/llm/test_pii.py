"""Tests for PII detection against reference regexes, and for masking of identifying terms.

All addresses, numbers and names in these tests are synthetic.
"""

import hashlib
import random
import re

from demandcast.llm.jobs import personal_data
from demandcast.llm.pii import Sanitiser
from demandcast.llm.pii_patterns import PiiKind
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, replace_words, generate_text
from tests.support import get_executed_plan, collect_sorted_rows


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        16 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 8 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *[
        "a@b.c",
        "10.0.0.1",
        "0255.1.00.199",
        "4111 1111-1111 1111",
        "4111111111111112",
        "+1 (555) 010-0000",
        "256",
        "+",
    ],
    *"@@..._-  \n17x😀٣",
]


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def mask_spans(text, spans):
    parts, masked_end = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= masked_end:
            parts += [text[masked_end:start], f"[{kind.upper()}]"]
        masked_end = max(masked_end, end)
    return "".join(parts) + text[masked_end:]


def test_job_reports_counts_and_sha256_of_base_spans(spark, sample, sample_documents):
    texts = dict(sample_documents.select("doc_id", "text").collect())
    report = personal_data(spark, sample).collect()
    assert len(report) == len(texts) and any(row.n_email for row in report)
    for row in report:
        spans = find_reference_spans(texts[row.doc_id])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans)


def test_adjacent_overlapping_and_invalid_matches_agree_with_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "﻿a@b.c﻿", "999.1.1.1.1", "+1.2.3.4@a.b"]
    actual = collect_sorted_rows(
        Sanitiser(min_contexts=10**6).apply(documents(spark, enumerate(texts)))
    )
    assert actual == [
        (
            doc_id,
            find_reference_spans(text),
            mask_spans(text, find_reference_spans(text)),
        )
        for doc_id, text in enumerate(texts)
    ]


def test_handles_edge_case_rows_and_long_repetitive_text(spark):
    non_matching = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "(" * 100_000,
    ]
    matching = {
        "a@" + "b." * 50_000 + "c": "[EMAIL]",
        "é a@b.c " * 5_000: "é [EMAIL] " * 5_000,
    }
    rows = [
        (None, "at 10.0.0.1"),
        *[(-1, "x@y.z")] * 2,
        *enumerate([*EDGE_CASE_TEXTS, *non_matching, *matching]),
    ]
    expected = [
        "at [IP]",
        "[EMAIL]",
        "[EMAIL]",
        "",
        *EDGE_CASE_TEXTS[1:],
        *non_matching,
        *matching.values(),
    ]
    result_df = (
        Sanitiser(min_contexts=3).apply(documents(spark, rows)).select("doc_id", "text")
    )
    assert [text for _, text in collect_sorted_rows(result_df)] == expected


def test_masks_identifying_terms_across_corpus_without_python_udfs(
    spark, written_plans
):
    cases = {
        # "Quillon" occurs only next to the email address; "Brandt" also occurs in one document without it.
        **{
            f"{n} the Quillon Brandt q@example.org": f"{n} the  [NAME] [EMAIL]"
            for n in range(8)
        },
        "😀 BRANDT, brandt and Brandts": "😀 [NAME], [WORD] and Brandts",
        "the only sighting of Vexley: 10.0.0.7": "the only sighting of Vexley: [IP]",
    }
    filler_texts = [f"the {generate_text(n, 5)}" for n in range(300)]
    duplicate_texts = [list(cases)[-1]] * 5
    rows = list(enumerate([*cases, *duplicate_texts, *filler_texts]))
    result_df = Sanitiser().apply(documents(spark, rows + [rows[8]] * 20))
    actual = {
        doc_id: (spans, text) for doc_id, spans, text in collect_sorted_rows(result_df)
    }
    assert [actual[doc_id][1] for doc_id, _ in rows] == [
        cases.get(text, text) for _, text in rows
    ]
    assert actual[0][0] == [("email", 21, 34), ("term", 6, 13), ("term", 14, 20)]
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        "".join([*written_plans, get_executed_plan(result_df)]),
    )


def sanitise_with_filler_docs(spark, texts):
    filler_texts = [
        f"From the desk of, regards card 12 34 {generate_text(-n, 5)}"
        for n in range(1000, 1300)
    ]
    result_df = Sanitiser().apply(documents(spark, enumerate([*texts, *filler_texts])))
    return [text for _, _, text in collect_sorted_rows(result_df)][: len(texts)]


def test_counts_term_entity_cooccurrence_across_whole_document(spark):
    signature = "the desk of " * 10
    cases = {}
    for n in range(10):
        distant_body, mixed_body, signed_body = (
            generate_text(100 * group + n, 40, vocabulary=10**12) for group in range(3)
        )
        adjacent_term = "Brandt" if n < 4 else ""
        cases |= {
            f"From Quillon\n{distant_body}\nq@example.org": f"From [NAME]\n{distant_body}\n[EMAIL]",
            f"From Brandt\n{mixed_body}\n{adjacent_term} b@example.org": f"From \n{mixed_body}\n [EMAIL]",
            f"From Vexley\n{signed_body}\n{signature}v@example.org": f"From \n{signed_body}\n{signature}[EMAIL]",
        }
    cases["regards QUILLON"] = "regards [NAME]"
    assert sanitise_with_filler_docs(spark, list(cases)) == list(cases.values())


def test_invalid_matches_do_not_truncate_context(spark):
    template = "From the desk of, regards {} {} 12 card {}, 34"
    texts = [
        template.format(marker, "Quillon", "4111 1111 1111 1111") for marker in "xy"
    ]
    assert sanitise_with_filler_docs(spark, texts) == [
        template.format(marker, "", "[CARD]") for marker in "xy"
    ]


def test_exact_and_near_duplicates_with_repeated_entity_do_not_trigger_term_masking(
    spark,
):
    text = f"Quillon q@example.org {generate_text(1, 80)} Quillon q@example.org"
    texts = [text, text, text.upper(), replace_words(text, [40])]
    assert sanitise_with_filler_docs(spark, texts) == [
        mask_spans(text, find_reference_spans(text)) for text in texts
    ]


def test_masks_custom_pii_kinds(spark):
    sanitiser = Sanitiser(kinds=[PiiKind("patient", "PAT-[0-9]+")])
    docs_df = documents(spark, [(1, "see PAT-17 or a@b.c")])
    assert collect_sorted_rows(sanitiser.apply(docs_df)) == [
        (1, [("patient", 4, 10)], "see [PATIENT] or a@b.c")
    ]
