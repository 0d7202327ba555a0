"""Tests for PII and quasi-identifier redaction. All addresses, numbers and people are fictional."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from riskloom.llm.mentions import PII_DETECTORS, find_mentions, build_phrase_detector
from riskloom.llm.queries import personal_data_spans
from riskloom.llm.sanitisation import SanitisationPolicy, compute_disclosures, sanitise
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    assert_extra_columns_preserved,
    row_counts,
    documents,
    random_text,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind, text):
    digits = [int(char) for char in re.findall("[0-9]", text)]
    if kind == "card":
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return 16 <= len(digits) <= 19 and sum(digits[::-2] + doubled) % 10 == 0
    if kind == "ip":
        return max(map(int, text.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_detectors_match_reference_patterns():
    rng = random.Random(1)
    fragments = [*"a_@..--  +(é01", "b.c", "255", "256.", "0007.", "1.2.", "+1 555"]
    fragments.append("4111 1111 1111 1111")
    kind_counts = Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=12))
        actual = [mention[:3] for mention in find_mentions(text, PII_DETECTORS)]
        assert actual == reference_spans(text)
        kind_counts.update(kind for kind, _, _ in actual)
    assert kind_counts.keys() == PATTERNS.keys()


def test_scans_long_character_runs_in_linear_time():
    text = f"{'a' * 10**6} {'7' * 10**6} x@y.example"
    assert [mention.entity for mention in find_mentions(text, PII_DETECTORS)] == [
        "email:x@y.example"
    ]


def test_report_matches_reference_spans(spark, corpus_dir, corpus):
    rows = sorted(personal_data_spans(spark, corpus_dir).collect())
    for row, (doc_id, text) in zip(rows, corpus, strict=True):
        spans = reference_spans(text)
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert row[:6] == (
            doc_id,
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialised) and bool(row.spans) == bool(spans)


@pytest.fixture
def village(spark):
    """Build a corpus where occupation, village and postcode identify Ann; "note" and county do not."""
    ann_texts = [
        f"Note {letter}: the Beekeeper of Elmwick, 94117, is Ann@a.example"
        for letter in "abc"
    ]
    ann_texts[0] += " and so on" * 20 + " Elmwick"
    duplicate_texts = ["Quillon is bob@b.example"] * 5
    other_texts = [
        f"note {'abc'[i % 3]}: the and so on of Oakby is 941{i + 20}" for i in range(40)
    ]
    return documents(
        spark, enumerate([*ann_texts, *duplicate_texts, *other_texts, "a beekeeper"])
    )


def test_disclosure_is_mutual_information_over_information_content(village):
    rows_by_term = {row.term: row for row in compute_disclosures(village).collect()}
    assert {row.entity for row in rows_by_term.values()} == {"email:ann@a.example"}
    for term, n_term in {
        "elmwick": 3,
        "beekeeper": 4,
        "9411*": 3,
        "941**": 43,
        "note": 43,
    }.items():
        expected = math.log((3 / 49) / (3 / 49 * n_term / 49)) / -math.log(3 / 49)
        assert rows_by_term[term][2:] == (3, 3, n_term, pytest.approx(expected))


@pytest.mark.usefixtures("any_join")
def test_generalises_or_removes_quasi_identifiers(village):
    policy = SanitisationPolicy(
        max_disclosure=0.8, taxonomy={"elmwick": "wessex", "oakby": "wessex"}
    )
    before = sorted(village.collect())
    after = sorted(sanitise(village, policy).collect())
    assert after[1].text == "Note b: the [REMOVED] of wessex, 941**, is [EMAIL]"
    assert [
        (span.kind, before[1].text[span.start : span.end]) for span in after[1].spans
    ] == [
        ("email", "Ann@a.example"),
        ("term", "Beekeeper"),
        ("term", "Elmwick"),
        ("term", "94117"),
    ]
    assert after[0].text.endswith("so on wessex")
    assert {row.text for row in after[3:8]} == {"Quillon is [EMAIL]"}
    assert [row.text for row in after[8:]] == [row.text for row in before[8:]]


@pytest.mark.usefixtures("any_join")
def test_redacts_term_regardless_of_distance_from_mention(spark):
    fillers = [random_text(1, n_words) for n_words in (1, 1000, 1001, 1002)]
    pii_texts = [f"Quillon {filler} ann@a.example 10.0.0.1" for filler in fillers]
    other_texts = [f"{fillers[-1]} n{i}" for i in range(40)]
    docs_df = documents(spark, enumerate(pii_texts + other_texts))
    assert row_counts(
        compute_disclosures(docs_df).filter("term = 'quillon'")
    ) == Counter(
        (entity, "quillon", 4, 4, 4, 1.0)
        for entity in ("email:ann@a.example", "ip:10.0.0.1")
    )
    redacted_texts = [f"[REMOVED] {filler} [EMAIL] [IP]" for filler in fillers]
    assert [
        row.text for row in sorted(sanitise(docs_df).collect())
    ] == redacted_texts + other_texts


def test_name_inside_email_address_counts_as_cooccurrence(spark):
    texts = [
        "Ask Quillon: quillon@a.example",
        "Ask quillon@a.example",
        "quillon@a.example",
    ]
    rows = sorted(
        sanitise(documents(spark, enumerate(texts + ["Ask me"] * 40))).collect()
    )
    assert rows[0].text == "Ask [REMOVED]: [EMAIL]"


def test_two_distinct_texts_trigger_term_redaction(spark):
    texts = ["Ask Quillon: bob@b.example", "Quillon, bob@b.example", *["Ask me"] * 40]
    rows = sorted(sanitise(documents(spark, enumerate(texts))).collect())
    redacted_texts = ["Ask [REMOVED]: [EMAIL]", "[REMOVED], [EMAIL]"]
    assert [row.text for row in rows] == redacted_texts + texts[2:]


def test_everywhere_option_generalises_terms_in_documents_without_mention(spark):
    texts = [f"Day {i}: insulin for diabetes" for i in range(9)] + ["Insulin for me"]
    texts += [f"Day {i}: aspirin for me" for i in range(90)]
    taxonomy = {"insulin": "medicine", "aspirin": "medicine"}
    policy = SanitisationPolicy(
        [build_phrase_detector(["diabetes"])], taxonomy=taxonomy, everywhere=True
    )
    rows = sorted(sanitise(documents(spark, enumerate(texts)), policy).collect())
    assert [row.text for row in rows[8:]] == [
        "Day 8: medicine for [NAMED]",
        "medicine for me",
        *texts[10:],
    ]


def test_redacts_named_entities_and_overlapping_spans(spark):
    policy = SanitisationPolicy(
        detectors=[*PII_DETECTORS, build_phrase_detector(["Jo", "Jo Quill"])]
    )
    docs_df = documents(
        spark, [(i, f"JO QUILL, Joy{i}: +1.20.255.100 55!") for i in range(3)]
    )
    assert (
        sorted(sanitise(docs_df, policy).collect())[0].text == "[NAMED], Joy0: [PHONE]!"
    )


def test_handles_edge_case_rows(spark):
    pii_rows = [(None, "😀 10.0.0.1")] * 2 + [(9, f"{LONG_TEXT} x@y.example")]
    docs_df = documents(spark, EDGE_CASE_ROWS + pii_rows)
    result_df = sanitise(docs_df, spans=None)
    assert result_df.columns == docs_df.columns
    expected = EDGE_CASE_ROWS + [(None, "😀 [IP]")] * 2 + [(9, f"{LONG_TEXT} [EMAIL]")]
    assert row_counts(result_df, "doc_id", "text") == Counter(expected)
    assert_extra_columns_preserved(result_df)


def test_empty_input(nothing):
    assert sanitise(nothing).collect() == []
