"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
from collections import Counter

import duckdb
import pytest

from riskloom import session
from riskloom.llm.decontamination import drop_contaminated, find_contamination
from riskloom.llm.queries import benchmark_contamination
from riskloom.llm.queries_sql import BENCHMARK_CONTAINMENT_SQL
from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    assert_extra_columns_preserved,
    row_counts,
    documents,
    random_text,
    has_no_python_udfs,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, connect, physical_plan

EDGE_CASE_ITEMS = [
    (1, None),
    (2, ""),
    (3, "ONE!"),
    (4, LONG_TEXT[-70:].partition(" ")[2]),
    (4, LONG_TEXT[-70:].partition(" ")[2]),
    (None, random_text(3, 40).replace(" ", ",\n")),
    (5, random_text(4, 20)),
    (6, random_text(1, 2)),
]
CONTAMINATED = (3, 5, 6, 7, 9, 10, 12)


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id BIGINT, text STRING")
    )


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_benchmark_contamination_matches_sql(spark, corpus_dir):
    result_df = benchmark_contamination(spark, corpus_dir)
    assert_matches_sql(result_df, connect(corpus_dir), BENCHMARK_CONTAINMENT_SQL)


@pytest.mark.usefixtures("any_join")
def test_no_false_negatives_near_containment_threshold(spark, monkeypatch):
    def stage_with_plan_check(df, original_stage=session.stage):
        assert (
            has_no_python_udfs(df)
            and physical_plan(df).count("regexp_extract_all") <= 1
        )
        return original_stage(df)

    monkeypatch.setattr(session, "stage", stage_with_plan_check)
    rng = random.Random(5)
    instruction = "which of the following is the best answer " * 2
    items = [
        instruction * (i % 2) + random_text(100 + i, 5 + i * i // 12) for i in range(40)
    ]
    texts = [instruction]
    for i in range(300):
        source_shingles = sorted(shingles(rng.choice(items)))
        sampled = rng.sample(
            source_shingles, round(len(source_shingles) * rng.uniform(0.7, 0.9))
        )
        texts.append(
            " z ".join([random_text(i, rng.choice([0, 500])), *map(" ".join, sampled)])
        )

    docs_df = documents(spark, enumerate(texts))
    item_shingles = list(map(shingles, items))
    result_df = find_contamination(docs_df, benchmark(spark, enumerate(items)))
    containments = [
        [len(item & doc) / len(item) for item in item_shingles]
        for doc in map(shingles, texts)
    ]
    expected = [
        [(i, score) for i, score in enumerate(row) if score >= 0.8]
        for row in containments
    ]
    assert [
        list(map(tuple, row["items"])) for row in sorted(result_df.collect())
    ] == expected
    assert 100 < sum(map(bool, expected)) < 250


def test_finds_short_and_cjk_items_in_longer_documents(spark):
    items = [
        "zebu",
        "red kite",
        "a b c",
        "k l m n",
        "p q r s t u",
        "山上有一座很老的小庙",
    ]
    texts = [
        f"{random_text(i, 30)} 从前{item}里面 {random_text(i, 9)}"
        for i, item in enumerate(items)
    ]
    texts += ["zebus kite red a b x c k l m 山上有一座 " + "aé" * 50_000]
    docs_df = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    rows = sorted(find_contamination(docs_df, benchmark_df).collect())
    assert [row["items"] for row in rows] == [[(i, 1.0)] for i in range(len(items))] + [
        []
    ]

    duck = duckdb.connect()
    duck.register("documents", docs_df.select("doc_id", "text").toArrow())
    duck.register("benchmark", benchmark_df.select("item_id", "text").toArrow())
    assert sorted(duck.sql(BENCHMARK_CONTAINMENT_SQL).fetchall()) == [
        row[:4] for row in rows
    ]


def test_reports_contamination_for_edge_case_rows(spark, awkward):
    result_df = find_contamination(awkward, benchmark(spark, EDGE_CASE_ITEMS))
    assert row_counts(
        result_df, "doc_id", "contaminated", "n_items", "containment"
    ) == Counter(
        (row[0], *[i in CONTAMINATED] * 3) for i, row in enumerate(EDGE_CASE_ROWS)
    )


def test_drops_only_contaminated_rows(spark, awkward):
    clean_df = drop_contaminated(awkward, benchmark(spark, EDGE_CASE_ITEMS))
    expected = (row for i, row in enumerate(EDGE_CASE_ROWS) if i not in CONTAMINATED)
    assert clean_df.columns == awkward.columns and row_counts(
        clean_df, "doc_id", "text"
    ) == Counter(expected)
    assert_extra_columns_preserved(clean_df)


def test_empty_corpus_or_benchmark(spark, awkward, nothing):
    assert (
        find_contamination(nothing, benchmark(spark, EDGE_CASE_ITEMS)).collect() == []
    )
    assert drop_contaminated(awkward, benchmark(spark, [])).count() == len(
        EDGE_CASE_ROWS
    )
