"""Tests for ranks, running totals and lookups. Lowered limits force the large-table code paths."""

import itertools
import random

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from riskloom.operators import lookups, ordering
from riskloom.session import settings
from riskloom.sources.tables import create_small_dataframe
from tests.support import physical_plan, collect_sorted_rows


def test_flag_first_rows_is_exact_for_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MAX_SORTED_KEYS", 5)
    rng = random.Random(4)
    groups = {
        "clustered": [-(2**63), *range(-300, 300), 2**63 - 1],
        "single": [7],
        "spread": sorted({rng.getrandbits(64) - 2**63 for _ in range(200)}),
    }
    rows = [(name, key) for name, keys in groups.items() for key in keys]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "name STRING, key BIGINT"
    )
    counts = {
        "nobody": lit(0),
        "third": expr("n_rows DIV 3"),
        "everybody": col("n_rows"),
    }
    assert collect_sorted_rows(
        ordering.flag_first_rows(df, "name", [col("key")], counts)
    ) == [
        (name, key, False, rank < len(keys) // 3, True)
        for name, keys in groups.items()
        for rank, key in enumerate(keys)
    ]


def test_secondary_sort_keys_break_ties_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 1)
    df = spark.range(60).selectExpr("id", "id % 2 AS parity", "id DIV 40 AS coarse")
    sort_keys = [col("coarse"), col("id")]
    flagged_df = ordering.flag_first_rows(df, "parity", sort_keys, {"early": lit(5)})
    assert collect_sorted_rows(flagged_df.filter("early").select("id")) == [
        (i,) for i in range(10)
    ]


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(600).selectExpr(
        "id < 500 AS hot", "double(id) AS score", "id % 7 AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = ordering.with_running_totals(df, "score", ["n"], within=["hot"])
    expected = []
    for scores in (range(500), range(500, 600)):
        running_totals = list(itertools.accumulate(score % 7 for score in scores))
        expected += [
            (score, total, running_totals[-1])
            for score, total in zip(scores, running_totals)
        ]
    assert (
        collect_sorted_rows(totals_df.select("score", "n_so_far", "n_total"))
        == expected
    )


@pytest.mark.parametrize("limit", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_large_lookup_uses_salted_join_instead_of_broadcast(spark, monkeypatch, limit):
    skewed_df = spark.range(900).selectExpr("if(id < 800, 0, id) AS key", "id")
    lookup_df = spark.range(850).selectExpr("id AS key", "-id AS found")
    broadcast_join_df = lookups.LookupTable(lookup_df).attach(
        skewed_df, ["key"], "id", "left"
    )
    assert "BroadcastHashJoin" in physical_plan(broadcast_join_df)

    monkeypatch.setattr(lookups, limit, 10)
    static_plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, static_plan_conf):
        salted_join_df = lookups.LookupTable(lookup_df).attach(
            skewed_df, ["key"], "id", "left"
        )
        assert "Broadcast" not in physical_plan(salted_join_df)
        assert collect_sorted_rows(salted_join_df) == collect_sorted_rows(
            broadcast_join_df
        )
        partition_counts_df = salted_join_df.groupBy(spark_partition_id()).count()
        assert max(count for _, count in collect_sorted_rows(partition_counts_df)) < 300
