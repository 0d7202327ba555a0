"""Tests that dataset splits preserve all rows and are exactly sized, randomised and reproducible."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from riskloom.operators import splits
from riskloom.operators.labelled import class_balance, with_balanced_weights
from riskloom.plans import exports, exports_sql, preparation
from riskloom.plans.common_sql import FEATURE_COLUMNS_SQL, usable_rows_sql
from riskloom.sources.tables import create_small_dataframe
from riskloom.streaming.labelled import stream_split_offline_rows
from tests.support import collect_sorted_rows


def make_labelled_rows(spark, class_sizes):
    labels = [label for label, size in enumerate(class_sizes) for _ in range(size)]
    return create_small_dataframe(spark, enumerate(labels), "id BIGINT, label INT")


def expected_holdout_counts(labels) -> Counter:
    n_holdout = math.ceil(Fraction(len(labels), 5))
    n_positive = math.floor(
        Fraction(n_holdout * int(sum(labels)), len(labels)) + Fraction(1, 2)
    )
    return Counter({0: n_holdout - n_positive, 1: n_positive})


@pytest.mark.parametrize(
    ("sizes", "smaller_label_first", "expected"),
    [
        ((348, 51), False, {0: 70, 1: 10}),
        ((2, 2), False, {1: 1}),
        ((2, 2), True, {0: 1}),
        ((1, 1, 1, 1, 1, 1, 5), True, {0: 1, 6: 2}),
        ((), False, {}),
    ],
)
def test_stratified_split_holds_out_expected_count_per_class(
    spark, sizes, smaller_label_first, expected
):
    df = make_labelled_rows(spark, sizes)
    split_rows = collect_sorted_rows(
        splits.stratified_split(df, ["id"], smaller_label_first=smaller_label_first)
    )
    assert [row[:2] for row in split_rows] == collect_sorted_rows(df)
    assert Counter(label for _, label, side in split_rows if side == "test") == expected


def test_holdout_counts_are_exact_for_trillions_of_rows(spark):
    class_sizes = [(0, 6_000_000_000_001), (1, 1_000_000_000_003)]
    holdout_count = splits._class_holdout_count(
        "label", Fraction(1, 5), smaller_label_first=False
    )
    counts_df = create_small_dataframe(
        spark, class_sizes, "label INT, n_rows BIGINT"
    ).select("label", holdout_count)
    assert collect_sorted_rows(counts_df) == [
        (0, 1_200_000_000_000),
        (1, 200_000_000_001),
    ]


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = make_labelled_rows(spark, (300, 100))
    baseline_rows = collect_sorted_rows(splits.stratified_split(df, ["id"]))
    reordered_df = df.orderBy(desc("id")).repartition(7)
    assert (
        collect_sorted_rows(splits.stratified_split(reordered_df, ["id"]))
        == baseline_rows
    )
    assert (
        collect_sorted_rows(splits.stratified_split(df, ["id"], seed=1))
        != baseline_rows
    )


def test_copy_id_numbers_duplicates_and_spreads_skew_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(splits, "MIN_COPIES_PER_CHUNK", 10)
    input_rows = [(1, None)] * 995 + [(None, 1)] * 10 + [(2, 2)]
    numbered_df = splits.with_copy_id(
        create_small_dataframe(spark, input_rows, "a INT, b INT")
    )
    assert Counter(
        collect_sorted_rows(numbered_df.select("a", "b", "copy_id.copy_no"))
    ) == Counter(
        (*row, copy_no)
        for row, count in Counter(input_rows).items()
        for copy_no in range(1, count + 1)
    )
    partition_counts_df = numbered_df.groupBy(spark_partition_id()).count()
    assert max(count for _, count in collect_sorted_rows(partition_counts_df)) < 995
    assert numbered_df.select("copy_id").distinct().count() == len(input_rows)


def test_copy_id_preserves_signed_zero(spark):
    input_rows = [(-0.0, 0.0), (0.0, -0.0), (0.0, 0.0), (-0.0, 0.0), (None, -1.0)]
    numbered_df = splits.with_copy_id(
        create_small_dataframe(spark, input_rows, "a FLOAT, b DOUBLE")
    )
    assert sorted(
        map(str, collect_sorted_rows(numbered_df.select("a", "b")))
    ) == sorted(map(str, input_rows))
    assert numbered_df.select("copy_id").distinct().count() == len(input_rows)


def test_duplicate_rows_are_split_80_20(spark):
    df = splits.with_copy_id(
        create_small_dataframe(spark, [(1, 27.5)] * 10, "label INT, bmi FLOAT")
    )
    split_counts_df = splits.stratified_split(df, ["copy_id"]).groupBy("side").count()
    assert collect_sorted_rows(split_counts_df) == [("test", 2), ("train", 8)]


def test_assign_folds_handles_small_classes_and_rejects_single_fold(spark):
    folds_df = splits.assign_folds(
        make_labelled_rows(spark, (4, 1, 2)), [col("id")], {"fold": 3}
    )
    assert [row[2] for row in collect_sorted_rows(folds_df)] == [0, 0, 1, 2, 0, 0, 1]
    with pytest.raises(ValueError, match="two folds"):
        splits.assign_folds(folds_df, [col("id")], {"fold": 1})


def test_recency_split_holds_out_latest_20_percent(spark):
    split_df = splits.split_by_recency(spark.range(0, 110, 10), "id")
    assert collect_sorted_rows(split_df.filter("side = 'test'").select("id")) == [
        (80,),
        (90,),
        (100,),
    ]


@pytest.mark.parametrize(
    ("sizes", "weights", "balance"),
    [
        ((8, 2), {0: 0.625, 1: 2.5}, (8, 2, 4.0)),
        ((3,), {0: 1.0}, (3, 0, None)),
        ((), {}, (0, 0, None)),
    ],
)
def test_class_weights(spark, sizes, weights, balance):
    df = make_labelled_rows(spark, sizes)
    assert (
        dict(collect_sorted_rows(with_balanced_weights(df).select("label", "weight")))
        == weights
    )
    assert collect_sorted_rows(class_balance(df)) == [balance]


def test_train_test_split_of_offline_table(spark, data_dir, duck):
    split_rows = collect_sorted_rows(preparation.split_train_test(spark, data_dir))
    expected = duck.sql(
        f"SELECT row_id, label FROM {usable_rows_sql()} ORDER BY row_id"
    ).fetchall()
    assert [row[:2] for row in split_rows] == expected
    holdout_counts = Counter(label for _, label, side in split_rows if side == "test")
    assert holdout_counts == expected_holdout_counts([label for _, label in expected])
    for subset in (
        split_rows[:2000],
        split_rows[-2000:],
        split_rows[::2],
        split_rows[::5],
    ):
        assert sum(row[2] == "test" for row in subset) / len(subset) == pytest.approx(
            0.2, abs=0.04
        )


def test_keyless_split_preserves_duplicates(spark, data_dir, duck):
    split_table = preparation.split_keyless_rows(spark, data_dir).toArrow()
    source_sql = usable_rows_sql("survey_rows", "diabetes_binary")
    expected = duck.sql(f"SELECT label::FLOAT, {FEATURE_COLUMNS_SQL} FROM {source_sql}")
    assert collect_sorted_rows(split_table.drop("side")) == collect_sorted_rows(
        expected.to_arrow_table()
    )
    online_counts = Counter(
        row[1] for row in collect_sorted_rows(split_table) if row[0] == "online"
    )
    assert online_counts == expected_holdout_counts(
        split_table["diabetesbinary"].to_pylist()
    )


def test_multiclass_split_allocates_holdout_by_largest_remainder(spark, data_dir, duck):
    split_rows = collect_sorted_rows(preparation.split_multiclass_rows(spark, data_dir))
    labelled_sql = (
        "SELECT vec_id, label FROM embeddings WHERE label IS NOT NULL ORDER BY vec_id"
    )
    input_rows = duck.sql(labelled_sql).fetchall()
    assert [row[:2] for row in split_rows] == input_rows
    class_sizes = Counter(label for _, label in input_rows)
    n_holdout = math.ceil(len(input_rows) / 5)
    expected_counts = Counter(
        {
            label: n_holdout * size // len(input_rows)
            for label, size in class_sizes.items()
        }
    )
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(n_holdout * class_sizes[label] % len(input_rows)), label),
    )
    expected_counts.update(by_remainder[: n_holdout - expected_counts.total()])
    assert (
        Counter(label for _, label, side in split_rows if side == "test")
        == expected_counts
    )


def test_export_split_contains_exactly_the_valid_rows(spark, data_dir, duck):
    split_rows = collect_sorted_rows(exports.split_survey_export(spark, data_dir))
    valid_sql = f"SELECT diabetesbinary, {FEATURE_COLUMNS_SQL} FROM ({exports_sql.TYPED_LINES_SQL}) WHERE status = 'ok'"
    input_counts = Counter(duck.sql(valid_sql).fetchall())
    offline_counts = Counter(row[1:] for row in split_rows if row[0] == "offline")
    assert offline_counts <= input_counts
    holdout_rows = list((input_counts - offline_counts).elements())
    online_counts = Counter(row[1:] for row in split_rows if row[0] == "online")
    assert online_counts == Counter((None, *row[1:]) for row in holdout_rows)
    assert Counter(row[0] for row in holdout_rows) == expected_holdout_counts(
        [row[0] for row in input_counts.elements()]
    )


def test_streaming_split_matches_batch_and_holds_out_about_20_percent(spark, data_dir):
    split_rows = collect_sorted_rows(stream_split_offline_rows(spark, data_dir))
    batch_df = preparation.read_valid_offline_rows(spark, data_dir)
    assert split_rows == collect_sorted_rows(
        batch_df.select("row_id", "label", splits.hash_split_side(["row_id"]))
    )
    online_counts = Counter(label for _, label, side in split_rows if side == "online")
    for label, size in Counter(row[1] for row in split_rows).items():
        assert abs(online_counts[label] - size / 5) <= 2 * math.sqrt(size) + 1
