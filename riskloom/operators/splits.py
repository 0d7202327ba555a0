"""Stratified splits and folds with exact sizes.

Rows are assigned by a seeded hash of their key, so assignments are independent of row order and
partitioning, and are deterministic across task retries.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from riskloom.functions.sql_text import identifier, literal
from riskloom.operators.ordering import flag_first_rows
from riskloom.session import stage

HOLDOUT_FRACTION = Fraction(1, 5)
TRAIN_TEST = ("train", "test")
OFFLINE_ONLINE = ("offline", "online")

MIN_COPIES_PER_CHUNK = 1_000


def random_order(key: Sequence[str], seed: str) -> list[Column]:
    """Return two independent 64-bit key hashes for a seeded random order with negligible ties."""
    # xxhash64 skips nulls, so null flags are needed to distinguish (NULL, 1) from (1, NULL).
    hash_args = ", ".join(
        f"isnull({column}), {column}" for column in map(identifier, key)
    )
    return [expr(f"xxhash64({salt}, {literal(seed)}, {hash_args})") for salt in (0, 1)]


def stratified_split(
    rows: DataFrame,
    key: Sequence[str],
    split_names: tuple[str, str] = TRAIN_TEST,
    label: str = "label",
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = 0,
    smaller_label_first: bool = False,
) -> DataFrame:
    """Add ``side``, assigning exactly ``ceil(fraction * n)`` random rows to ``split_names[1]``.

    Holdout rows are allocated to classes proportionally, using the largest remainder method. Ties
    between remainders go to the larger label, which favours the positive class, unless
    ``smaller_label_first`` is set.

    ``key`` must be unique; see ``with_copy_id`` for tables without a unique key. Splits with
    different ``split_names`` are independent, so they can be nested.
    """
    order = random_order(key, f"{split_names[1]}/{seed}")
    holdout_count = _class_holdout_count(label, fraction, smaller_label_first)
    flagged = flag_first_rows(rows, label, order, {"held_out": holdout_count})
    split_name = when(col("held_out"), split_names[1]).otherwise(split_names[0])
    return flagged.withColumn("side", split_name).drop("held_out")


def _class_holdout_count(
    label: str, fraction: Fraction, smaller_label_first: bool
) -> Column:
    """Return the holdout row count for each class. The windows process only one row per class."""
    total = "sum(n_rows) OVER ()"
    n_holdout = _ceil_fraction(total, fraction)
    numerator = f"({n_holdout} * CAST(n_rows AS DECIMAL(18)))"
    base_count = expr(f"{numerator} DIV {total}")
    remainder = expr(f"{numerator} % {total}")
    n_unallocated = expr(n_holdout) - F.sum(base_count).over(Window.partitionBy())
    window = Window.orderBy(
        remainder.desc(), (asc if smaller_label_first else desc)(label)
    )
    return base_count + (row_number().over(window) <= n_unallocated).cast("int")


def _ceil_fraction(count_sql: str, fraction: Fraction) -> str:
    return f"(({count_sql} * {fraction.numerator}BD + {fraction.denominator - 1}) DIV {fraction.denominator})"


def split_by_recency(
    rows: DataFrame, recency_col: str, fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Add ``side``, assigning the top ``ceil(fraction * n)`` rows by a unique BIGINT to test."""
    n_older = expr(f"n_rows - {_ceil_fraction('n_rows', fraction)}")
    grouped = rows.withColumn("is_dated", col(recency_col).isNotNull())
    flagged = flag_first_rows(
        grouped, "is_dated", [col(recency_col)], {"is_older": n_older}
    )
    return flagged.select(*rows.columns, expr("if(is_older, 'train', 'test') AS side"))


def hash_split_side(
    key: Sequence[str],
    split_names: tuple[str, str] = OFFLINE_ONLINE,
    fraction: Fraction = HOLDOUT_FRACTION,
    seed: int = 0,
) -> Column:
    """Assign a split from the key hash alone, so ``fraction`` is met only in expectation."""
    key_hash = random_order(key, f"{split_names[1]}/{seed}")[0]
    is_holdout = pmod(key_hash, lit(fraction.denominator)) < fraction.numerator
    return when(is_holdout, split_names[1]).otherwise(split_names[0])


def assign_folds(
    rows: DataFrame,
    order: Sequence[Column],
    folds: Mapping[str, int],
    label: str = "label",
) -> DataFrame:
    """Add a zero-based fold index for each column name and fold count in ``folds``.

    Within each class, folds are contiguous ranges in ``order`` and differ in size by at most one.
    """
    if min(folds.values()) < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    boundaries = {
        f"{name}_before_{fold}": expr(_ceil_fraction("n_rows", Fraction(fold, n_folds)))
        for name, n_folds in folds.items()
        for fold in range(1, n_folds)
    }
    fold_cols = {
        name: sum(
            (~col(f"{name}_before_{fold}")).cast("int") for fold in range(1, n_folds)
        )
        for name, n_folds in folds.items()
    }
    return (
        flag_first_rows(rows, label, order, boundaries)
        .withColumns(fold_cols)
        .drop(*boundaries)
    )


def with_copy_id(rows: DataFrame) -> DataFrame:
    """Add the surrogate key ``copy_id``: a 128-bit row hash and a sequence number per duplicate.

    Duplicates are collapsed into counts before the shuffle and expanded again after it. Heavily
    duplicated rows are expanded in chunks distributed across tasks to avoid skew.
    """
    # Grouping normalizes -0.0 to 0.0, so track negative zeros in a separate column.
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    neg_zero_flags = (
        expr(f"{c} = 0 AND pow({c}, -1) < 0") for c in map(identifier, float_cols)
    )
    flagged = rows.withColumn(
        "minus_zeros", array(*neg_zero_flags).cast("ARRAY<BOOLEAN>")
    )
    restored_cols = {
        name: expr(f"if(minus_zeros[{i}], -{identifier(name)}, {identifier(name)})")
        for i, name in enumerate(float_cols)
    }
    row_hash = struct(*random_order(flagged.columns, "content"))
    counts = flagged.groupBy(*flagged.columns).agg(expr("count(*) AS n_copies"))
    counts = stage(counts.withColumn("content", row_hash))
    # Square-root sizing keeps both the array of chunks and each chunk's array of copies small.
    chunk_size = expr(f"greatest({MIN_COPIES_PER_CHUNK}, ceil(sqrt(n_copies)))")
    with_chunk_size = counts.withColumn("chunk_size", chunk_size)
    unskewed = with_chunk_size.filter(f"n_copies <= {MIN_COPIES_PER_CHUNK}").withColumn(
        "first_no", expr("1L")
    )
    skewed = (
        with_chunk_size.filter(f"n_copies > {MIN_COPIES_PER_CHUNK}")
        .withColumn("first_no", expr("explode(sequence(1L, n_copies, chunk_size))"))
        .repartition(
            rows.sparkSession.sparkContext.defaultParallelism, "content", "first_no"
        )
    )
    copy_no = "explode(sequence(first_no, least(first_no + chunk_size - 1, n_copies)))"
    expanded = (
        unskewed.union(skewed)
        .withColumn("copy_no", expr(copy_no))
        .withColumns(restored_cols)
    )
    return expanded.select(*rows.columns, expr("struct(content, copy_no) AS copy_id"))
