"""Exact ranks and running totals in groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from riskloom.operators.lookups import LookupTable
from riskloom.session import checkpoint

# Buckets per histogram when narrowing a cutoff's range, until few enough keys remain to sort.
N_BUCKETS = 1 << 15
MAX_SORTED_KEYS = 100_000

_EXTENT_AGGREGATES = (
    "count(*) AS n_rows",
    "min(place.by_0) AS low",
    "max(place.by_0) AS high",
)


def flag_first_rows(
    rows: DataFrame, group: str, order: Sequence[Column], counts: Mapping[str, Column]
) -> DataFrame:
    """Add a boolean column per entry in ``counts`` that flags the first N rows of each group.

    Equivalent to ``row_number() <= count`` over a window, but without shuffling or sorting the
    rows. Histograms of the leading sort column iteratively locate the last row within each cutoff,
    and every row's sort key is then compared with that boundary.

    ``order`` must be unique within a group and start with a BIGINT; it and ``group`` must not be
    null. Each count is an expression over a table of ``group`` and ``n_rows``, one row per group.
    """
    sort_key = struct(*(column.alias(f"by_{i}") for i, column in enumerate(order)))
    sort_keys_df = rows.select(group, sort_key.alias("place"))

    def get_candidates(cutoffs: LookupTable) -> DataFrame:
        return cutoffs.attach(sort_keys_df, [group], "place").filter(
            "place.by_0 BETWEEN low AND high"
        )

    group_stats_df = sort_keys_df.groupBy(group).agg(*map(expr, _EXTENT_AGGREGATES))
    ranks_df = group_stats_df.withColumns(
        {name: count.cast("bigint") for name, count in counts.items()}
    )
    cutoffs = LookupTable(
        ranks_df.unpivot(group_stats_df.columns, list(counts), "cut", "rank")
    )
    while cutoffs.table.filter(f"n_rows > {MAX_SORTED_KEYS} AND low < high").take(1):
        cutoffs = LookupTable(_narrow_to_rank_bucket(get_candidates(cutoffs), group))

    rank_window = Window.partitionBy(group, "cut").orderBy("place")
    boundaries_df = (
        get_candidates(cutoffs)
        .repartition(group)
        .withColumn("row_no", row_number().over(rank_window))
        .filter("row_no = rank")
        .groupBy(group)
        .agg(
            *(
                expr(f"max(if(cut = '{name}', place, NULL)) AS {name}")
                for name in counts
            )
        )
    )
    flags = (coalesce(sort_key <= col(name), lit(False)).alias(name) for name in counts)
    return (
        LookupTable(boundaries_df)
        .attach(rows, [group], order[0], "left")
        .select(*rows.columns, *flags)
    )


def _narrow_to_rank_bucket(candidates_df: DataFrame, group: str) -> DataFrame:
    """Split each cutoff's range into buckets and keep the bucket containing the target rank."""
    bucket = expr(
        f"place.by_0 DIV (high DIV {N_BUCKETS} - low DIV {N_BUCKETS} + 1) AS bucket"
    )
    histogram_df = candidates_df.groupBy(group, "cut", "rank", bucket).agg(
        *map(expr, _EXTENT_AGGREGATES)
    )
    cumulative_count = F.sum("n_rows").over(
        Window.partitionBy(group, "cut").orderBy("bucket")
    )
    ranked_df = histogram_df.withColumn(
        "rank", expr("rank + n_rows") - cumulative_count
    )
    return ranked_df.filter("rank BETWEEN 1 AND n_rows").drop("bucket")


def with_running_totals(
    rows: DataFrame,
    order: str,
    value_columns: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and the group total ``<column>_total``.

    ``order`` must be unique in each ``within`` group. Rows are range-partitioned into similar
    sizes; each partition is summed independently and offset by the preceding partitions' totals.
    """
    partitioned_df = rows.repartitionByRange(*within, order).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    keys = [*within, "range_no"]
    group_window = Window.partitionBy(*within)
    preceding_window = group_window.orderBy("range_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in value_columns)
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            zeroifnull(F.sum(column).over(preceding_window)).alias(f"{column}_so_far")
            for column in value_columns
        ),
        *(
            F.sum(column).over(group_window).alias(f"{column}_total")
            for column in value_columns
        ),
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"{column}_so_far": col(f"{column}_so_far") + F.sum(column).over(running_window)
        for column in value_columns
    }
    with_offsets_df = LookupTable(offsets_df).attach(
        partitioned_df, keys, spread_by=order
    )
    return with_offsets_df.withColumns(running_totals).drop("range_no")
