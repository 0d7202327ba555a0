"""Prefix scans over indexed rows, computed in two levels so no task processes an entire group."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, floor, lit

SPAN = 1024


def with_exclusive_scan(
    rows: DataFrame,
    keys: Sequence[str],
    index: str,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``<column>_before``: a running aggregate over the group's rows with a lower ``index``.

    ``aggregates`` maps columns to functions that can merge their own partial results, such as
    ``sum`` and ``max``. ``index`` must be an integer column that is unique within ``keys``. The
    first row of each group gets 0.
    """

    def aggregate_preceding(
        column: str, partition_by: Sequence[str], order_by: str
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(order_by)
        return aggregates[column](column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    bucketed = rows.withColumn("span", floor(col(index) / SPAN))
    span_totals = bucketed.groupBy(*keys, "span").agg(
        *(aggregates[name](name).alias(name) for name in aggregates)
    )
    carry_rows = span_totals.withColumns(
        {name: aggregate_preceding(name, keys, "span") for name in aggregates}
    )
    # Carry rows have a null index, so they sort first within their span.
    scan_columns = {
        f"{name}_before": coalesce(
            aggregate_preceding(name, [*keys, "span"], index), lit(0)
        )
        for name in aggregates
    }
    scanned = bucketed.unionByName(carry_rows, allowMissingColumns=True).withColumns(
        scan_columns
    )
    return scanned.filter(col(index).isNotNull()).drop("span")
