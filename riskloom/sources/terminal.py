"""Console output for DataFrames of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from riskloom.session import stage_with_size

PIECE_BYTES = 16 << 20


def print_rows(df: DataFrame, order: Sequence[str] = ()) -> None:
    """Print a header and all rows as tab-separated values, without truncation.

    Rows are sorted by the ``order`` columns if given, and otherwise keep their input order. They
    are fetched one partition at a time to bound driver memory.
    """
    table = stage_with_size(df.withColumn("_place", monotonically_increasing_id()))
    partitioned_df = table.rows.repartitionByRange(
        table.n_bytes // PIECE_BYTES + 1, *order, "_place"
    )
    print(*df.columns, sep="\t")
    for row in (
        partitioned_df.sortWithinPartitions(*order, "_place")
        .drop("_place")
        .toLocalIterator()
    ):
        print(*("NULL" if value is None else value for value in row), sep="\t")
    print(end="", flush=True)
