"""Split a corpus into shards with equal row counts, stratified by source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from riskloom.llm.floods import salt_skewed_hashes
from riskloom.llm.scans import with_exclusive_scan
from riskloom.session import stage, stage_with_size

# Ranking windows are partitioned by sort-key range, so they never cover an entire source.
ROWS_PER_RANGE = 50_000
MIN_RANGES = 1024


def interleave_into_shards(
    df: DataFrame,
    n_shards: int,
    source: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and a consecutive zero-based ``slot`` within it.

    Each source is shuffled by a seeded hash of ``key``, and its n rows get the fractional ranks
    (rank + phase) / n. The corpus is sorted by fractional rank and split into shards whose sizes
    differ by at most one, so every shard, and every contiguous range within it, has the corpus's
    source distribution. A seeded per-source phase in [0, 1) prevents small sources from clustering
    in the same shards. The result is independent of input partitioning.

    Null is treated as a separate source. Rows with null or duplicate keys each get a slot, with
    ties broken by a hash of all columns. Heavily skewed keys are salted by physical row position,
    the only case in which input partitioning matters. Texts of any length pass through unchanged.
    All columns are preserved, except that existing ``shard`` and ``slot`` columns are overwritten.
    With fewer rows than shards, including empty input, the surplus shards are empty.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = df.select(
        struct("*").alias("row"),
        struct(col(source).alias("name")).alias("source"),
        xxhash64(lit(seed), *key).alias("draw"),
    )
    hashed, n_rows = salt_skewed_hashes(hashed, "draw", lit(1))
    n_rows = max(n_rows, 1)
    n_ranges = max(MIN_RANGES, n_rows // ROWS_PER_RANGE)
    sort_key = _hash_to_uniform(col("draw"))
    bucketed = hashed.withColumns(
        {"draw": sort_key, "range": floor(sort_key * n_ranges)}
    )

    range_sizes = stage(
        bucketed.groupBy("source", "range").agg(count("*").alias("ranks"))
    )
    source_sizes = range_sizes.groupBy("source").agg(
        F.sum("ranks").alias("source_rows")
    )
    range_offsets = with_exclusive_scan(
        range_sizes, ["source"], "range", {"ranks": F.sum}
    )
    ranges = stage_with_size(
        range_offsets.join(stage_with_size(source_sizes).join_side, "source")
    )

    # Fractional ranks depend only on row counts, so band sizes need no scan of the input.
    phase = _hash_to_uniform(xxhash64(lit(seed), "source"))
    fractional_rank = (col("rank") + phase) / col("source_rows")
    band_columns = {
        "fraction": fractional_rank,
        "band": floor(fractional_rank * n_ranges),
    }
    exploded_ranks = explode(expr("sequence(ranks_before, ranks_before + ranks - 1)"))
    all_ranks = ranges.rows.repartition("source", "range").withColumn(
        "rank", exploded_ranks
    )
    band_sizes = (
        all_ranks.withColumns(band_columns)
        .groupBy("band")
        .agg(count("*").alias("places"))
    )
    band_offsets = stage_with_size(
        with_exclusive_scan(band_sizes, [], "band", {"places": F.sum})
    )

    row_hash = xxhash64(to_json("row"))
    rank_in_range = _zero_based_row_number(["source", "range"], "draw", row_hash)
    ranked = bucketed.join(ranges.join_side, ["source", "range"])
    ranked = ranked.withColumn("rank", col("ranks_before") + rank_in_range).withColumns(
        band_columns
    )
    rank_in_band = _zero_based_row_number(["band"], "fraction", "source", "rank")
    indexed = ranked.join(band_offsets.join_side, "band")
    indexed = indexed.withColumn("place", col("places_before") + rank_in_band)

    sharded = indexed.withColumn("shard", expr(f"place * {n_shards} DIV {n_rows}"))
    slot = expr(f"place - (shard * {n_rows} + {n_shards - 1}) DIV {n_shards}")
    row = (
        col("row").withField("shard", col("shard").cast("int")).withField("slot", slot)
    )
    return sharded.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_to_uniform(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(2**53)


def _zero_based_row_number(
    partition_by: Sequence[str], *order_by: str | Column
) -> Column:
    return row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by)) - 1
