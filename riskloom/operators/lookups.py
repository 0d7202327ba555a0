"""Skew-tolerant joins between a large table and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from riskloom.session import MAX_BROADCAST_BYTES, checkpoint, stage_with_size

MAX_BROADCAST_ROWS = 1_000_000
# Keys that account for at least this fraction of the rows are treated as hot keys.
HOT_KEY_FRACTION = 0.001
N_SALTS = 64


class LookupTable:
    """A materialised lookup table whose measured size determines a safe join strategy."""

    def __init__(self, table: DataFrame) -> None:
        staged = stage_with_size(table, checkpoint)
        self.table = staged.rows
        self.is_small = (
            staged.n_rows <= MAX_BROADCAST_ROWS
            and staged.n_bytes <= MAX_BROADCAST_BYTES
        )

    def attach(
        self,
        rows: DataFrame,
        join_keys: Sequence[str],
        spread_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Inner- or left-join ``rows`` to the lookup table, handling skewed join keys.

        A small lookup table is broadcast to avoid shuffling ``rows``. A large one uses a sort-merge
        join: a scan first detects the hot keys, and only their rows are salted. The salt is a hash
        of ``spread_by``, which should vary within each hot key.
        """
        if self.is_small:
            return rows.join(broadcast(self.table), list(join_keys), how)
        key_hash = xxhash64(*join_keys)
        is_hot_key = key_hash.isin(
            rows.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_FRACTION)
            .first()[0]
        )
        n_salts = when(is_hot_key, N_SALTS).otherwise(1)
        salted_df = rows.withColumn("_salt", pmod(F.hash(spread_by), n_salts))
        replicated_df = self.table.withColumn(
            "_salt", explode(sequence(lit(0), n_salts - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*join_keys, "_salt"], how
        ).drop("_salt")
