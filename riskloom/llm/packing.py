"""Pack documents into training sequences using best-fit decreasing.

Each document is encoded as its token ids plus an end token. Documents longer than the context
window are split into full windows and a remainder; others are never split (Ding et al., "Fewer
Truncations Improve Language Modeling", 2024). The pieces are hash-partitioned into pools of bounded
size, which are packed independently. Each pool is a representative sample of the lengths regardless
of corpus order, so it packs almost as tightly as the whole corpus, and the result does not depend
on input partitioning.

Null and empty texts produce only the end token. Duplicate rows and rows with a null id are packed
like any other, and length ties are broken by hash. Duplicate texts are distributed across pools by
id. Hot keys (many rows with the same id and text) are salted by row position, which is the only
case where input partitioning matters. Other columns are ignored; empty input returns no rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructType

from riskloom.llm.batches import (
    unflatten_bytes,
    enumerate_parts,
    flatten_bytes,
    sizes_to_offsets,
    find_run_boundaries,
    iter_text_slices,
)
from riskloom.llm.best_fit import best_fit_decreasing
from riskloom.llm.documents import whole_text
from riskloom.llm.encoder import ID_TYPE, Encoder
from riskloom.llm.floods import salt_skewed_hashes

# Per-row overhead in bytes, added to the text size when sizing pools.
ROW_BYTES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids, vocabulary file and target pool size in bytes."""

    window: int = 2048
    end_id: int = 1
    pad_id: int = 0
    vocabulary: str | None = None
    pool_bytes: int = 8 << 20


def pack_pieces(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per piece, with its position in its document and in its sequence.

    The columns are the id, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id`` and
    ``offset``. ``ids`` holds little-endian unsigned 32-bit integers. Sequence ids are unique but
    not consecutive.
    """
    pieces = _split_into_pieces(docs, config, id_column, text)
    schema_df = pieces.withColumns(
        {name: col("length") for name in ("sequence_id", "offset")}
    )
    packed = pieces.groupBy("pool").applyInArrow(
        lambda pool: _place(pool, config), schema_df.schema
    )
    return packed.drop("draw", "pool").withColumnRenamed("id", id_column)


def pack_sequences(
    docs: DataFrame,
    config: PackingConfig = PackingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per sequence of ``pack_pieces``, ready for training.

    The columns are ``sequence_id``, ``n_tokens``, ``doc_ids``, ``lengths`` and ``input_ids``.
    ``doc_ids`` and ``lengths`` list the pieces in order and can be used to build attention masks.
    ``input_ids`` is padded to the window length, unless ``n_tokens`` is a power of two.
    """
    schema = (
        StructType.fromDDL("sequence_id BIGINT, n_tokens BIGINT")
        .add("doc_ids", ArrayType(docs.select(id_column).schema[0].dataType))
        .add("lengths", ArrayType(IntegerType()))
        .add("input_ids", ArrayType(IntegerType()))
    )
    pools = _split_into_pieces(docs, config, id_column, text).groupBy("pool")
    return pools.applyInArrow(
        lambda pool: _assemble_sequences(_place(pool, config), config), schema
    )


def _split_into_pieces(
    docs: DataFrame, config: PackingConfig, id_column: str, text: str
) -> DataFrame:
    encoder = Encoder(docs.sparkSession, config.vocabulary)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                ids = np.insert(ids, offsets[1:], config.end_id)
                doc_lengths = np.diff(offsets) + 1
                row_indices, piece_indices = enumerate_parts(
                    -(-doc_lengths // config.window)
                )
                starts = piece_indices * config.window
                lengths = np.minimum(doc_lengths[row_indices] - starts, config.window)
                token_bytes = unflatten_bytes(
                    ids, sizes_to_offsets(lengths) * ID_TYPE.itemsize
                )
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice].take(row_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_lengths[row_indices],
                        "ids": token_bytes.cast(pa.binary()),
                        "draw": batch["draw"][row_slice].take(row_indices),
                    }
                )

    texts = docs.select(col(id_column).alias("id"), whole_text(text).alias("text"))
    hashed = texts.withColumn("draw", xxhash64("id", "text"))
    texts, n_bytes = salt_skewed_hashes(
        hashed, "draw", octet_length("text") + ROW_BYTES
    )
    fields = StructType.fromDDL(
        "start BIGINT, length BIGINT, doc_tokens BIGINT, ids BINARY"
    )
    pieces = texts.mapInArrow(
        encode_and_split,
        StructType([texts.schema["id"], *fields, texts.schema["draw"]]),
    )
    rehashed = pieces.withColumn("draw", xxhash64("draw", "start"))
    return rehashed.withColumn(
        "pool", pmod("draw", lit(n_bytes // config.pool_bytes + 1))
    )


def _place(pool: pa.Table, config: PackingConfig) -> pa.Table:
    """Bin-pack a pool's pieces, adding ``sequence_id`` and ``offset`` and sorting by them."""
    hash_order = np.argsort(pool["draw"].to_numpy())
    bin_ids, offsets = best_fit_decreasing(
        pool["length"].to_numpy()[hash_order], config.window
    )
    order = np.lexsort((offsets, bin_ids))
    sequence_ids = pool["pool"][0].as_py() << 32 | bin_ids[order]
    packed = pool.take(hash_order[order]).append_column(
        "sequence_id", pa.array(sequence_ids)
    )
    return packed.append_column("offset", pa.array(offsets[order]))


def _assemble_sequences(packed: pa.Table, config: PackingConfig) -> pa.Table:
    sequence_ids = packed["sequence_id"].to_numpy()
    lengths = packed["length"].to_numpy()
    boundaries = find_run_boundaries(sequence_ids)
    n_tokens = np.add.reduceat(lengths, boundaries[:-1])
    padded_lengths = np.where(n_tokens & (n_tokens - 1), config.window, n_tokens)
    ids = flatten_bytes(packed["ids"].combine_chunks())[0].view("<i4")
    ids = np.insert(
        ids, np.repeat(np.cumsum(n_tokens), padded_lengths - n_tokens), config.pad_id
    )
    return pa.table(
        {
            "sequence_id": sequence_ids[boundaries[:-1]],
            "n_tokens": n_tokens,
            "doc_ids": pa.ListArray.from_arrays(
                boundaries, packed["id"].combine_chunks()
            ),
            "lengths": pa.ListArray.from_arrays(boundaries, lengths.astype(np.int32)),
            "input_ids": pa.ListArray.from_arrays(
                sizes_to_offsets(padded_lengths), ids
            ),
        }
    )
