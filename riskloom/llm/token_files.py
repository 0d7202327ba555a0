"""Count tokens per document in flat, unindexed files of token ids."""

import re
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    explode,
    expr,
    get,
    posexplode,
    size,
)

from riskloom.llm.scans import with_exclusive_scan
from riskloom.session import stage, stage_with_size

BLOCKS_PER_TASK = 64

_BOUNDARIES_SCHEMA = "file STRING, block BIGINT, ends ARRAY<BIGINT>, cut_off BOOLEAN"


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 21,
) -> DataFrame:
    """Return one row per document in the files under ``path``.

    The files contain token ids of NumPy type ``dtype``, with ``separator`` after each document.
    The output columns are ``file``, ``doc_no`` (zero-based within the file), ``start`` (token
    offset in the file), ``n_tokens`` (excluding the separator) and ``terminated``.

    Files of any size are read in independent blocks. A prefix scan gives each block the number of
    preceding documents and the last end offset, so a document may span any number of blocks.
    Spark can only read binary files in full, so tasks open them through Arrow filesystems.

    Consecutive separators delimit an empty document. Tokens after a file's last separator form a
    document with ``terminated`` set to false; trailing bytes shorter than one token id are ignored.
    Duplicate documents are preserved. Empty files and empty directories produce no rows.
    """
    bytes_per_token = np.dtype(dtype).itemsize
    if not np.iinfo(dtype).min <= separator <= np.iinfo(dtype).max:
        raise ValueError(f"Ids of type {dtype} cannot be {separator}.")

    def find_boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(batch.to_pylist()):
                block_start = block["block"] * block_tokens
                block_end = min(block_start + block_tokens, block["n_ids"])
                filesystem, file_path = resolve_filesystem(block["file"])
                with filesystem.open_input_file(file_path) as file:
                    ids = np.frombuffer(
                        file.read_at(
                            (block_end - block_start) * bytes_per_token,
                            block_start * bytes_per_token,
                        ),
                        dtype,
                    )
                ends = block_start + 1 + np.flatnonzero(ids == separator)
                if is_truncated := bool(
                    block_end == block["n_ids"] and ids[-1] != separator
                ):
                    ends = np.append(ends, block_end + 1)
                ends_array = pa.ListArray.from_arrays([0, len(ends)], ends)
                row = batch.select(["file", "block"]).slice(i, 1)
                yield row.append_column("ends", ends_array).append_column(
                    "cut_off", pa.array([is_truncated])
                )

    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files = listing.selectExpr(
        "path AS file", f"length DIV {bytes_per_token} AS n_ids"
    ).filter("n_ids > 0")
    block_indices = explode(expr(f"sequence(0L, (n_ids - 1) DIV {block_tokens})"))
    blocks = stage_with_size(files.withColumn("block", block_indices))
    n_tasks = max(
        spark.sparkContext.defaultParallelism, blocks.n_rows // BLOCKS_PER_TASK
    )
    boundaries = stage(
        blocks.rows.repartition(n_tasks, "file", "block").mapInArrow(
            find_boundaries, _BOUNDARIES_SCHEMA
        )
    )

    block_stats = boundaries.withColumns(
        {"docs": size("ends").cast("long"), "end": array_max("ends")}
    )
    block_offsets = with_exclusive_scan(
        block_stats, ["file"], "block", {"docs": F.sum, "end": F.max}
    )
    documents = block_offsets.select("*", posexplode("ends").alias("no", "own_end"))
    start = coalesce(get("ends", col("no") - 1), "end_before")
    return documents.select(
        "file",
        (col("docs_before") + col("no")).alias("doc_no"),
        start.alias("start"),
        (col("own_end") - start - 1).alias("n_tokens"),
        expr("NOT (cut_off AND own_end = end)").alias("terminated"),
    )


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to an Arrow filesystem and a path that a task can open with it."""
    if path.startswith("/"):
        path = f"file:{path}"
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
