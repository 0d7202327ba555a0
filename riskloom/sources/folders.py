"""Crash-safe Parquet directories on any Hadoop file system.

Spark adds a ``_SUCCESS`` marker when a write commits. A directory without one is uncommitted.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

# Micro-batch size limit per core, so progress is checkpointed often while processing a backlog.
BATCH_BYTES_PER_CORE = 128 << 20

_VERSION = re.compile(r"version=(\d+)")
_OUTPUT_NAMES = ("part-", "_SUCCESS", "_temporary", ".part-", "._SUCCESS")


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has a ``_SUCCESS`` marker."""
    fs, marker = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def mark_committed(spark: SparkSession, path: str) -> None:
    """Create a ``_SUCCESS`` marker under ``path`` to record that a step has completed."""
    fs, marker = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    fs.create(marker).close()


def allocate_sequence_number(spark: SparkSession, path: str) -> int:
    """Allocate the next number in a zero-based sequence shared by all jobs that use ``path``.

    Each allocation creates an empty marker file. The first free number is found by binary search
    rather than by listing the directory.
    """
    fs, sequence_dir = _resolve_hadoop_path(spark, path)

    def is_free(number: int) -> bool:
        return not fs.exists(sequence_dir.suffix(f"/{number}"))

    upper_bound = 1
    while not is_free(upper_bound):
        upper_bound *= 2
    number = bisect_left(range(upper_bound), True, upper_bound // 2, key=is_free)
    while not fs.createNewFile(sequence_dir.suffix(f"/{number}")):
        number += 1
    return number


def _list_version_numbers(spark: SparkSession, path: str) -> list[int]:
    matches = map(_VERSION.fullmatch, list_names(spark, path))
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def iter_committed_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield the committed ``version=N`` directories under ``path``, newest first."""
    for version in _list_version_numbers(spark, path):
        if is_committed(spark, version_dir := f"{path}/version={version}"):
            yield version_dir


def next_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory for the next version under ``path``. Assumes a single writer."""
    return f"{path}/version={max(_list_version_numbers(spark, path), default=0) + 1}"


@dataclass(frozen=True)
class Batch:
    """A batch write whose ``name`` is stable across retries.

    A retry skips a committed ``final`` batch and overwrites any other.
    """

    name: str
    final: bool = True


def append_batch(df: DataFrame, path: str, batch: Batch) -> None:
    """Append a batch under ``path``, unless an earlier attempt has already committed it."""
    batch_dir = f"{path}/{batch.name}"
    if not is_committed(df.sparkSession, batch_dir):
        committer_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": batch.final
        }
        df.write.options(**committer_options).parquet(batch_dir, mode="overwrite")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read all batches that ``append_batch`` has written under ``path``."""
    return spark.read.parquet(path, recursiveFileLookup=True)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than previous job output, such as input files."""
    unexpected = [
        name for name in list_names(spark, path) if not name.startswith(_OUTPUT_NAMES)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} holds {unexpected[0]}, which no job wrote. Use another folder."
        )


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df``, and return the written table."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader for all new files, with micro-batches limited by file count or bytes.

    By default Spark would skip files over a week old, and process the whole backlog in one batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        n_cores = spark.sparkContext.defaultParallelism
        return reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
    return reader.option("maxFilesPerTrigger", files_per_batch)
