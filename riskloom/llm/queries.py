"""Audit reports that run the corpus operators on the standard tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.embeddings import cluster_embeddings
from riskloom.llm.factorization import FactorizationMachine
from riskloom.llm.mentions import PII_DETECTORS
from riskloom.llm.packing import pack_pieces
from riskloom.llm.sanitisation import sanitise
from riskloom.llm.secret_scan import SECRET_RULES, scan_secrets
from riskloom.llm.sharding import interleave_into_shards
from riskloom.llm.simhash import cluster_by_simhash
from riskloom.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity, train_toxicity
from riskloom.sources.tables import table_path

N_SHARDS = 24
# Per-document storage overhead in a shard, in addition to the text.
RECORD_HEADER_BYTES = 8

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, loading only the columns the operators use."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and revealing-term spans, with counts by kind."""
    docs = sanitise(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *_span_summary_columns("spans", [detector.kind for detector in PII_DETECTORS]),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the minimum id in its cluster."""
    clusters = cluster_by_simhash(read_corpus_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of matched benchmark items and the maximum containment per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).drop("items")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential and high-entropy spans, with counts by kind."""
    docs = scan_secrets(read_corpus_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id",
        *_span_summary_columns("secrets", [rule.kind for rule in SECRET_RULES]),
    )


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards with equal row counts, stratified by source."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return interleave_into_shards(docs, N_SHARDS).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity >= 0.95 and keep the first in each cluster."""
    return cluster_embeddings(spark.read.parquet(table_path(data_dir, "embeddings")))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document piece in packed 2048-token sequences."""
    pieces = pack_pieces(read_corpus_table(spark, data_dir, "documents"))
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 25% held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", _is_held_out(), "score", predicted.alias("predicted")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> FactorizationMachine:
    """Train on ``docs`` with the labels in ``data_dir``, holding out a fixed 25% for evaluation."""
    return train_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2).alias(
        "held_out"
    )


def _span_summary_columns(spans: str, base_kinds: Sequence[str]) -> list[Column]:
    """Return span counts, a digest of the pattern-matched spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return [
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col(spans)).alias("spans"),
        (size(spans) - size(filter_by_kind(*base_kinds))).cast("long").alias("n_added"),
    ]
