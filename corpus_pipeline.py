"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages but
the last preserve the input columns. See each operator's docstring for how it handles nulls, empty
strings, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from riskloom.llm.decontamination import drop_contaminated
from riskloom.llm.packing import pack_sequences
from riskloom.llm.queries import read_corpus_table, train_toxicity_model
from riskloom.llm.sanitisation import sanitise
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.toxicity import drop_toxic
from riskloom.session import stage
from riskloom.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.3 or more."""
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with SimHash, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove PII and terms that reveal it from the text, then recompute ``n_chars``."""
    return sanitise(docs, spans=None).withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 token ids."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
