"""End-to-end tests for the corpus pipeline. The PII added here is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm.mentions import PII_DETECTORS, find_mentions
from riskloom.llm.queries_sql import BENCHMARK_CONTAINMENT_SQL
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_packing import vocabulary
from tests.llm.test_simhash import reference_groups
from tests.support import connect


@pytest.fixture
def outputs(monkeypatch):
    """Capture the DataFrame written by each pipeline stage."""
    stage_outputs = []

    def capture_stage(df, original_stage=corpus_pipeline.stage):
        stage_outputs.append(original_stage(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "stage", capture_stage)
    return stage_outputs


def texts_of(table):
    return dict(table.select("doc_id", "text").collect())


def write_corpus_with_documents(docs_df, corpus_dir, output_dir):
    docs_df.write.parquet(f"{output_dir}/documents.parquet")
    for name in ("labels.parquet", "benchmark.parquet"):
        (output_dir / name).symlink_to(f"{corpus_dir}/{name}")
    return str(output_dir)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, corpus_dir, corpus, outputs
):
    sequences = corpus_pipeline.run(spark, corpus_dir).collect()
    input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in outputs[:4])
    non_toxic, deduplicated, decontaminated, sanitised = map(texts_of, outputs[:4])
    duck = connect(corpus_dir)

    label_rows = duck.sql("SELECT doc_id, toxic FROM labels").fetchall()
    outcomes = Counter((toxic, doc_id in non_toxic) for doc_id, toxic in label_rows)
    assert (
        outcomes[0, False] <= 0.01 * outcomes[0, True]
        and outcomes[1, False] >= 2 * outcomes[1, True]
    )
    assert non_toxic.items() <= set(corpus)
    assert deduplicated.keys() == {
        component_id for _, _, component_id in reference_groups(list(non_toxic.items()))
    }
    contaminated_ids = {
        row[0] for row in duck.sql(BENCHMARK_CONTAINMENT_SQL).fetchall() if row[1]
    }
    assert (
        decontaminated.keys()
        == deduplicated.keys() - contaminated_ids
        != deduplicated.keys()
    )

    pii_doc_ids = {
        doc_id
        for doc_id, text in decontaminated.items()
        if list(find_mentions(text, PII_DETECTORS))
    }
    assert (
        {
            doc_id
            for doc_id in decontaminated
            if sanitised[doc_id] != decontaminated[doc_id]
        }
        == pii_doc_ids
        != set()
    )
    assert not any(
        list(find_mentions(sanitised[doc_id], PII_DETECTORS)) for doc_id in pii_doc_ids
    )

    tokenizer = Tokenizer.from_file(vocabulary())
    token_counts = Counter()
    for row in sequences:
        token_counts.update(row.input_ids[: row.n_tokens])
    encodings = tokenizer.encode_batch(
        list(sanitised.values()), add_special_tokens=False
    )
    assert token_counts == Counter(
        token for encoding in encodings for token in [*encoding.ids, 1]
    )


@pytest.mark.usefixtures("any_join")
def test_all_stages_handle_edge_case_rows(spark, corpus_dir, tmp_path, outputs):
    rows = [*EDGE_CASE_ROWS, (9, "Write to someone@host.example")]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    sequences_df = corpus_pipeline.run(
        spark, write_corpus_with_documents(docs_df, corpus_dir, tmp_path)
    )
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:4])
    redacted_row = outputs[3].filter("doc_id = 9").first()
    assert (redacted_row.text, redacted_row.n_chars) == ("Write to [EMAIL]", 16)
    packed_doc_ids = {
        doc_id
        for row in sequences_df.select("doc_ids").collect()
        for doc_id in row.doc_ids
    }
    assert packed_doc_ids == {1, 4, 5, 6, 8, 9, None, -(2**63)}


def test_empty_input(spark, corpus_dir, tmp_path, nothing):
    assert (
        corpus_pipeline.run(
            spark, write_corpus_with_documents(nothing, corpus_dir, tmp_path)
        ).collect()
        == []
    )
