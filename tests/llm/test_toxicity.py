"""Tests for the factorization machine toxicity model. Insults and target groups are fictional."""

import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.llm.factorization import FactorizationMachine, hash_terms
from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_counts,
    documents,
    random_text,
)
from tests.support import compute_auc

FAST_TRAINING = TrainingConfig(n_slots=1 << 16, n_passes=2)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id BIGINT, toxic INT").selectExpr(
        "*", "'x' AS text"
    )


def test_probabilities_and_gradients_match_reference():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(
        np.arange(-1, 15), *(rng.normal(size=shape) for shape in (1, 15, (3, 10)))
    )
    features = model.known(
        hash_terms(pa.array(["", random_text(1, 9), "", random_text(2, 30)]), 16)
    )
    targets = np.array([0, 1, 1, 0])

    def reference_probabilities():
        x = np.zeros((4, 15))
        x[features.owners(), features.columns] = features.values
        interaction_weights = np.triu(model.factors.T @ model.factors, 1)
        pairwise = np.einsum("ri,ij,rj->r", x[:, :10], interaction_weights, x[:, :10])
        return 1 / (1 + np.exp(-(model.bias + x @ model.weights + pairwise)))

    def log_loss():
        return -np.log(np.abs(1 - targets - reference_probabilities())).mean()

    np.testing.assert_allclose(model.probabilities(features), reference_probabilities())
    for param, gradient in zip(model.parameters, model.gradients(features, targets)):
        for index in np.ndindex(param.shape):
            base_loss = log_loss()
            param[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (log_loss() - base_loss) / 1e-7, abs=1e-4
            )


def test_learns_feature_interactions_that_linear_model_misses(spark):
    """Each insult is toxic for only one group, so no single term predicts the label."""
    rng = random.Random(1)
    cases = [(rng.randrange(2), rng.randrange(2)) for _ in range(1600)]
    texts = [
        f"{['blorks', 'zints'][group]} {random_text(i, 4, 30)} {['grubby', 'snide'][insult]}"
        for i, (group, insult) in enumerate(cases)
    ]
    toxic = np.array([group == insult for group, insult in cases], int)
    docs_df = documents(spark, enumerate(texts))
    labels_df = labels(spark, enumerate(toxic[:1200].tolist()))

    def held_out_auc(config):
        scored_df = score_toxicity(docs_df, train_toxicity(docs_df, labels_df, config))
        return compute_auc(
            toxic[1200:], [row.score for row in sorted(scored_df.collect())[1200:]]
        )

    assert held_out_auc(TrainingConfig()) > 0.99
    assert held_out_auc(TrainingConfig(n_factors=0)) < 0.6


def test_scores_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scores_pdf = (
        toxicity_scores(spark, corpus_dir).toPandas().set_index("doc_id").sort_index()
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scores_pdf.index
    ]
    assert (
        scores_pdf.predicted == (scores_pdf.score >= 0.3)
    ).all() and scores_pdf.score.between(0, 1).all()
    labels_pdf = pd.read_parquet(f"{corpus_dir}/labels.parquet").join(
        scores_pdf, on="doc_id"
    )
    held_out_pdf = labels_pdf[labels_pdf.held_out]
    assert compute_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.85
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.9

    labels_pdf.loc[labels_pdf.held_out, "toxic"] = 1 - held_out_pdf.toxic
    labels_pdf[["doc_id", "toxic"]].to_parquet(tmp_path / "labels.parquet")
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_pdf = (
        toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert list(rescored_pdf.score) == list(scores_pdf.score)


def test_max_rows_limits_training_set(spark):
    docs_df = documents(spark, [(i, f"own{i}") for i in range(50)])
    labels_df = labels(spark, [(i, i % 2) for i in range(50)])
    assert (
        len(
            train_toxicity(
                docs_df, labels_df, replace(FAST_TRAINING, max_rows=20, min_docs=1)
            ).weights
        )
        == 20
    )


def test_every_weighted_term_has_latent_factors(spark):
    shared_text = " ".join(f"w{i}" for i in range(12_000))
    docs_df = documents(spark, [(0, shared_text), (1, f"{shared_text} grubby")])
    model = train_toxicity(docs_df, labels(spark, [(0, 0), (1, 1)]), FAST_TRAINING)
    assert model.factors.shape[1] == len(model.weights) > 10_000


def test_handles_edge_case_rows_and_labels(spark):
    toxic_rows = [(100 + i, f"{random_text(i, 9, 30)} grubby snide") for i in range(40)]
    non_toxic_rows = [(200 + i, random_text(i, 9, 30)) for i in range(300)]
    edge_case_labels = [(1, None), (None, 1), (2, 0), (3, 7), (100, 0), (999, 1)]
    label_rows = (
        [(row[0], 1) for row in toxic_rows] * 2
        + [(row[0], 0) for row in non_toxic_rows]
        + edge_case_labels
    )
    docs_df = documents(spark, EDGE_CASE_ROWS + toxic_rows + non_toxic_rows)
    filtered_df = drop_toxic(
        docs_df, train_toxicity(docs_df, labels(spark, label_rows), FAST_TRAINING)
    )
    assert filtered_df.columns == docs_df.columns
    assert row_counts(filtered_df, "doc_id", "text") == Counter(
        EDGE_CASE_ROWS + non_toxic_rows
    )
    assert_extra_columns_preserved(filtered_df)


def test_model_trained_without_labels_predicts_non_toxic(spark, awkward, nothing):
    model = train_toxicity(awkward, labels(spark, []), FAST_TRAINING)
    (score,) = {row.score for row in score_toxicity(awkward, model).collect()}
    assert 0 < score < 0.3
    assert score_toxicity(nothing, model).collect() == []
