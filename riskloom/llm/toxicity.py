"""Train a factorization machine on labelled documents and use it to score corpora for toxicity."""

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    xxhash64,
)

from riskloom.llm.batches import (
    sizes_to_offsets,
    find_run_boundaries,
    iter_text_slices,
    rebatch_by_key,
)
from riskloom.llm.documents import whole_text
from riskloom.llm.factorization import Bags, FactorizationMachine, hash_terms
from riskloom.session import stage

TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    Training uses at most ``max_rows`` labelled documents, sampled by a seeded hash of their id.
    Terms with a document frequency below ``min_docs`` are dropped. Every other term gets a linear
    weight and ``n_factors`` latent factors.

    Examples are partitioned across ``n_replicas`` tasks. In each of ``n_passes`` epochs, every task
    runs ``n_steps`` AdaGrad steps on mini-batches of ``batch_rows``, then the models are averaged.
    """

    n_slots: int = 1 << 20
    n_factors: int = 4
    max_rows: int = 50_000
    min_docs: int = 2
    n_replicas: int = 4
    n_passes: int = 5
    n_steps: int = 24
    batch_rows: int = 256
    weight_rate: float = 3.0
    factor_rate: float = 0.1
    factor_penalty: float = 1e-4
    seed: int = 42


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> FactorizationMachine:
    """Fit a factorization machine on documents labelled 0 or 1, using only text features.

    Other labels, null ids, labels without a document and extra columns are ignored. Conflicting
    labels for an id resolve to 1. Examples are deduplicated by text and label, and null text is
    treated as empty. With no examples, the model gives every text the same low score. The result
    does not depend on how the input is partitioned.
    """
    examples = _stage_examples(
        docs, labels, config, id_column, text_column, label_column
    )
    model, rate_scales = _init_model(examples, config)
    for epoch in range(config.n_passes):
        model = _train_averaged_epoch(examples, model, rate_scales, config, epoch)
    return model


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add the probability that the full text is toxic as ``output_column``, without a shuffle.

    All rows and columns are kept, except that an existing ``output_column`` is replaced. Identical
    texts get identical scores, and null or empty texts are scored from the bias alone. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn(output_column, _score(docs, model, text_column))


def drop_toxic(
    docs: DataFrame,
    model: FactorizationMachine,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Filter to rows whose ``score_toxicity`` score is below ``threshold``, keeping all columns."""
    return docs.filter(_score(docs, model, text_column) < threshold)


def _score(docs: DataFrame, model: FactorizationMachine, text_column: str) -> Column:
    # The broadcast size is bounded by the number of hash slots and factors.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        local_model = FactorizationMachine(**broadcast_state.value)
        hashed_slices = (
            hash_terms(texts[span], len(local_model.columns))
            for span in iter_text_slices(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    local_model.probabilities(local_model.known(bags))
                    for bags in hashed_slices
                ]
            )
        )

    return predict_proba(whole_text(text_column))


def _stage_examples(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Stage hashed examples (``slots`` and ``values``), with rows contiguous per ``replica``."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_text_slices(batch["text"]):
                offsets, slots, values = hash_terms(batch["text"][span], config.n_slots)
                yield (
                    batch[span]
                    .drop_columns("text")
                    .append_column(
                        "slots", pa.ListArray.from_arrays(offsets, np.int32(slots))
                    )
                    .append_column("values", pa.ListArray.from_arrays(offsets, values))
                )

    doc_labels = labels.select(id_column, col(label_column).cast("double")).toDF(
        "id", "label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample = doc_labels.orderBy(xxhash64(lit(config.seed), "id")).limit(config.max_rows)
    texts = (
        docs.select(id_column, text_column)
        .toDF("id", "text")
        .join(broadcast(sample), "id")
    )
    texts = texts.select("label", whole_text("text").alias("text"))
    hashed_df = texts.withColumn("key", xxhash64("text")).mapInArrow(
        hash_batches, "label DOUBLE, key BIGINT, slots ARRAY<INT>, values ARRAY<FLOAT>"
    )
    replica = pmod("key", lit(config.n_replicas)).cast("int")
    partitioned_df = hashed_df.withColumn("replica", replica).repartitionById(
        config.n_replicas, "replica"
    )
    dedup_keys = ["replica", "key", "label"]
    return stage(
        partitioned_df.dropDuplicates(dedup_keys).sortWithinPartitions(dedup_keys)
    )


def _init_model(
    examples: DataFrame, config: TrainingConfig
) -> tuple[FactorizationMachine, np.ndarray]:
    """Return an initial model for the examples' vocabulary and per-weight learning rate scales."""
    label_counts = [
        count_if(col("label") == label).alias(f"n_{label}") for label in (0, 1)
    ]
    by_slot = examples.select("label", explode("slots").alias("slot")).groupBy("slot")
    counts = (
        by_slot.agg(*label_counts)
        .filter(col("n_0") + col("n_1") >= config.min_docs)
        .toArrow()
    )
    return _init_model_from_counts(counts, *examples.agg(*label_counts).first(), config)


def _init_model_from_counts(
    counts: pa.Table, n_clean: int, n_toxic: int, config: TrainingConfig
) -> tuple[FactorizationMachine, np.ndarray]:
    counts = counts.sort_by(
        [("n_1", "descending"), ("n_0", "descending"), ("slot", "ascending")]
    )
    slots, clean_counts, toxic_counts = (
        counts[name].to_numpy() for name in ("slot", "n_0", "n_1")
    )
    columns = np.full(config.n_slots, -1, np.int32)
    columns[slots] = np.arange(len(slots))
    shape = config.n_factors, len(slots)
    factors = (
        np.random.default_rng(config.seed).normal(0, 0.05, shape).astype(np.float32)
    )
    odds = (n_toxic + 0.1) / (n_clean + 1)

    # Most terms in a toxic text are benign and rare, and would quickly overfit. Scale each weight's
    # learning rate by how far the term's log odds ratio lies outside its margin of error.
    prior = odds / (1 + odds)
    log_odds_ratio = np.log((toxic_counts + prior) / (clean_counts + 1 - prior) / odds)
    std_error = np.sqrt(1 / (toxic_counts + prior) + 1 / (toxic_counts + clean_counts))
    rate_scales = 0.01 + np.maximum(np.abs(log_odds_ratio) - 2 * std_error, 0)
    return (
        FactorizationMachine(
            columns, np.array([math.log(odds)]), np.zeros(len(slots)), factors
        ),
        rate_scales,
    )


def _train_averaged_epoch(
    examples: DataFrame,
    model: FactorizationMachine,
    rate_scales: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> FactorizationMachine:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(
        (vars(model), rate_scales)
    )

    def train_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model_fields, local_scales = broadcast_state.value
        for batch in rebatch_by_key(batches, "replica"):
            for start, end in pairwise(
                find_run_boundaries(batch["replica"].to_numpy()).tolist()
            ):
                shard = batch[start:end]
                flat_arrays = (
                    shard[name].flatten().to_numpy() for name in ("slots", "values")
                )
                bags = Bags(
                    sizes_to_offsets(shard["slots"].value_lengths().to_numpy()),
                    *flat_arrays,
                )
                local_model = FactorizationMachine(**deepcopy(model_fields))
                _run_adagrad_epoch(
                    local_model,
                    local_scales,
                    bags,
                    shard["label"].to_numpy(),
                    config,
                    epoch,
                )
                serialized = [param.tobytes() for param in local_model.parameters]
                yield pa.record_batch(
                    {"replica": shard["replica"][:1], "parameters": [serialized]}
                )

    replicas = examples.mapInArrow(
        train_replicas, "replica INT, parameters ARRAY<BINARY>"
    ).collect()
    broadcast_state.destroy()
    if not replicas:
        return model
    averaged_params = (
        np.mean(
            [
                np.frombuffer(replica.parameters[i], param.dtype)
                for replica in sorted(replicas)
            ],
            axis=0,
        )
        for i, param in enumerate(model.parameters)
    )
    bias, weights, factors = averaged_params
    return FactorizationMachine(
        model.columns, bias, weights, factors.reshape(model.factors.shape)
    )


def _run_adagrad_epoch(
    model: FactorizationMachine,
    rate_scales: np.ndarray,
    bags: Bags,
    labels: np.ndarray,
    config: TrainingConfig,
    epoch: int,
) -> None:
    """Run one epoch of AdaGrad on a replica's examples, updating ``model`` in place."""
    shuffled_indices = np.random.default_rng([config.seed, epoch]).permutation(
        len(labels)
    )
    batches = np.resize(
        shuffled_indices, (config.n_steps, min(config.batch_rows, len(labels)))
    )
    decay = 1 / math.sqrt(epoch + 1)
    rates = 0.3, config.weight_rate * rate_scales, config.factor_rate
    accumulators = [np.full(param.shape, 1e-9) for param in model.parameters]
    for indices in batches:
        *grads, factor_grad = model.gradients(
            model.known(bags.take(indices)), labels[indices]
        )
        grads.append(factor_grad + config.factor_penalty * model.factors)
        for param, grad, accumulator, rate in zip(
            model.parameters, grads, accumulators, rates, strict=True
        ):
            accumulator += grad**2
            param -= decay * rate * grad / np.sqrt(accumulator)
