"""Remove personal data, and the terms from which the corpus would let a reader infer it.

An entity c carries the information IC(c) = -log p(c). A term t in the same text gives away
PMI(c; t) = log(p(c, t) / (p(c) p(t))) of that, all probabilities being shares of the corpus's
documents. The ratio of the two is the term's *disclosure*: 1 if the term occurs only beside the
entity, 0 if it is independent of it (Sánchez and Batet, "C-sanitized", 2016).
"""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    lit,
    log,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from riskloom.llm.batches import iter_text_slices
from riskloom.llm.documents import unique_column_name, whole_text
from riskloom.llm.mentions import PII_DETECTORS, Detector, Mention, find_mentions
from riskloom.llm.terms import TERM_PATTERN, find_terms, count_term_occurrences
from riskloom.session import stage, stage_with_size

REVEALING_TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_NUMBER_PATTERN = re.compile(r"([0-9]{1,11})[0-9](\**)")
_REWRITTEN_SCHEMA = "text STRING, spans ARRAY<STRUCT<kind STRING, start INT, end INT, replacement STRING>>"

Span = tuple[str, int, int, str]


@dataclass(frozen=True)
class SanitisationPolicy:
    """What to protect, and how much of it other terms may disclose.

    A term co-occurs with an entity in every text that holds both, however far apart they are.
    It is revealing if it does so in at least ``min_texts`` different texts, with a disclosure above
    ``max_disclosure``. ``taxonomy`` maps lower-case terms to broader ones, and travels with the
    job. Numbers of up to twelve digits broaden by themselves: 94110, 9411*, 941** and so on.

    Revealing terms are replaced in the texts that name the entity or, with
    ``everywhere``, in all texts. The latter suits a protected subject, such as an illness, that a
    text may imply without naming it.
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.9
    min_texts: int = 2
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    everywhere: bool = False

    def lineage(self, term: str) -> list[str]:
        """Return a term and its ever broader forms. A text that holds the term implies them all."""
        forms = [term]
        while True:
            if term in self.taxonomy:
                term = self.taxonomy[term]
            elif term[:1].isdigit() and (number := _NUMBER_PATTERN.fullmatch(term)):
                term = f"{number[1]}*{number[2]}"
            if term in forms:
                return forms
            forms.append(term)


def compute_disclosures(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
) -> DataFrame:
    """Return the ``disclosure`` of each ``entity`` by each ``term`` that shares enough texts with it.

    ``n_together``, ``n_entity`` and ``n_term`` count documents. An entity that all documents
    mention carries no information, and its disclosure is null.
    """
    mentions = _extract_mentions(docs, policy, text)
    contexts = _build_cooccurrences(
        docs, mentions, _find_frequent_entities(mentions, policy), policy, text
    )
    return _score_cooccurrences(contexts, docs.count(), policy)


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    text: str = "text",
    spans: str | None = "spans",
) -> DataFrame:
    """Replace mentions by their kind, as in ``[EMAIL]``, and generalise the terms that reveal them.

    A revealing term is replaced throughout a text, by its narrowest form from which on nothing is
    revealing, or by ``[REMOVED]`` if it has none. By default a text without a mention is never
    changed. Unless ``spans`` is None, the column of that name lists (kind, start, end,
    replacement), in code points of the original text, by detector and then by start; revealing
    terms come last, with kind ``term``. Spans that overlap are replaced together, once.

    Every row and column is kept, but for an earlier column named ``spans``. Null and empty texts
    stay as they are, with no spans, and long texts are read whole. Equal texts get equal results;
    they count as separate documents, but as one text towards ``min_texts``. No rows give no rows.
    """
    n_docs = docs.count()
    mentions = _extract_mentions(docs, policy, text)
    # Entities in just the same texts, as in a directory, are revealed by the same terms.
    entities = _find_frequent_entities(mentions, policy).dropDuplicates(
        ["texts_key", "n_entity"]
    )
    # A term discloses most if all the entity's documents hold it. Most are too common even then.
    may_reveal = _disclosure_score(n_docs, together="n_entity") > policy.max_disclosure
    contexts = _build_cooccurrences(docs, mentions, entities, policy, text).where(
        may_reveal
    )
    scores = _score_cooccurrences(contexts, n_docs, policy)
    pair = ["entity", "term"]
    revealing = stage_with_size(
        scores.where(col("disclosure") > policy.max_disclosure)[pair]
    )
    if policy.everywhere:
        found = _extract_document_terms(docs, policy, text).join(
            revealing.join_side, "term", "left_semi"
        )
    else:
        found = contexts.join(revealing.join_side, pair, "left_semi")
    key, terms, result = (
        unique_column_name(docs, name) for name in ("text_key", "terms", "result")
    )
    by_text = stage_with_size(
        found.groupBy("text_key").agg(collect_set("term")).toDF(key, terms)
    )

    result_type = StructType.fromDDL(_REWRITTEN_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def rewrite(texts: pa.Array, term_lists: pa.Array) -> pa.Array:
        results = [
            _sanitise_text(one.as_py(), set(listed.as_py() or ()), policy)
            for one, listed in zip(texts, term_lists, strict=True)
        ]
        return pa.array(results, arrow_type)

    joined = docs.join(by_text.join_side, xxhash64(text) == col(key), "left")
    rewritten = joined.withColumn(result, rewrite(whole_text(text), terms))
    outputs = {text: coalesce(col(result)["text"], text)}
    if spans is not None:
        outputs[spans] = col(result)["spans"]
    return rewritten.withColumns(outputs).drop(key, terms, result)


def _extract_mentions(
    docs: DataFrame, policy: SanitisationPolicy, text: str
) -> DataFrame:
    """Stage one row per different text and entity in it, with the text's ``n_copies``."""

    def gather(keys: pa.Array, texts: pa.Array) -> Sequence:
        rows = [
            (key, entity)
            for key, one in zip(keys.to_pylist(), texts.to_pylist(), strict=True)
            for entity in {
                mention.entity for mention in find_mentions(one, policy.detectors)
            }
        ]
        return [[row[no] for row in rows] for no in range(2)]

    found = _map_slices(docs, text, gather, "text_key BIGINT, entity STRING")
    return stage(found.groupBy(*found.columns).agg(F.count("*").alias("n_copies")))


def _find_frequent_entities(
    mentions: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the entities in ``min_texts`` texts or more, with a hash of the set of these texts."""
    texts_key = bit_xor("text_key").alias("texts_key")
    return _count_frequent_groups(mentions, ["entity"], "n_entity", policy, texts_key)


def _build_cooccurrences(
    docs: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    policy: SanitisationPolicy,
    text: str,
) -> DataFrame:
    """Return one row per different text, one of ``entities`` in it and term anywhere in it.

    Terms in fewer than ``min_texts`` documents are left out: they cannot co-occur so often.
    """
    sought = stage_with_size(entities.select("entity", "n_entity"))
    named = stage_with_size(mentions.join(sought.join_side, "entity"))
    texts = docs.select(col(text).alias("text"), xxhash64(text).alias("text_key"))
    naming = texts.join(named.join_side, "text_key", "left_semi")
    held = stage(_extract_document_terms(naming, policy, "text").distinct())

    vocabulary = stage_with_size(held.select("term").distinct())
    counts = (
        _compute_document_frequencies(docs, policy, text)
        .groupBy("term")
        .agg(F.sum("n_docs").alias("n_term"))
    )
    counts = counts.where(col("n_term") >= policy.min_texts)
    terms = stage_with_size(counts.join(vocabulary.join_side, "term", "left_semi"))
    return held.join(terms.join_side, "term").join(named.join_side, "text_key")


def _count_frequent_groups(
    rows: DataFrame,
    by: Sequence[str],
    total: str,
    policy: SanitisationPolicy,
    *more: Column,
) -> DataFrame:
    """Count the documents of each group that enough different texts are in."""
    counts = F.sum("n_copies").alias(total), F.count("*").alias("n_texts")
    groups = rows.groupBy(*by).agg(*counts, *more)
    return groups.where(col("n_texts") >= policy.min_texts).drop("n_texts")


def _score_cooccurrences(
    contexts: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    pairs = _count_frequent_groups(
        contexts, ["entity", "n_entity", "term", "n_term"], "n_together", policy
    )
    disclosure = _disclosure_score(n_docs, together="n_together").alias("disclosure")
    return pairs.select(
        "entity", "term", "n_together", "n_entity", "n_term", disclosure
    )


def _disclosure_score(n_docs: int, together: str) -> Column:
    information = log(lit(n_docs) / col("n_entity"))
    mutual_information = information + log(col(together) / col("n_term"))
    return try_divide(mutual_information, information)


def _compute_document_frequencies(
    docs: DataFrame, policy: SanitisationPolicy, text: str
) -> DataFrame:
    """Count the documents that hold or imply each term, one slice of the corpus at a time."""

    def count(_: pa.Array, texts: pa.Array) -> Sequence:
        _, codes, terms = _expand_terms(texts, policy)
        return terms, np.bincount(codes)

    return _map_slices(docs, text, count, "term STRING, n_docs BIGINT")


def _extract_document_terms(
    docs: DataFrame, policy: SanitisationPolicy, text: str
) -> DataFrame:
    """List the terms that each text holds or implies."""

    def spell_out(keys: pa.Array, texts: pa.Array) -> Sequence:
        rows, codes, terms = _expand_terms(texts, policy)
        return keys.take(rows), terms.take(codes)

    return _map_slices(docs, text, spell_out, "text_key BIGINT, term STRING")


def _map_slices(
    docs: DataFrame,
    text: str,
    step: Callable[[pa.Array, pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Return the columns that ``step`` makes of the hashes and the texts of each slice."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in iter_text_slices(batch["text"]):
                yield pa.record_batch(
                    list(step(*batch[part].columns)), schema=arrow_schema
                )

    texts = docs.select(
        xxhash64(text).alias("text_key"), whole_text(text).alias("text")
    )
    return texts.mapInArrow(run, fields)


def _expand_terms(
    texts: pa.Array, policy: SanitisationPolicy
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the different pairs of a row and a term's code, broader forms too, and the terms."""
    rows, codes, terms = find_terms(texts)
    lineages = pa.array(map(policy.lineage, terms), pa.list_(pa.string()))
    forms = lineages.flatten().dictionary_encode()
    implied = pa.ListArray.from_arrays(lineages.offsets, forms.indices).take(codes)
    holders = np.repeat(rows, implied.value_lengths().to_numpy())
    return (
        *count_term_occurrences(holders, implied.flatten().to_numpy())[:2],
        forms.dictionary,
    )


def _find_terms_outside_mentions(
    text: str, mentions: Sequence[Mention]
) -> list[re.Match]:
    """Return the terms that no mention touches."""
    covered = bytearray(len(text))
    for mention in mentions:
        covered[mention.start : mention.end] = b"\1" * (mention.end - mention.start)
    return [
        term
        for term in TERM_PATTERN.finditer(text)
        if covered.find(1, *term.span()) < 0
    ]


def _sanitise_text(
    text: str, revealing: set[str], policy: SanitisationPolicy
) -> tuple[str | None, list[Span]]:
    """Return the new text, or None if it stays as it is, and the spans that were replaced."""
    mentions = list(find_mentions(text, policy.detectors))
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in mentions
    ]
    for term in _find_terms_outside_mentions(text, mentions) if revealing else ():
        forms = policy.lineage(term[0].lower())
        if not revealing.isdisjoint(forms):
            broadest = max(
                level for level, form in enumerate(forms) if form in revealing
            )
            spans.append(
                (
                    REVEALING_TERM_KIND,
                    *term.span(),
                    [*forms, REDACTION_PLACEHOLDER][broadest + 1],
                )
            )
    if not spans:
        return None, []

    pieces, done = [], 0
    for _, start, end, replacement in sorted(
        spans, key=lambda span: (span[1], -span[2])
    ):
        if start >= done:
            pieces += [text[done:start], replacement]
        done = max(done, end)
    return "".join([*pieces, text[done:]]), spans
