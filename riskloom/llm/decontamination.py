"""Detect benchmark contamination by MinHash containment, using only built-in Spark functions.

A document *contains* an item if it includes a given fraction of the item's distinct word shingles.
Their Jaccard similarity may still be almost 0, so the search compares bottom-k MinHash signatures,
which estimate containment, and tunes their length for each partition of similarly sized items:

1. If a partition's largest item can be missing m shingles and still be contained, all its items get
   signatures of m + 1 hashes, so a containing document always matches at least one hash.
2. A document's signature is its hashes up to the maximum indexed in any partition whose items it
   is large enough to contain. The signature therefore grows with the document.
3. Pairs with enough matching hashes become candidates, and are verified on the shingle text.

An item with fewer words than a shingle becomes one narrower shingle. Each such width has its own
partitions, and documents are shingled only at the widths that occur in the benchmark.

There are no false negatives, regardless of document length or shingle position.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.documents import row_key, whole_text, drop_rows_by_key
from riskloom.session import StagedTable, stage_with_size

# Thai, Lao, Myanmar, Khmer, kana and Han have no spaces between words, so each letter is a token.
UNSPACED_SCRIPT_RANGES = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)
# The ASCII alternative comes first only because it is the fastest to match.
WORD_PATTERN = rf"(?:[a-z0-9]++|[\p{{L}}\p{{N}}&&[^{UNSPACED_SCRIPT_RANGES}]]++)++|[\p{{L}}\p{{N}}]"
PARTITIONS_PER_DOUBLING = 2
# Shingles shared by more items than this, such as instruction boilerplate, enter a signature only
# as a last resort, because they would make every document that quotes them a candidate.
MAX_ITEMS_PER_HASH = 8


@dataclass(frozen=True)
class ContainmentRule:
    """The shingle size in words and the minimum fraction of an item's shingles that must match."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")

    def needed(self, n_shingles: Column) -> Column:
        """Return the minimum number of matching shingles required to meet the threshold."""
        return ceil(n_shingles * lit(Decimal(str(self.threshold)))).cast("long")

    def shingles(self, tokenized: DataFrame) -> DataFrame:
        """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its ``hash``."""
        width, n_words = col("width"), size("words")
        starts = when(width.between(1, n_words), sequence(lit(0), n_words - width))
        words = [
            when(width > i, get("words", col("start") + i))
            for i in range(self.shingle_words)
        ]
        shingle_columns = {"shingle": concat_ws(" ", *words), "hash": xxhash64(*words)}
        exploded = tokenized.withColumn("start", explode(starts))
        return exploded.withColumns(shingle_columns).drop("words", "start")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, a ``contaminated`` flag and the benchmark items it contains.

    ``benchmark`` has the columns ``item_id`` and ``text``. ``items`` lists (item_id, containment)
    for every contained item, ``n_items`` counts them and ``containment`` is the maximum, or 0.

    Words are lowercased runs of letters and digits, so punctuation and line breaks do not prevent
    a match; in scripts without spaces, each letter is a word. Null and empty texts never match. An
    item with fewer words than a shingle matches wherever its words appear consecutively. Duplicate
    documents each get an output row and duplicate items count once; null and duplicate ids are
    distinguished by text. Other columns are ignored. Empty input returns no rows, and an empty
    benchmark flags no documents.
    """
    pairs = _find_contaminated_pairs(docs, benchmark, rule, id_column, text)
    item = struct(col("item.id").alias("item_id"), "containment")
    sorted_items = sort_array(collect_list(item)).alias("items")
    matches = stage_with_size(pairs.groupBy("doc").agg(sorted_items))
    joined = docs.select(row_key(id_column, text).alias("doc")).join(
        matches.join_side, "doc", "left"
    )
    items = coalesce("items", array())
    return joined.select(
        col("doc.id").alias(id_column),
        col("items").isNotNull().alias("contaminated"),
        size(items).alias("n_items"),
        coalesce(array_max("items.containment"), lit(0.0)).alias("containment"),
        items.alias("items"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    pairs = _find_contaminated_pairs(docs, benchmark, rule, id_column, text)
    return drop_rows_by_key(docs, row_key(id_column, text), pairs.select("doc"))


def _tokenize(text: str) -> Column:
    return regexp_extract_all(lower(whole_text(text)), lit(WORD_PATTERN), 0).alias(
        "words"
    )


def _tokenize_docs(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Tokenize each document into ``words``, with one row per shingle ``width``."""
    width = explode(lit(widths).cast("array<int>"))
    return texts.select("doc", _tokenize("text")).withColumn("width", width)


def _find_contaminated_pairs(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule,
    id_column: str,
    text: str,
) -> DataFrame:
    """Return the row keys ``doc`` and ``item`` of each verified pair, and its ``containment``."""
    items = benchmark.select(
        row_key("item_id", "text").alias("item"), _tokenize("text")
    )
    items = items.withColumn("width", least(size("words"), lit(rule.shingle_words)))
    item_shingles = stage_with_size(rule.shingles(items).distinct())
    widths = sorted(
        row.width for row in item_shingles.rows.select("width").distinct().collect()
    )
    texts = docs.select(row_key(id_column, text).alias("doc"), col(text).alias("text"))
    signatures = _build_signatures(item_shingles.rows, rule)
    candidates = stage_with_size(
        _find_candidate_pairs(_tokenize_docs(texts, widths), signatures, rule)
    )

    candidate_docs = _tokenize_docs(
        texts.join(candidates.join_side, "doc", "left_semi"), widths
    )
    doc_shingles = rule.shingles(candidate_docs).join(
        item_shingles.join_side, "shingle", "left_semi"
    )
    candidate_shingles = candidates.rows.join(item_shingles.join_side, "item")
    matched_shingles = candidate_shingles.join(
        doc_shingles, ["doc", "shingle"], "left_semi"
    )
    counts = matched_shingles.groupBy("doc", "item", "size").count()
    verified = counts.filter(col("count") >= rule.needed(col("size")))
    return verified.select(
        "doc", "item", (col("count") / col("size")).alias("containment")
    )


def _build_signatures(shingles: DataFrame, rule: ContainmentRule) -> StagedTable:
    """Return one row per hash in an item's signature, with the item's size and partition."""
    hash_counts = shingles.groupBy("hash").agg(count("*").alias("n_sharing"))
    frequent_hashes = stage_with_size(
        hash_counts.filter(col("n_sharing") > MAX_ITEMS_PER_HASH)
    )
    window = Window.partitionBy("item")
    ranked = shingles.join(frequent_hashes.join_side, "hash", "left").select(
        "item",
        "hash",
        "width",
        count("*").over(window).alias("size"),
        row_number()
        .over(window.orderBy(asc_nulls_first("n_sharing"), "hash"))
        .alias("rank"),
    )
    partition = ceil(log2("size") * PARTITIONS_PER_DOUBLING)
    max_size = greatest(floor(F.pow(2.0, partition / PARTITIONS_PER_DOUBLING)), "size")
    signature_length = least(max_size - rule.needed(max_size) + 1, "size")
    with_length = ranked.withColumns(
        {"partition": partition, "length": signature_length}
    )
    return stage_with_size(with_length.filter("rank <= length").drop("rank"))


def _find_candidate_pairs(
    tokenized: DataFrame, signatures: StagedTable, rule: ContainmentRule
) -> DataFrame:
    """Return the (doc, item) pairs missing no more signature hashes than the threshold allows."""
    partitions = signatures.rows.groupBy("width", "partition").agg(
        rule.needed(F.min("size")).alias("least_words"), F.max("hash").alias("highest")
    )
    # Item sizes double every few partitions, so this collects a few dozen rows at most.
    hash_bounds = [
        when(
            (col("width") == row.width) & (size("words") >= row.least_words),
            row.highest,
        )
        for row in partitions.collect()
    ]
    # Keep the bound non-nullable, or Spark pushes a null check to the scan and tokenizes twice.
    max_hash = reduce(greatest, hash_bounds, lit(-(2**63)))
    shingles = rule.shingles(tokenized.withColumn("ceiling", max_hash))
    doc_hashes = shingles.filter("hash <= ceiling").select("doc", "hash")
    pairs = doc_hashes.join(signatures.join_side, "hash").groupBy(
        "doc", "item", "size", "length"
    )
    missing_counts = pairs.agg(
        (col("length") - size(collect_set("hash"))).alias("n_lacking")
    )
    max_missing = col("size") - rule.needed(col("size"))
    return missing_counts.filter(col("n_lacking") <= max_missing).select(
        "doc", "item", "size"
    )
