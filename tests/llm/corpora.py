"""Test corpus builders and shared reference implementations. All texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from riskloom.sources.tables import create_small_dataframe
from tests.support import physical_plan

# Added to every test DataFrame to catch name collisions with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id key node member least component count doc item hash words shingle size start draw pool row "
    "range rank band place label terms result text_key unwanted repeated whole_text Moved a.b"
).split()


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}x" for _ in range(n_words))


LONG_TEXT = random_text(0, 150_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "One"),
    (5, "ÉTÉ 😀 naïve straße 漢字 it's\n\n  done."),
    (6, random_text(1, 40)),
    (6, random_text(1, 40)),
    (7, random_text(1, 40)),
    (8, random_text(2, 40)),
    (8, random_text(3, 40)),
    (None, random_text(4, 40)),
    (None, None),
    (-(2**63), LONG_TEXT),
]


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame with ``doc_id``, ``text`` and the conflicting columns."""
    df = create_small_dataframe(spark, rows, "doc_id BIGINT, text STRING").repartition(
        n_partitions
    )
    return with_conflicting_columns(df)


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def row_counts(df, *columns) -> Counter:
    """Count occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns or "*").collect())


def assert_extra_columns_preserved(df) -> None:
    assert set(row_counts(df, *(f"`{name}`" for name in CONFLICTING_COLUMNS))) <= {
        tuple(CONFLICTING_COLUMNS)
    }


def brute_force_component_ids(ids, has_edge) -> list:
    """Return the minimum id in each node's connected component, given ``has_edge(i, j)``."""
    components = [{index} for index in range(len(ids))]
    for i in range(len(ids)):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for index in merged:
                    components[index] = merged
    return [
        min({ids[index] for index in component} - {None}, default=None)
        for component in components
    ]


def has_no_python_udfs(df) -> bool:
    return not any(
        keyword in physical_plan(df) for keyword in ("Python", "Pandas", "InArrow")
    )
