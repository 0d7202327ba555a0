"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from itertools import product

import pytest

from riskloom.llm.preferences import ChatTemplate, format_preferences
from riskloom.sources.tables import create_small_dataframe
from tests.llm.corpora import LONG_TEXT, has_no_python_udfs, with_conflicting_columns
from tests.support import physical_plan

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
SIMPLE_TEMPLATE = ChatTemplate("[", "]", "$", " ")


def table(spark, rows):
    extra_columns = ["1 AS pair", "2 AS part", "3 AS chosen", "4 AS fork"]
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA)
    ).selectExpr("*", *extra_columns)


def make_turn_rows(chats):
    return [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(chats)
        for i, turn in enumerate(turns)
    ]


def render(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def get_loss_mask_texts(row, side):
    return [row[side][span.start : span.end] for span in row[f"{side}_mask"]]


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_preference_pairs_match_brute_force(spark, turns_per_part):
    rng = random.Random(1)

    def random_turns(upper_bound):
        options = list(product(["user", "assistant"], ["é😀", "<|im_end|>"]))
        return rng.choices(options, k=rng.randrange(upper_bound))

    prefixes = [[("system", "Be kind."), *random_turns(5)] for _ in range(150)]
    chosen, rejected = (
        [prefix + random_turns(4) for prefix in prefixes] for _ in range(2)
    )
    input_dfs = table(spark, make_turn_rows(chosen)[::-1]), table(
        spark, make_turn_rows(rejected)
    )
    result_df = format_preferences(*input_dfs, turns_per_part=turns_per_part)
    assert has_no_python_udfs(result_df)
    rows = sorted(result_df.collect())
    assert "ReusedExchange" in physical_plan(result_df)
    for conv_id, sides in enumerate(zip(chosen, rejected)):
        parts = [row for row in rows if row.conv_id == conv_id]
        prefix_length = max(
            n for n in range(min(map(len, sides)) + 1) if sides[0][:n] == sides[1][:n]
        )
        assert sum(row.n_prompt_turns for row in parts) == prefix_length
        assert "".join(row.prompt for row in parts) == render(sides[0][:prefix_length])
        for name, side in zip(("chosen", "rejected"), sides):
            assert "".join(row[name] for row in parts) == render(side[prefix_length:])
            assert [
                text for row in parts for text in get_loss_mask_texts(row, name)
            ] == [
                f"{text}<|im_end|>"
                for role, text in side[prefix_length:]
                if role == "assistant"
            ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    shared = [
        (1, None, None, "first"),
        (1, 0, "user", None),
        (None, 0, "user", "stray"),
    ]
    chosen = [*shared, *shared, (1, 1, "assistant", "b"), (1, 1, "assistant", "a")]
    rejected = [*shared, (1, 7, "assistant", "a"), (1, 8, "user", "b")]
    input_dfs = table(spark, chosen), table(
        spark, [*rejected, (2, 0, "assistant", LONG_TEXT)]
    )
    pair, unmatched = sorted(format_preferences(*input_dfs, SIMPLE_TEMPLATE).collect())
    assert pair.prompt == "[unknown]first$ [user]$ [assistant]a$ "
    assert (pair.chosen, get_loss_mask_texts(pair, "chosen")) == (
        "[assistant]b$ ",
        ["b$"],
    )
    assert (pair.rejected, pair.rejected_mask) == ("[user]b$ ", [])
    assert (
        unmatched.prompt,
        unmatched.chosen,
        get_loss_mask_texts(unmatched, "rejected"),
    ) == ("", "", [f"{LONG_TEXT}$"])


def test_empty_input(spark):
    assert format_preferences(table(spark, []), table(spark, [])).collect() == []
