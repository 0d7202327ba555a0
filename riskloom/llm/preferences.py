"""Format conversation pairs for preference training, using only built-in Spark functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    floor,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

SIDES = ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and the roles to train on. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(self, turns: Column) -> Column:
        """Render an array of (role, text) turns as a single string."""
        prefix = lit(self.before_role)
        separator = lit(self.after_role)
        suffix = lit(self.end_of_turn + self.after_turn)
        texts = transform(
            turns, lambda t: concat(prefix, t.role, separator, t.text, suffix)
        )
        return array_join(texts, "")

    def mask(self, turns: Column) -> Column:
        """Return the loss mask spans in ``render(turns)``: trained roles' texts and end markers."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = (
                acc.place + length(turn.role) + len(self.before_role + self.after_role)
            )
            end = start + length(turn.text) + len(self.end_of_turn)
            span = struct(start.alias("start"), end.alias("end"))
            appended = concat(acc.spans, array(span))
            spans = when(turn.role.isin(*self.trained_roles), appended).otherwise(
                acc.spans
            )
            return struct(
                (end + len(self.after_turn)).alias("place"), spans.alias("spans")
            )

        empty_spans = array().cast("ARRAY<STRUCT<start INT, end INT>>")
        initial_value = struct(lit(0).alias("place"), empty_spans.alias("spans"))
        return aggregate(turns, initial_value, accumulate_spans, lambda acc: acc.spans)


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render each conversation pair as a shared prompt with chosen and rejected completions.

    Both inputs have one row per turn: ``id_column``, ``turn``, ``role`` and ``text``. The prompt
    is the longest common prefix of turns, compared by role and text. The result has the id,
    ``part``, ``n_prompt_turns``, ``prompt``, ``chosen``, ``chosen_mask``, ``rejected`` and
    ``rejected_mask``. A mask lists the spans of its completion that contribute to the loss, as
    zero-based code point offsets, end exclusive.

    A pair produces one row, part 0, unless its turn numbers reach ``turns_per_part``. In that case
    each range of turn numbers is compared and rendered in its own row, so that a very long
    conversation cannot overload a single task; concatenating the parts gives the full text.

    Null roles become ``unknown`` and null texts become empty. Rows are deduplicated. Null turn
    numbers sort first, and ties are broken by role and text. Rows with a null id are dropped.
    Identical conversations have empty completions, and an unmatched conversation has an empty
    prompt. Other columns are ignored; empty input returns no rows.
    """
    turn = struct(
        col("turn").cast("long").alias("turn"),
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    # If this were nullable, one side of the join below would gain a filter and its own shuffle.
    part = greatest(floor(col("turn") / turns_per_part), lit(0))
    chosen_df, rejected_df = (
        df.select(col(id_column).alias("pair"), part.alias("part"), turn.alias(side))
        for side, df in zip(SIDES, (chosen, rejected), strict=True)
    )
    turns = chosen_df.unionByName(rejected_df, allowMissingColumns=True).filter(
        col("pair").isNotNull()
    )
    parts = turns.groupBy("pair", "part").agg(
        *(_sort_turns(side).alias(side) for side in SIDES)
    )

    differing_part = when(col("chosen") != col("rejected"), col("part"))
    first_differing_part = F.min(differing_part).over(Window.partitionBy("pair"))
    divergences = parts.select("pair", "part", first_differing_part.alias("fork"))
    n_shared = when(col("part") > col("fork"), 0).otherwise(
        _common_prefix_length(*SIDES)
    )
    joined = parts.join(divergences, ["pair", "part"]).withColumn(
        "n_prompt_turns", n_shared
    )

    completions = []
    for side in SIDES:
        completion_turns = F.slice(side, col("n_prompt_turns") + 1, size(side))
        completions.append(template.render(completion_turns).alias(side))
        completions.append(template.mask(completion_turns).alias(f"{side}_mask"))
    prompt = template.render(F.slice("chosen", 1, col("n_prompt_turns"))).alias(
        "prompt"
    )
    pair_id = col("pair").alias(id_column)
    return joined.select(pair_id, "part", "n_prompt_turns", prompt, *completions)


def _sort_turns(column: str) -> Column:
    return transform(
        sort_array(collect_set(column)), lambda turn: turn.dropFields("turn")
    )


def _common_prefix_length(left: str, right: str) -> Column:
    matches = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (array_position(array_append(matches, False), False) - 1).cast("int")
