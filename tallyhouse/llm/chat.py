"""Format conversations as ChatML-style training text using only native Spark expressions.

Each message is ``<|im_start|>role\\ntext<|im_end|>\\n``. Consecutive turns with the same role are merged into one
message, separated by ``<|im_sep|>``. Every ``<|`` in the text is escaped so it cannot be mistaken for a special token.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.text import or_empty
from tallyhouse.operators.frames import bind_once, alias_columns, summarise
from tallyhouse.operators.ordered import RangeSlices, count_before
from tallyhouse.storage.scratch import materialize_table

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>\n"
NEWLINE_IN_ROLE = "<|nl|>"
TURNS_PER_PART = 1024


def escape(text: Column) -> Column:
    """Escape special tokens by adding a backslash wherever zero or more backslashes separate ``<`` and ``|``."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each conversation's ``n_turns``, formatted ``text`` and the ``loss_spans`` written by ``loss_role``.

    Each span has a zero-based ``start`` and a ``length``, in code points. Conversations longer than ``turns_per_part``
    are split into well-formed rows with a zero-based ``part`` index, so no row or task has to hold a whole one.

    Turns are ordered by ``turn`` (nulls last), then role and text. Every row counts as a turn, including duplicates.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. Empty input returns no rows.
    """
    turn = struct(col("turn").isNull().alias("unnumbered"), "turn", "role", "text")
    parts_df = summarise(
        _assign_parts(turns_df, turns_per_part),
        ["conv_id", "part"],
        turns=sort_array(collect_list(turn)),
    )
    rendered_df = parts_df.select(
        "conv_id",
        "part",
        _render_turns(_merge_turns(col("turns")), loss_role).alias("pieces"),
    )
    texts = transform(
        "pieces",
        lambda rendered: concat(rendered["lead"], rendered["text"], rendered["tail"]),
    )
    return rendered_df.select(
        "conv_id",
        "part",
        size("pieces").alias("n_turns"),
        array_join(texts, "").alias("text"),
        _compute_loss_spans(col("pieces")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of (role, text) turns."""

    def parse_message(role_and_body: Column) -> Column:
        role = unescape(replace(role_and_body[0], lit(NEWLINE_IN_ROLE), lit("\n")))
        texts = split(role_and_body[1], re.escape(SEPARATOR))
        return transform(
            texts,
            lambda turn_text: struct(
                role.alias("role"), unescape(turn_text).alias("text")
            ),
        )

    messages = regexp_extract_all(
        text, lit(f"(?s){re.escape(START)}(.*?){re.escape(END)}")
    )
    return flatten(
        transform(
            messages, lambda message: bind_once(split(message, "\n", 2), parse_message)
        )
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate the text covered by the loss spans."""
    return array_join(
        transform(
            spans, lambda span: unescape(text.substr(span["start"] + 1, span["length"]))
        ),
        "",
    )


def _assign_parts(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    df = turns_df.select(
        "conv_id",
        "turn",
        or_empty("role").alias("role"),
        or_empty("text").alias("text"),
    )
    sort_keys = [col("turn").isNull(), "turn", xxhash64("role", "text")]
    slices = RangeSlices(df, ["conv_id"], sort_keys)
    if slices.crowded:
        df = materialize_table(df.withColumn("serial", monotonically_increasing_id()))
        slices = RangeSlices(df, ["conv_id"], [*sort_keys, "serial"])
    return slices.scan(df, earlier=count_before()).withColumn(
        "part", floor(col("earlier") / turns_per_part)
    )


def _merge_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into (role, texts) messages. The turns must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        def build_message(texts: Column) -> Column:
            return array(struct(turn["role"].alias("role"), texts.alias("texts")))

        last = try_element_at(messages, lit(-1))
        text = array(turn["text"])
        merged = concat(
            F.slice(messages, 1, size(messages) - 1),
            build_message(concat(last["texts"], text)),
        )
        return when(last["role"] == turn["role"], merged).otherwise(
            concat(messages, build_message(text))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_turns(messages: Column, loss_role: str) -> Column:
    """Render each turn as a struct of its escaped text, surrounding special tokens and loss flag."""

    def render_message(message: Column) -> Column:
        role = replace(escape(message["role"]), lit("\n"), lit(NEWLINE_IN_ROLE))

        def render_turn(text: Column, index: Column) -> Column:
            fields = {
                "lead": when(index == 0, concat(lit(START), role, lit("\n"))).otherwise(
                    SEPARATOR
                ),
                "text": escape(text),
                "tail": when(index == size(message["texts"]) - 1, END).otherwise(""),
                "learned": message["role"] == loss_role,
            }
            return struct(*alias_columns(fields))

        return transform(message["texts"], render_turn)

    return flatten(transform(messages, render_message))


def _compute_loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["lead"])
        length = F.length(turn["text"])
        span = array(struct(start.alias("start"), length.alias("length")))
        spans = when(turn["learned"], concat(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (start + length + F.length(turn["tail"])).alias("length"),
            spans.alias("spans"),
        )

    initial = struct(lit(0), array()).cast(
        "struct<length: int, spans: array<struct<start: int, length: int>>>"
    )
    return aggregate(
        rendered_turns, initial, accumulate_spans, lambda acc: acc["spans"]
    )
