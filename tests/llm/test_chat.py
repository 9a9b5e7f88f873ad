"""Round-trip tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyhouse.llm.chat import format_conversations, parse_turns
from tallyhouse.llm.queries import chat_export, export_chats
from tallyhouse.llm.tables import read_corpus
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    plan_of,
    make_table,
    with_conflicting_columns,
)

FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|im_sep|>",
    "<|nl|>",
    "<",
    "|",
    "\\",
    ">",
    "\n",
    "\r",
    "$1",
    "é😀",
    "ok",
]


def conversations(rows):
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    return {
        conv_id: [turn[2:] for turn in sorted(turns)]
        for conv_id, turns in grouped.items()
    }


def count_digests(rows):
    def compute_digest(turns):
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        assistant_text = "".join(text for role, text in turns if role == "assistant")
        transcript_hash, assistant_hash = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        )
        return len(turns), transcript_hash, len(assistant_text), assistant_hash

    return Counter(
        (conv_id, *compute_digest(turns))
        for conv_id, turns in conversations(rows).items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)

    def random_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(7)))

    def random_turn():
        role = rng.choice(["user", "assistant", "assistant", None, random_text()])
        return (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 9)]),
            role,
            random_text(),
        )

    random_turns = [random_turn() for _ in range(500)]
    return [
        *random_turns,
        *random_turns[:20],
        *[(99, index, "assistant", text) for index, text in enumerate(EDGE_CASE_TEXTS)],
    ]


def test_merges_consecutive_turns_with_same_role(spark):
    turns = [
        (1, 3, "assistant", "b<|c"),
        (1, 0, "user", "😀"),
        (1, 1, "assistant", "a"),
        (1, 4, "user", None),
    ]
    formatted = format_conversations(make_table(spark, "conversations", turns))
    (row,) = formatted.collect()
    assert row.text == (
        "<|im_start|>user\n😀<|im_end|>\n"
        "<|im_start|>assistant\na<|im_sep|>b<\\|c<|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    assert [row.text[start : start + length] for start, length in row.loss_spans] == [
        "a",
        "b<\\|c",
    ]
    assert not re.search("Python|Arrow|Pandas", plan_of(formatted))


def test_turns_round_trip_with_arbitrary_content(spark, rows):
    formatted = format_conversations(
        with_conflicting_columns(make_table(spark, "conversations", rows))
    )
    parsed = formatted.select("conv_id", parse_turns(col("text"))).collect()
    assert {
        conv_id: list(map(tuple, turns)) for conv_id, turns in parsed
    } == conversations(rows)


def test_digests_match_for_edge_case_and_long_conversations(spark, rows, out):
    long_conversation = [
        (100, index, ["user", "assistant"][index // 3 % 2], str(index))
        for index in range(2500)
    ]
    rows = [*rows, *long_conversation, *[(101, 0, "assistant", "again")] * 2100]
    assert collect_multiset(
        export_chats(make_table(spark, "conversations", rows), out).drop(
            "formatted_chars"
        )
    ) == count_digests(rows)
    parts = (
        spark.read.parquet(out)
        .where("conv_id = 100")
        .select("part", size(parse_turns(col("text"))))
    )
    assert sorted(collect_multiset(parts)) == [(0, 1024), (1, 1024), (2, 452)]


def test_empty_input_produces_empty_export(spark):
    assert export_chats(make_table(spark, "conversations", [])).isEmpty()


def test_chat_export_on_sample_data(spark, sample_dir, out):
    exported = chat_export(spark, sample_dir, out)
    assert collect_multiset(exported.drop("formatted_chars")) == count_digests(
        read_corpus(spark, sample_dir, "conversations").collect()
    )
    assert collect_multiset(exported, "conv_id", "formatted_chars") == collect_multiset(
        spark.read.parquet(out), "conv_id", F.length("text")
    )
