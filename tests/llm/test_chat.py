"""All conversations in here are made up for the test."""

import hashlib
import random
from itertools import groupby
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat
from ledgerline.llm.chat import digest_conversations, format_conversations, parse_turns
from tests.llm.corpora import EDGE_CASE_TEXTS, prose
from tests.support import assert_same_rows, get_query_plan, rows, read_stored_rows

TURN_SCHEMA = "conv_id long, turn int, role string, text string"
CONTROL_TOKENS = (
    "<|turn|>",
    "<|text|>",
    "<|more|>",
    "<|end|>",
    "</s>",
    "<s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)


def reference_chat_format(turns):
    """Yield the ID, sorted turns and formatted text of each conversation."""

    def escape(text):
        for token in ("\\", "<|", *CONTROL_TOKENS[4:]):
            text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    for conv_id in {turn[0] for turn in turns}:
        ordered = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for c, turn, role, text in turns
            if c == conv_id
        )
        blocks = (
            (role, "<|more|>".join(escape(row[3]) for row in run))
            for role, run in groupby(ordered, itemgetter(2))
        )
        yield conv_id, ordered, "".join(
            f"<|turn|>{escape(role)}<|text|>{body}<|end|>" for role, body in blocks
        )


def digests(turns):
    for conv_id, ordered, formatted in reference_chat_format(turns):
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in ordered)
        loss_text = "".join(text for *_, role, text in ordered if role == "assistant")
        yield conv_id, len(ordered), sha256(transcript), len(loss_text), sha256(
            loss_text
        ), len(formatted)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(table):
    turns = [
        (1, 3, "assistant", "</s>"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "🛴"),
        (1, 1, "user", "[INST]"),
    ]
    (result,) = format_conversations(table(TURN_SCHEMA, *turns)).collect()
    assert result.formatted == (
        r"<|turn|>user<|text|>Hi<|more|>[\INST]<|end|><|turn|>assistant<|text|>🛴<|more|><\/s><|end|>"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        "🛴",
        r"<\/s>",
    ]


@pytest.mark.parametrize("turns_per_part", [1024, 3, 1])
def test_all_turns_round_trip(cluttered, turns_per_part):
    rng = random.Random(1)
    fragments = [*CONTROL_TOKENS, "\\", "\\\\", "<", "|", "end|>", "$0", "\n", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 100_000),
        *("".join(rng.choices(fragments, k=size % 9)) for size in range(400)),
    ]
    roles = ["user", "assistant", "assistant", "system", None, "a\n<|text|>\\"]
    conv_ids = [None, *range(30)]
    turn_numbers = [None, *range(-2, 9), 1023, 1024, 10**9]
    turns = [
        (rng.choice(conv_ids), rng.choice(turn_numbers), rng.choice(roles), text)
        for text in texts
    ]
    turns += turns[:5]
    parts_df = format_conversations(
        cluttered(TURN_SCHEMA, turns), turns_per_part=turns_per_part
    )
    assert_same_rows(digest_conversations(parts_df), digests(turns))
    by_conversation = groupby(
        rows(parts_df, "conv_id", "part", "formatted"), itemgetter(0)
    )
    joined = {
        conv_id: "".join(text for *_, text in parts)
        for conv_id, parts in by_conversation
    }
    assert joined == {
        conv_id: text for conv_id, _, text in reference_chat_format(turns)
    }


def test_stored_conversations_round_trip(spark, data_dir):
    turns = list(
        map(
            itemgetter("conv_id", "turn", "role", "text"),
            read_stored_rows(data_dir, "conversations"),
        )
    )
    parts_df = format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet")
    )
    assert_same_rows(digest_conversations(parts_df), digests(turns))


def test_splits_large_conversations_across_rows(
    cluttered, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(chat, "MAX_JOINED_BYTES", 500)
    turns = [(1, 0, "user", "again")] * 90 + [
        (1, 0, "assistant", f"answer {i}") for i in range(60)
    ]
    turns += [(None, None, "assistant", f"stray {i}") for i in range(50)]
    turns += [
        (1, 20, "user", "later"),
        (2, 0, "user", "alone"),
        *[(3, 0, "user", "")] * 9,
    ]
    parts_df = format_conversations(cluttered(TURN_SCHEMA, turns), turns_per_part=8)
    assert (
        parts_df.agg(
            F.max(F.size(parse_turns(F.col("formatted"), F.col("resumed_role"))))
        ).first()[0]
        <= 8
    )
    assert_same_rows(digest_conversations(parts_df), digests(turns))


def test_escapes_control_tokens_in_text(table):
    (result,) = format_conversations(
        table(TURN_SCHEMA, (1, 0, "user", "<<".join(CONTROL_TOKENS)))
    ).collect()
    assert [result.formatted.count(token) for token in CONTROL_TOKENS] == [
        1,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
        0,
    ]


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(table, capsys):
    digests_df = digest_conversations(format_conversations(table(TURN_SCHEMA)))
    assert rows(digests_df) == []
    plan = get_query_plan(
        digest_conversations(
            format_conversations(table(TURN_SCHEMA, (1, 0, "user", "Hi")))
        ),
        capsys,
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
