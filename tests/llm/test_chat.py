"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from rollbook.llm import chat
from rollbook.llm.queries import transcript_digests
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, scattered
from tests.support.inputs import records

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_merges_consecutive_same_role_turns_and_limits_loss_to_assistant_text(spark):
    turns = [(1, 3, "assistant", "b"), (1, 0, "user", "é?"), (1, 2, "assistant", "𝄞a")]
    formatted_df = chat.format_conversations(documents(spark, turns, TURNS_SCHEMA))
    (row,) = formatted_df.collect()
    assert (
        row.transcript == "### user:\né?</turn>\n### assistant:\n𝄞a<more>\nb</turn>\n"
    )
    assert [row.transcript[s.start : s.start + s.length] for s in row.loss_spans] == [
        "𝄞a",
        "b",
    ]
    assert not any(
        keyword in get_executed_plan(formatted_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(1)
    fragments = [
        *"#&<\\\n: x𝄞",
        "### ",
        "</turn>",
        "<more>",
        "&lt;",
        "amp;",
        "&num;",
        "&nl;",
        ":\n",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    roles = ["user", "assistant", "assistant", "Assistant"]
    conversations = {
        conv_id: [
            (rng.choice([*roles, random_text()]), random_text()) for _ in range(6)
        ]
        for conv_id in range(200)
    }
    turns = [
        (conv_id, n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    formatted_df = chat.format_conversations(documents(spark, turns, TURNS_SCHEMA))
    parsed_rows = records(chat.parse_transcripts(formatted_df))
    assert len(parsed_rows) == len(conversations)
    for row in parsed_rows:
        expected_turns, transcript = conversations[row["conv_id"]], row["transcript"]
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == expected_turns
        assert row["loss_texts"] == [
            text for role, text in expected_turns if role == "assistant"
        ]
        assert transcript.count("</turn>") + transcript.count("<more>") == len(
            expected_turns
        )
        assert transcript.count("###") == transcript.count("</turn>")


def test_turn_order_is_deterministic_with_nulls_duplicates_and_long_conversations(
    spark,
):
    edge_cases = [
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "A"),
    ]
    conversations = {
        1: [*edge_cases, (None, "assistant", "last " * 200_000)],
        2: [(n, "assistant" if n % 3 else "user", str(n)) for n in range(45)],
    }
    turns = [
        (conv_id, *turn)
        for conv_id in conversations
        for turn in reversed(conversations[conv_id])
    ]
    turns_df = documents(spark, [*turns, (None, 0, "user", "whose?")], TURNS_SCHEMA)
    conflicting_columns = ["part", "n_parts", "turns", "unnumbered"]
    turns_df = turns_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("clash")))

    def expected_digest(conv_turns):
        lines = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns)
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        return (
            len(conv_turns),
            len(loss_text),
            *(hashlib.sha256(t.encode()).hexdigest() for t in (lines, loss_text)),
        )

    with scattered(spark, batch_rows=2):
        formatted_df = chat.format_conversations(turns_df, part_turns=10)
        columns = ("n_turns", "loss_chars", "turns_sha256", "loss_sha256")
        actual = collect_by_id(
            transcript_digests(formatted_df), *columns, key="conv_id"
        )
        parts = sorted(formatted_df.select("conv_id", "part", "n_parts").collect())
    assert parts == [(1, 0, 1), *((2, part, 5) for part in range(5))]
    assert actual == {
        conv_id: expected_digest(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }


def test_empty_input_returns_no_transcripts(spark):
    assert not transcript_digests(
        chat.format_conversations(documents(spark, [], TURNS_SCHEMA))
    ).collect()
