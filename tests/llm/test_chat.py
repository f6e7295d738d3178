"""Test event log replay and chat formatting. All conversations are synthetic."""

import hashlib
import random
import re
from itertools import product

from pyspark.sql.functions import col

from shelflake.llm import chat
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.support.tables import BIGINT, TEXT, make_df

EVENT_SCHEMA = {
    **dict.fromkeys(("conv_id", "seq", "message_id"), BIGINT),
    **dict.fromkeys(("kind", "role", "text"), TEXT),
}


def make_event_log(spark, events):
    events = list(events)
    random.Random(0).shuffle(events)
    return make_df(
        spark, EVENT_SCHEMA, [dict(zip(EVENT_SCHEMA, event)) for event in events]
    ).repartition(3)


def collect_final_messages(spark, events):
    messages = chat.replay_events(make_event_log(spark, events)).collect()
    return {row.message_id: (row.role, row.text) for row in messages}


def test_replay_applies_deltas_edits_and_regenerations(spark):
    events = [
        (1, 0, 10, "message", "user", "Helo"),
        (1, 1, 11, "message", "assistant", ""),
        (1, 2, 11, "delta", None, "Wrong"),
        (1, 3, 12, "message", "user", "Never mind"),
        (1, 4, 11, "regenerate", None, None),
        (1, 5, 11, "delta", None, "Hi "),
        (1, 5, 11, "delta", None, "Hi "),
        (1, 6, 11, "delta", None, "Hi "),
        (1, 7, 11, "delta", None, "thé"),
        (1, 8, 10, "edit", "system", "Hello"),
        (1, 9, 12, "delete", None, None),
        (1, 10, 12, "delta", None, "too late"),
        (1, 11, 10, "reaction", None, "+1"),
    ]
    (row,) = chat.format_chats(
        with_clashing_columns(make_event_log(spark, events))
    ).collect()
    assert (
        row.text
        == "<turn>user<text>Hello</turn>\n<turn>assistant<text>Hi Hi thé</turn>\n"
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == ["Hi Hi thé"]


def test_nulls_and_ties_are_ordered_deterministically(spark):
    events = [
        (None, 1, 1, "delta", None, "b"),
        (None, None, 1, "delta", None, "a"),
        (1, 4, 2, "delta", None, "!"),
        (1, 4, 2, "edit", "user", "x"),
        (1, 4, 2, "edit", "user", "y"),
        (1, 5, None, "message", "user", None),
        (1, 6, 3, None, "user", "no kind"),
        (1, 7, 4, "delete", "user", None),
        (1, 8, 4, "edit", None, "back"),
    ]
    assert collect_final_messages(spark, events) == {
        1: ("", "ab"),
        2: ("user", "y!"),
        None: ("user", ""),
        4: ("user", "back"),
    }


def test_delimiters_are_escaped_and_turns_round_trip(spark):
    fragments = ["\\", "<", "<turn>", "<text>", "</turn>", "\n", "/turn>", "$1", "😀"]
    texts = [
        *map("".join, product(fragments, repeat=3)),
        *filter(None, EDGE_CASE_TEXTS),
        "",
        "x" * 10**6,
    ]
    turns = [("assistant" if i % 2 else text[:9], text) for i, text in enumerate(texts)]
    events = [(1, i, i, "message", *turn) for i, turn in enumerate(turns)]
    text = col("text")
    formatted, parsed_turns, loss_text = (
        chat.format_chats(make_event_log(spark, events))
        .select(
            text,
            chat.parse_turns(text),
            chat.extract_loss_text(text, col("loss_spans")),
        )
        .first()
    )
    assert {
        formatted.count(delimiter) for delimiter in ("<turn>", "<text>", "</turn>")
    } == {len(turns)}
    assert list(map(tuple, parsed_turns)) == turns
    assert loss_text == "".join(texts[1::2])


def test_splitting_long_conversation_preserves_digests(spark):
    turns = [(("user", "assistant")[i % 2], f"t{i}") for i in range(-30, 70)]
    events = make_event_log(
        spark, [(5, i - 30, i, "message", *turn) for i, turn in enumerate(turns)]
    )
    parts = chat.format_chats(events, events_per_part=8)
    assert parts.count() > 10

    (digests,) = chat.compute_chat_digests(parts).collect()
    assert [digests] == chat.compute_chat_digests(chat.format_chats(events)).collect()
    serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
    assert digests.n_turns == 100
    assert digests.turns_sha256 == hashlib.sha256(serialized_turns.encode()).hexdigest()


def test_empty_log_returns_no_chats_and_plan_has_no_python_udfs(spark, capsys):
    assert chat.compute_chat_digests(
        chat.format_chats(make_event_log(spark, []))
    ).isEmpty()
    chat.compute_chat_digests(
        chat.format_chats(make_event_log(spark, [(1, 1, 1, "message", "user", "")]))
    ).explain()
    assert not re.search("Python|InArrow", capsys.readouterr().out)
