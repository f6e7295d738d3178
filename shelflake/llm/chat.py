"""Rebuild conversations from an event log and render them as training text with a loss mask.

An event has a ``conv_id``, an integer ``seq`` that orders the conversation's events, a
``message_id``, a ``kind``, a ``role`` and a ``text``. The kinds are:

* ``message`` creates a message with its initial text;
* ``delta`` appends a streamed chunk;
* ``edit`` and ``regenerate`` replace the accumulated text with their own;
* ``delete`` removes the message, unless a later event recreates it.

A message is rendered as ``<turn>role<text>text</turn>`` plus a newline. Backslashes and markers in
roles and texts are backslash-escaped (``<\\/turn>``), so message content cannot inject a turn.
This module uses only Spark's built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from shelflake.operators.columns import (
    collect_sorted_structs,
    with_columns_evaluated_once,
)

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>\n"
RESET_EVENT_TYPES = ("message", "edit", "regenerate", "delete")
EVENTS_PER_PART = 4096

_ESCAPE_PATTERN = r"\\|(?<=<)(?:turn|text|/turn)>"


def replay_events(events_df: DataFrame) -> DataFrame:
    """Return the final messages: ``conv_id``, ``message_id``, ``role``, ``text`` and first ``seq``.

    A message takes the first non-null role among its events. A null role or text becomes an empty
    string, a null ``seq`` sorts first, and a null id is treated as a regular key. Duplicate events
    are applied once, and unknown kinds are dropped. On ``seq`` ties, reset events come before
    deltas, and remaining ties are broken by kind and text. Other columns are ignored.

    Superseded events are dropped before aggregation, so only the final text's chunks are collected.
    """
    valid_events_df = events_df.filter(
        col("kind").isin(*RESET_EVENT_TYPES, "delta")
    ).select(
        "conv_id",
        "message_id",
        # Wrap the sequence number in a struct for null-safe comparison and sorting.
        struct("seq").alias("at"),
        (col("kind") == "delta").alias("is_delta"),
        "kind",
        "role",
        coalesce("text", lit("")).alias("text"),
    )
    message_window = Window.partitionBy("conv_id", "message_id")
    non_null_role = when(col("role").isNotNull(), struct("at", "role"))
    current_df = valid_events_df.withColumns(
        {
            "seq": F.min("at").over(message_window)["seq"],
            "role": coalesce(
                F.min(non_null_role).over(message_window)["role"], lit("")
            ),
            "restarted": F.max(when(~col("is_delta"), col("at"))).over(message_window),
        }
    ).filter("restarted IS NULL OR at >= restarted")

    sorted_events = sort_array(collect_set(struct("at", "is_delta", "kind", "text")))
    messages_df = current_df.groupBy("conv_id", "message_id", "seq", "role").agg(
        sorted_events.alias("steps")
    )
    last_reset = try_element_at(
        F.filter("steps", lambda event: ~event["is_delta"]), lit(-1)
    )
    deltas = F.filter("steps", lambda event: event["is_delta"])
    return (
        messages_df.filter(~last_reset["kind"].eqNullSafe("delete"))
        .withColumn("text", concat_ws("", last_reset["text"], deltas["text"]))
        .drop("steps")
    )


def format_chats(
    events_df: DataFrame,
    trained_role: str = "assistant",
    events_per_part: int = EVENTS_PER_PART,
) -> DataFrame:
    """Render ``replay_events`` output as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    Messages are ordered by their first ``seq``, then by id. A part holds the messages created
    within one range of ``events_per_part`` sequence numbers, so a very long conversation is split
    across rows and tasks. Concatenating its parts in ascending order, nulls first, gives the full
    text. ``loss_spans`` marks the escaped texts of ``trained_role`` as ``start:stop`` offsets in
    code points.
    """
    messages_df = with_columns_evaluated_once(
        replay_events(events_df), body=escape(col("text"))
    ).select(
        "conv_id",
        expr(f"seq div {events_per_part:d}").alias("part"),
        struct("seq", "message_id").alias("place"),
        (col("role") == trained_role).alias("trained"),
        length("body").alias("body_chars"),
        concat(
            lit(TURN_START), escape(col("role")), lit(TEXT_START), "body", lit(TURN_END)
        ).alias("turn"),
    )
    cumulative_window = Window.partitionBy("conv_id", "part").orderBy("place")
    stop_offset = F.sum(length("turn")).over(cumulative_window) - len(TURN_END)
    span = struct((col("stop") - col("body_chars")).alias("start"), "stop")
    return (
        messages_df.withColumn("stop", stop_offset)
        .groupBy("conv_id", "part")
        .agg(
            array_join(collect_sorted_structs("stop", "turn")["turn"], "").alias(
                "text"
            ),
            sort_array(collect_list(when(col("trained"), span))).alias("loss_spans"),
        )
    )


def escape(text: Column) -> Column:
    """Escape backslashes and turn markers in ``text``. Reversed by ``unescape``."""
    return regexp_replace(text, _ESCAPE_PATTERN, r"\\$0")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, r"\\(.)", "$1")


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an ordered array of ``(role, text)`` structs, one per turn."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, TEXT_START, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substring_index(turn, TEXT_START, -1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(array_remove(split(formatted_text, TURN_END), ""), parse_turn)


def extract_loss_text(formatted_text: Column, spans: Column) -> Column:
    """Extract and unescape the text of each loss span, and concatenate it without a separator."""

    def extract_span(span: Column) -> Column:
        return unescape(
            substr(formatted_text, span["start"] + 1, span["stop"] - span["start"])
        )

    return array_join(transform(spans, extract_span), "")


def compute_chat_digests(chats_df: DataFrame) -> DataFrame:
    """Parse formatted chats and hash each conversation, to audit them against their source.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline, and
    ``loss_sha256`` hashes the text in the loss spans. Partial SHA-256 digests cannot be merged, so
    unlike formatting, this audit requires each conversation to fit in one row.
    """
    text = col("text")
    parts_df = chats_df.select(
        "conv_id",
        "part",
        parse_turns(text).alias("turns"),
        extract_loss_text(text, col("loss_spans")).alias("loss"),
        length(text).alias("chars"),
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        collect_sorted_structs("part", "turns", "loss").alias("parts"),
        F.sum("chars").alias("formatted_chars"),
    )
    turns = flatten("parts.turns")
    loss_text = array_join("parts.loss", "")
    lines = transform(
        turns, lambda t: concat(t["role"], lit("\n"), t["text"], lit("\n"))
    )
    return conversations_df.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("bigint").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )
