"""Render chat transcripts from each participant's perspective using only built-in functions.

A multi-speaker conversation yields one training example per speaker. That speaker's messages are
rendered with the assistant role and are the only text included in the loss mask; all other
speakers are rendered as named users.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    length,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    struct,
    transform,
    when,
)

from termbook.operators.joins import join_group_summary
from termbook.operators.ordering import in_blocks, with_row_number
from termbook.workspace import materialize

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"

_PART_KEYS = ["conv_id", "part"]

# array_append copies the array, so spans are accumulated in chunks of this many messages.
_SPAN_CHUNK_SIZE = 256


def rotate_perspectives(messages: DataFrame, max_turns: int | None = None) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` once for each ``role`` other than ``system``.

    Returns ``conv_id``, ``part``, ``piece``, ``speaker``, ``n_messages``, the rendered ``text`` and
    its loss mask ``loss_spans``: the ``start`` and ``end`` offsets, in code points, of each of the
    speaker's messages, including the end token.

    A conversation is rendered in full, as part 0 and piece 0, unless ``max_turns`` is set and the
    message count exceeds it. In that case each ``part`` holds up to ``max_turns`` distinct turns,
    regardless of their numbering. If duplicate turn numbers push a part over the limit, it
    continues in the next ``piece``. The leading system messages of the first piece are prepended to
    all later pieces. Each piece is rendered once per speaker in it, or once with a null speaker and
    no spans if it has no speakers.

    Messages are ordered by turn, role and text; a null turn sorts first in part 0, and duplicate
    rows are all rendered. Null text is treated as empty, a null or empty role becomes ``unknown``,
    and rows with a null ``conv_id`` form one conversation. ``<|`` in texts and names is escaped as
    ``<\\|`` to prevent special token injection. Extra columns are ignored, and empty input returns
    no rows.
    """
    normalized = messages.selectExpr(
        "conv_id",
        "turn",
        f"coalesce(nullif(role, ''), '{UNKNOWN}') AS role",
        "coalesce(text, '') AS text",
    )
    if max_turns is None:
        conversations = _collect_messages(
            normalized.selectExpr("*", "0L AS part", "0L AS piece")
        )
    else:
        conversations = _prepend_system_prompts(
            _collect_messages(
                _assign_pieces(_assign_parts(normalized, max_turns), max_turns)
            )
        )
    speakers = array_remove(array_distinct("said.role"), SYSTEM)
    examples = conversations.withColumn("speaker", explode_outer(speakers))
    examples = examples.withColumn("shown", transform("said", _render_for_speaker))
    lines = transform("shown", lambda msg: concat(msg["head"], msg["body"], lit("\n")))
    return examples.select(
        *_PART_KEYS,
        "piece",
        "speaker",
        size("shown").alias("n_messages"),
        array_join(lines, "").alias("text"),
        _loss_spans(col("shown")).alias("loss_spans"),
    )


def _collect_messages(messages: DataFrame) -> DataFrame:
    sorted_messages = expr("sort_array(collect_list(struct(turn, role, text))) AS said")
    return messages.groupBy(*_PART_KEYS, "piece").agg(sorted_messages)


def _prepend_system_prompts(conversations: DataFrame) -> DataFrame:
    """Prepend the leading system messages of a conversation's first piece to its later pieces."""
    is_first = "part = 0 AND piece = 0"
    non_system_mask = (
        f"array_append(transform(said, message -> message.role != '{SYSTEM}'), true)"
    )
    prompts = conversations.where(is_first).selectExpr(
        "conv_id",
        f"slice(said, 1, int(array_position({non_system_mask}, true)) - 1) AS prompt",
    )
    return join_group_summary(conversations, prompts, "conv_id").selectExpr(
        *_PART_KEYS, "piece", f"IF({is_first}, said, concat(prompt, said)) AS said"
    )


def _assign_parts(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add ``part`` based on the rank of each message's turn within its conversation."""
    keys = ["conv_id", "turn"]
    turns = with_row_number(
        in_blocks(messages.select(*keys).distinct(), *keys), "number", ["conv_id"]
    )
    return join_group_summary(
        messages, turns.selectExpr(*keys, f"(number - 1) DIV {max_turns} AS part"), keys
    )


def _assign_pieces(messages: DataFrame, max_turns: int) -> DataFrame:
    """Add ``piece``. Counting skips the text column, so only oversized parts have text sorted."""
    oversized_parts = materialize(
        messages.groupBy(*_PART_KEYS).count().where(col("count") > max_turns)
    )
    within_limit = join_group_summary(
        messages, oversized_parts, _PART_KEYS, "anti"
    ).withColumn("piece", lit(0))
    over_limit = in_blocks(
        join_group_summary(messages, oversized_parts, _PART_KEYS, "semi"),
        *messages.columns,
    )
    numbered = with_row_number(over_limit, "number", _PART_KEYS)
    return within_limit.union(
        numbered.selectExpr(*messages.columns, f"(number - 1) DIV {max_turns}")
    )


def _render_for_speaker(message: Column) -> Column:
    is_speaker = message["role"].eqNullSafe(col("speaker"))
    name = regexp_replace(_escape_special_tokens(message["role"]), r"\s", "_")
    role = (
        when(is_speaker, "assistant")
        .when(message["role"] == SYSTEM, SYSTEM)
        .otherwise(concat(lit("user name="), name))
    )
    return struct(
        is_speaker.alias("own"),
        concat(lit(START), role, lit("\n")).alias("head"),
        concat(_escape_special_tokens(message["text"]), lit(END)).alias("body"),
    )


def _escape_special_tokens(text: Column) -> Column:
    return replace(text, lit("<|"), lit("<\\|"))


def _loss_spans(rendered_messages: Column) -> Column:
    def accumulate_message(acc: Column, message: Column) -> Column:
        start = acc["at"] + length(message["head"])
        end = start + length(message["body"])
        span = struct(start.alias("start"), end.alias("end"))
        spans = when(message["own"], array_append(acc["spans"], span))
        return struct(
            (end + 1).alias("at"), coalesce(spans, acc["spans"]).alias("spans")
        )

    initial_acc = struct(lit(0), array()).cast(
        "struct<at: long, spans: array<struct<start: long, end: long>>>"
    )

    def accumulate_chunk(acc: Column, chunk_start: Column) -> Column:
        chunk_acc = initial_acc.withField("at", acc["at"])
        chunk = aggregate(
            F.slice(rendered_messages, chunk_start, _SPAN_CHUNK_SIZE),
            chunk_acc,
            accumulate_message,
        )
        return aggregate(array(chunk), acc, merge_chunk)

    def merge_chunk(acc: Column, chunk: Column) -> Column:
        return chunk.withField("spans", concat(acc["spans"], chunk["spans"]))

    chunk_starts = sequence(lit(1), size(rendered_messages), lit(_SPAN_CHUNK_SIZE))
    return aggregate(chunk_starts, initial_acc, accumulate_chunk)["spans"]
