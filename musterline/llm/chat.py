"""Reconstruct conversations from their event logs and render them for training.

Only built-in Spark functions are used. A short log is shuffled once, then resolved and rendered in
a single task. A long log is never collected into one task: its events are aggregated per message,
its messages are numbered in range-partitioned chunks, and it is rendered in parts. Both paths
produce the same result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from musterline.llm.frames import text_or_empty
from musterline.operators.rows import union_all
from musterline.sources.scratch import materialize_lookup, materialize

MESSAGE = "message"
DELTA = "delta"
EDIT = "edit"
REGENERATE = "regenerate"
DELETE = "delete"

# Conversations with more events than this are split across tasks to avoid skew.
SHORT_LOG_EVENTS = 10_000
TURNS_PER_PART = 1000

_MAX_LONG = 2**63 - 1
_MESSAGE_KEY = ("conv_id", "message_id")
_MESSAGE_ORDER = ("began_at", "message_id")

_AggregateFn = Callable[[Column], Column]
# Merges the partial aggregates of two message ranges. An empty range aggregates to null.
_CombineFn = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character, so that tokenizers do not treat them as control tokens. Existing backslashes
    are doubled, which makes the escaping reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "<|says|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    learned_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token for token in self.markers + self.reserved
        ):
            raise ValueError(
                "control strings need two characters or more, and no backslash"
            )
        if any(
            marker[0] in other[1:] for marker in self.markers for other in self.markers
        ):
            raise ValueError(
                "the first character of a marker must not recur inside a marker"
            )
        if (
            sum(
                marker.startswith(other)
                for marker in self.markers
                for other in self.markers
            )
            > 3
        ):
            raise ValueError("no marker may begin with another")

    @property
    def markers(self) -> tuple[str, ...]:
        """The turn and role delimiters of a rendered conversation."""
        return self.turn_start, self.role_end, self.turn_end

    def escape(self, text: Column) -> Column:
        """Escape all control tokens and backslashes in ``text``."""
        control_tokens = self.markers + self.reserved
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        ]
        return F.regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        """Reverse the escaping applied by ``escape``."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def resolve_messages(events_df: DataFrame) -> DataFrame:
    """Resolve an event log to its final messages (conv_id, turn, role, text), with 0-based turns.

    ``events_df`` has conv_id, seq (an integer), message_id, kind, role and text; other columns are
    ignored. A ``message`` event sets the text, and a ``delta`` appends to it. An ``edit`` or
    ``regenerate`` replaces the text and discards the messages started in between, which replied to
    the old version. A ``delete`` removes one message. Each message is ordered by its first event
    and takes its first non-null role.

    Duplicate events count once. A null seq sorts last, a null role or text is treated as empty, a
    null id is a valid key, and events of null or unknown kind are skipped. Ties on seq are broken
    as follows: messages are ordered by id, the event with the greatest (kind, text) sets the
    message, and deltas are appended in text order.
    """
    return union_all(_resolve_by_log_size(events_df))


def format_conversations(
    events_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Resolve and render conversations, with no shuffle between the two steps for short logs."""
    resolved_dfs = _resolve_by_log_size(events_df)
    return union_all(
        render_conversations(messages, template, turns_per_part)
        for messages in resolved_dfs
    )


def render_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render ``resolve_messages`` output as (conv_id, part, n_turns, formatted, loss_spans) rows.

    Concatenating the parts in order gives the full conversation; only very long conversations have
    more than part 0. Loss spans (start, end) are 0-based, end-exclusive code point offsets that
    cover exactly the texts of the template's ``learned_role``.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(text_or_empty("role")),
        F.lit(template.role_end),
    )
    turns_df = messages.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        (F.col("role") == template.learned_role).alias("learned"),
        header.alias("opening"),
        template.escape(text_or_empty("text")).alias("body"),
    )
    running_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    turn_end_len = len(template.turn_end)
    body_end = (
        F.sum(F.length("opening") + F.length("body") + turn_end_len).over(
            running_window
        )
        - turn_end_len
    )
    rendered_turn = F.concat("opening", "body", F.lit(template.turn_end)).alias(
        "written"
    )
    span = F.struct((F.col("end") - F.length("body")).alias("start"), "end")
    ordered_turns = F.sort_array(F.collect_list(F.struct("turn", rendered_turn)))[
        "written"
    ]
    return (
        turns_df.withColumn("end", body_end)
        .groupBy("conv_id", "part")
        .agg(
            F.count("*").alias("n_turns"),
            F.concat_ws("", ordered_turns).alias("formatted"),
            F.sort_array(F.collect_list(F.when(F.col("learned"), span))).alias(
                "loss_spans"
            ),
        )
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a rendered conversation back into an array of (role, text) structs."""
    turn_start, role_end, turn_end = map(re.escape, template.markers)
    turn_pattern = F.lit(f"(?s){turn_start}(.*?){role_end}(.*?){turn_end}")
    return F.zip_with(
        F.regexp_extract_all(formatted, turn_pattern, 1),
        F.regexp_extract_all(formatted, turn_pattern, 2),
        lambda role, text: F.struct(
            template.unescape(role).alias("role"), template.unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by ``loss_spans`` and concatenate it without separators."""

    def extract_span(span: Column) -> Column:
        return ChatTemplate.unescape(
            formatted.substr(span["start"] + 1, span["end"] - span["start"])
        )

    return F.concat_ws("", F.transform(loss_spans, extract_span))


def _resolve_by_log_size(events_df: DataFrame) -> Iterator[DataFrame]:
    """Yield the final messages of the short logs, then those of the long logs if there are any."""
    log_df = events_df.filter(
        F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE, DELETE)
    ).select(
        *_MESSAGE_KEY,
        F.coalesce(F.col("seq").cast("long"), F.lit(_MAX_LONG)).alias("seq"),
        "kind",
        "role",
        text_or_empty("text").alias("text"),
    )
    event_counts_df = log_df.groupBy(F.col("conv_id").alias("listed")).count()
    long_conv_ids_df = materialize_lookup(
        event_counts_df.filter(F.col("count") > SHORT_LOG_EVENTS).select("listed")
    )
    join_condition = F.col("conv_id").eqNullSafe(F.col("listed"))
    yield _resolve_short_logs(
        log_df.join(long_conv_ids_df, join_condition, "left_anti")
    )
    if not long_conv_ids_df.isEmpty():
        yield _resolve_long_logs(
            log_df.join(long_conv_ids_df, join_condition, "left_semi")
        )


def _resolve_short_logs(log_df: DataFrame) -> DataFrame:
    """Resolve messages with a single shuffle on conv_id. The result keeps that partitioning."""
    messages = (
        log_df.repartition("conv_id")
        .groupBy(*_MESSAGE_KEY)
        .agg(*_message_history_aggregates(), *_pieces())
    )
    with_text_df = messages.withColumn("text", _final_text()).drop("base", "deltas")
    return _filter_active_messages(with_text_df, _aggregate_over_conversation).select(
        "conv_id", "turn", "role", "text"
    )


def _resolve_long_logs(log_df: DataFrame) -> DataFrame:
    """Number the messages in chunks of roughly equal size, then join in their latest text."""
    chunk_key = F.struct("conv_id", F.spark_partition_id().alias("number"))
    messages = (
        log_df.groupBy(*_MESSAGE_KEY)
        .agg(*_message_history_aggregates())
        .repartitionByRange("conv_id", *_MESSAGE_ORDER)
        .withColumn("stretch", chunk_key)
    )
    # Wrapping the ids in a struct makes the join null-safe.
    join_key = F.struct(*_MESSAGE_KEY).alias("message")
    active_df = _filter_active_messages(messages, _aggregate_over_chunks).select(
        join_key, "turn", "role", "set_at"
    )
    return (
        log_df.select(join_key, "seq", "kind", "text")
        .join(active_df, "message")
        .filter(F.col("seq") >= F.col("set_at"))
        .groupBy(active_df.columns)
        .agg(*_pieces())
        .select("message.conv_id", "turn", "role", _final_text().alias("text"))
    )


def _message_history_aggregates() -> list[Column]:
    """Return per-message aggregates: role, deleted flag, and first, last-set and last-rewrite seq."""
    kind, seq = F.col("kind"), F.col("seq")
    first_role = F.min(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))[
        "role"
    ]
    last_non_delta = F.max(F.when(kind != DELTA, F.struct("seq", "kind")))
    return [
        F.min(seq).alias("began_at"),
        F.coalesce(first_role, F.lit("")).alias("role"),
        F.coalesce(last_non_delta["seq"], F.min(seq)).alias("set_at"),
        last_non_delta["kind"].eqNullSafe(DELETE).alias("deleted"),
        F.max(F.when(kind.isin(EDIT, REGENERATE), seq)).alias("rewritten_at"),
    ]


def _pieces() -> list[Column]:
    """Return per-message aggregates: the latest base text and the sorted, distinct deltas."""
    is_delta = F.col("kind") == DELTA
    return [
        F.max(F.when(~is_delta, F.struct("seq", "kind", "text")))["text"].alias("base"),
        F.sort_array(F.collect_set(F.when(is_delta, F.struct("seq", "text")))).alias(
            "deltas"
        ),
    ]


def _final_text() -> Column:
    active_deltas = F.filter("deltas", lambda delta: delta["seq"] >= F.col("set_at"))
    return F.concat_ws("", "base", active_deltas["text"])


def _filter_active_messages(
    messages: DataFrame, aggregate_preceding: Callable[..., DataFrame]
) -> DataFrame:
    """Drop ``messages`` that were deleted or superseded by a rewrite, and assign turn numbers."""
    with_rewrites_df = aggregate_preceding(
        messages, "rewound_at", F.max, F.col("rewritten_at"), F.greatest
    )
    is_superseded = (F.col("rewound_at") > F.col("began_at")).eqNullSafe(True)
    return aggregate_preceding(
        with_rewrites_df.filter(~is_superseded & ~F.col("deleted")),
        "turn",
        F.sum,
        F.lit(1),
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def _aggregate_over_conversation(
    messages: DataFrame,
    name: str,
    aggregate: _AggregateFn,
    value: Column,
    combine: _CombineFn,
) -> DataFrame:
    """Aggregate ``value`` over the preceding messages in the conversation."""
    running_agg = aggregate(value).over(
        _preceding_rows_window("conv_id", *_MESSAGE_ORDER)
    )
    return messages.withColumn(name, combine(running_agg, F.lit(None)))


def _aggregate_over_chunks(
    messages: DataFrame,
    name: str,
    aggregate: _AggregateFn,
    value: Column,
    combine: _CombineFn,
) -> DataFrame:
    """Aggregate ``value`` over the preceding messages in the chunk and over all preceding chunks."""
    materialized_df = materialize(messages)
    within_chunk = _preceding_rows_window("stretch", *_MESSAGE_ORDER)
    across_chunks = _preceding_rows_window("stretch.conv_id", "stretch.number")
    carryover_df = (
        materialized_df.groupBy("stretch")
        .agg(aggregate(value).alias("total"))
        .select(
            "stretch", aggregate(F.col("total")).over(across_chunks).alias("carried")
        )
    )
    return materialized_df.join(carryover_df, "stretch").select(
        *messages.columns,
        combine(aggregate(value).over(within_chunk), F.col("carried")).alias(name),
    )


def _preceding_rows_window(partition_col: str, *order_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
