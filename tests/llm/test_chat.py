"""Tests for resolving chat event logs into messages and rendering them. All data is synthetic."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from musterline.llm import chat
from musterline.llm.queries import audit_chat_format
from musterline.sources.scratch import materialize
from tests.llm.support import with_conflicting_columns
from tests.support.tables import assert_same_rows, records

EVENT_SCHEMA = (
    "conv_id long, seq long, message_id long, kind string, role string, text string"
)
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


def make_numbered_event_log(spark, size, conv_id, seq):
    """Build messages whose text is their id; ``conv_id`` and ``seq`` are SQL over that id."""
    columns = dict(
        conv_id=conv_id, seq=seq, message_id="id", kind="'message'", role="'user'"
    )
    return (
        spark.range(size)
        .selectExpr(*columns.values(), "string(id)")
        .toDF(*columns, "text")
    )


def replay_events(events):
    """Return the final messages of one conversation by applying its events sequentially."""
    messages, truncated_ids = {}, set()
    for _, _, message_id, kind, role, text in sorted(set(events)):
        if kind in ("edit", "regenerate") and message_id in messages:
            truncated_ids |= set(list(messages)[list(messages).index(message_id) + 1 :])
        role, previous_text, deleted = messages.get(message_id, (role, "", False))
        if kind == "delta":
            messages[message_id] = (role, previous_text + text, deleted)
        else:
            messages[message_id] = (role, text, kind == "delete")
    return [
        state[:2]
        for message_id, state in messages.items()
        if message_id not in truncated_ids and not state[2]
    ]


@pytest.mark.parametrize("short", [chat.SHORT_LOG_EVENTS, 2])
def test_resolve_messages_matches_replay_with_shuffled_duplicates(
    spark, hot_groups, monkeypatch, short
):
    monkeypatch.setattr(chat, "SHORT_LOG_EVENTS", short)
    rng, logs = Random(1), []
    kinds = ["message", "delta", "delta", "delta", "edit", "regenerate", "delete"]
    for conv_id in range(40):
        message_ids = [
            max(seq // 3 - (rng.random() < 0.1), 0) for seq in range(conv_id)
        ]
        roles = rng.choices(["user", "assistant"], k=conv_id)
        logs.append(
            [
                (conv_id, seq, message_id, rng.choice(kinds), roles[seq], f"<{seq}>")
                for seq, message_id in enumerate(message_ids)
            ]
        )
    events = [event for log in logs for event in log] * 2
    rng.shuffle(events)
    edge_cases = [
        (None, None, None, "message", None, None),
        (None, 1, 2, "delta", "user", "b"),
        (None, 1, 2, "delta", "user", "a"),
        (None, 1, 1, "message", "system", "tie"),
        (None, 0, 3, None, "user", "no kind"),
    ]
    expected = [
        (n, turn, *message)
        for n, log in enumerate(logs)
        for turn, message in enumerate(replay_events(log))
    ]
    expected += [(None, 0, "system", "tie"), (None, 1, "user", "ab"), (None, 2, "", "")]
    events_df = with_conflicting_columns(
        spark.createDataFrame(events + edge_cases, EVENT_SCHEMA),
        "message",
        "turn",
        "set_at",
    )
    assert_same_rows(chat.resolve_messages(events_df), expected)


@pytest.mark.parametrize("seq", ["NULL", "id * 1000000000"])
def test_long_log_is_split_evenly_with_null_or_sparse_seq(
    spark, hot_groups, monkeypatch, seq
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(chat, "SHORT_LOG_EVENTS", 100)
    monkeypatch.setattr(chat, "materialize", materialize_spy)
    messages = chat.resolve_messages(make_numbered_event_log(spark, 800, "1", seq))
    assert_same_rows(messages, [(1, n, "user", str(n)) for n in range(800)])
    sizes = [
        row["count"] for row in materialized_dfs[0].groupBy("stretch").count().collect()
    ]
    assert len(sizes) == 8 and max(sizes) < 200


def test_short_logs_are_resolved_and_rendered_in_one_shuffle(spark, capsys):
    events_df = make_numbered_event_log(spark, 50, "id % 7", "id")
    formatted = chat.format_conversations(events_df)
    formatted.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert_same_rows(
        formatted, chat.render_conversations(chat.resolve_messages(events_df))
    )


def test_text_round_trips_and_loss_spans_cover_only_assistant_turns(spark):
    rng = Random(2)
    fragments = [
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "\\",
        "<",
        "/s>",
        "🙂",
        "\n",
        "$1",
    ]
    texts = ["".join(rng.choices(fragments, k=n % 7)) for n in range(200)] + [
        "</s>\\" * 50_000
    ]
    turns = [(rng.choice(["user", "assistant", "</s>"]), text) for text in texts]
    messages = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], MESSAGE_SCHEMA
    )
    formatted = F.col("formatted")
    parts = records(
        chat.render_conversations(messages, turns_per_part=50)
        .withColumn("turns", chat.parse_turns(formatted))
        .withColumn("learned", chat.extract_loss_text(formatted, F.col("loss_spans")))
        .orderBy("part")
    )
    assert [len(part["turns"]) for part in parts] == [50, 50, 50, 50, 1]
    assert [tuple(turn.values()) for part in parts for turn in part["turns"]] == turns
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    assert "".join(part["learned"] for part in parts) == assistant_text
    full_text = "".join(part["formatted"] for part in parts)
    assert [full_text.count(control_token) for control_token in fragments[:6]] == [
        len(turns)
    ] * 3 + [0] * 3


@pytest.mark.parametrize("rows", [0, 3])
def test_audit_hashes_transcript_and_loss_text(spark, rows):
    events = [
        (7, 0, 0, "message", "user", "é?"),
        (7, 1, 1, "delta", "assistant", "</"),
        (7, 2, 1, "delta", None, "s>"),
    ]
    transcript_hash, loss_hash = (
        sha256(text.encode()).hexdigest()
        for text in ("user\né?\nassistant\n</s>\n", "</s>")
    )
    length = len("<s>user<|says|>é?</s><s>assistant<|says|><\\/s></s>")
    audit = audit_chat_format(spark.createDataFrame(events[:rows], EVENT_SCHEMA))
    assert audit.collect() == [(7, 2, transcript_hash, 4, loss_hash, length)][:rows]


def test_audit_concatenates_parts_of_long_conversation(spark):
    num_turns = 2 * chat.TURNS_PER_PART + 1
    events = [(7, n, n, "message", "assistant", str(n)) for n in range(num_turns)]
    (result,) = records(audit_chat_format(spark.createDataFrame(events, EVENT_SCHEMA)))
    loss_hash = sha256("".join(map(str, range(num_turns))).encode()).hexdigest()
    assert (result["n_turns"], result["loss_sha256"]) == (num_turns, loss_hash)


@pytest.mark.parametrize(
    "markers", [("<", "<b>", "<c>"), ("<<a>", "<b>", "<c>"), ("<a", "<a>", "<c>")]
)
def test_template_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError):
        chat.ChatTemplate(*markers)
