"""Convert a chat service's event log into training texts with a loss mask.

Each event has a `conv_id`, a `seq` that orders events within the conversation, the `turn` and `message_id` of the
message it applies to, a `kind`, and, depending on the kind, a `role` and `text`:

    start        opens the message with its role and initial text
    delta        appends streamed text
    edit         replaces the text
    regenerate   replaces the text and rewinds the conversation, discarding later turns that had already started
    delete       removes the message

The log is shuffled once, by conversation and `section` (a range of turns), and every step reuses that partitioning.
A typical conversation fits in one section, while a skewed one, say a third of the log, is spread over as many tasks
as it needs. If the skew comes from a single message, superseded events are dropped before the shuffle, so a task
collects only the events that make up its final text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedhouse.llm.chat_template import ChatTemplate
from feedhouse.llm.tables import lookup
from feedhouse.sources.scratch import materialize

KINDS = START, DELTA, EDIT, REGENERATE, DELETE = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_MAX_BIGINT = 2**63 - 1
_DIGESTS_DDL = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def reconstruct_messages(
    events: DataFrame, section_turns: int = 256, skew_threshold: int = 100_000
) -> DataFrame:
    """Reduce an event log to its final messages, with columns `place`, `turn`, `started`, `role` and `text`.

    `place` is the partition key (`conv_id`, `section`), and `is_only_section` flags single-section conversations.

    Events may be stored in any order. Ties on `seq` are broken by the order of `KINDS`, then by text, and a null `seq`
    sorts first. Duplicate events are applied once. Events with an unknown kind, or for a message that is not open, do
    not change any text, although a regenerate event still rewinds its conversation.

    Null roles and texts become empty strings, null turns sort last, and null ids are valid keys. Other columns are
    ignored, and an empty log returns no rows. Text length is unbounded, and the cost is linear in the deltas.
    Sections with more than `skew_threshold` events are pruned first, which does not affect the result.
    """
    turn = F.coalesce(F.col("turn").cast("bigint"), F.lit(_MAX_BIGINT))
    kind = F.col("kind")
    section = F.call_function("div", turn, F.lit(section_turns))
    events = events.where(kind.isin(*KINDS)).select(
        F.struct("conv_id", section.alias("section")).alias("place"),
        turn.alias("turn"),
        "message_id",
        F.coalesce(F.col("seq").cast("bigint"), F.lit(-_MAX_BIGINT)).alias("seq"),
        (F.array_position(F.lit(list(KINDS)), kind) - 1).cast("tinyint").alias("kind"),
        *(
            F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
            for name in ("text", "role")
        ),
    )
    skewed_sections = materialize(_find_skewed_sections(events, skew_threshold))
    events = lookup(events, skewed_sections, "place", "left")
    if not skewed_sections.where("is_busy").isEmpty():
        events = events.where("is_busy IS NOT TRUE").unionByName(
            _drop_superseded_events(events.where("is_busy"))
        )

    messages = events.repartition("place").groupBy(
        "place", "turn", "message_id", "is_long", "rewound_earlier"
    )
    messages = messages.agg(
        _aggregate_message_state().alias("message"),
        F.max(_rewind_seq()).alias("rewind"),
    )
    preceding_turns = (
        Window.partitionBy("place")
        .orderBy("turn")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    messages = messages.withColumn("rewound", F.max("rewind").over(preceding_turns))
    is_discarded = F.coalesce(
        F.col("message.started") < F.greatest("rewound", "rewound_earlier"),
        F.lit(False),
    )
    return messages.where(F.col("message.started").isNotNull() & ~is_discarded).select(
        "place",
        F.expr("is_long IS NOT TRUE").alias("is_only_section"),
        "turn",
        "message.*",
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Collection[str] = ("assistant",),
    train_on_turn_end: bool = False,
    part_chars: int = 2**20,
) -> DataFrame:
    """Render the output of `reconstruct_messages` into each conversation's `text`, `n_turns` and `loss_spans`.

    Loss spans cover the message texts of `trained_roles`, plus the end-of-turn marker if `train_on_turn_end` is set.
    Offsets are zero-based code points and `end` is exclusive. Messages in a turn are ordered by start, role and text.

    A conversation with multiple sections, or more than `part_chars` characters, is split at turn boundaries into rows
    with `is_whole` set to false. Concatenating their texts in `part` order gives the full conversation. Messages are
    never split, regardless of length. Conversations with no remaining messages are omitted.
    """
    window = Window.partitionBy("place").orderBy("turn", "started", "role", "text")
    turns = messages.withColumns(
        {
            "header": template.header(F.col("role")),
            "body": template.escape(F.col("text")),
        }
    )
    turns = turns.withColumn(
        "size", F.length("header") + F.length("body") + len(template.turn_end)
    )
    turns = turns.withColumns(
        {
            "offset": F.sum("size").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("size"),
            "total": F.sum("size").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    end = (
        F.col("offset")
        + F.col("size")
        - (0 if train_on_turn_end else len(template.turn_end))
    )
    loss_span = F.struct(
        (F.col("offset") + F.length("header")).alias("start"), end.alias("end")
    )
    turn = F.struct(
        "offset", F.concat("header", "body", F.lit(template.turn_end)).alias("text")
    )
    parts = turns.groupBy(
        "place", "is_only_section", "total", F.floor(F.col("offset") / part_chars)
    ).agg(
        F.min("offset").alias("offset"),
        F.count("*").alias("n_turns"),
        F.array_join(F.sort_array(F.collect_list(turn))["text"], "").alias("text"),
        F.sort_array(
            F.collect_list(F.when(F.col("role").isin(*trained_roles), loss_span))
        ).alias("spans"),
    )

    def to_relative_span(span: Column) -> Column:
        return F.struct(
            *(
                (span[bound] - F.col("offset")).cast("int").alias(bound)
                for bound in ("start", "end")
            )
        )

    return parts.select(
        "place.conv_id",
        F.struct("place.section", "offset").alias("part"),
        (F.col("is_only_section") & (F.length("text") == F.col("total"))).alias(
            "is_whole"
        ),
        *(
            "n_turns",
            "text",
            F.transform("spans", to_relative_span).alias("loss_spans"),
        ),
    )


def conversation_digests(
    rendered: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of `render_messages` into one row of checksums per conversation, to validate against the source.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of the `n_turns` turns. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans, and `formatted_chars` is the total rendered length.
    Single-part conversations are hashed without a shuffle. SHA-256 digests cannot be merged, so each multi-part
    conversation is streamed through a single task, which holds one batch in memory at a time.
    """

    def extract_span_text(span: Column) -> Column:
        return template.unescape(
            F.substring("text", span["start"] + 1, span["end"] - span["start"])
        )

    turns = template.parse(F.col("text"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    parsed = rendered.withColumn("lines", lines).select(
        *("conv_id", "part", "is_whole"),
        F.size("lines").cast("bigint").alias("n_turns"),
        F.array_join("lines", "").alias("turns"),
        F.array_join(F.transform("loss_spans", extract_span_text), "").alias("loss"),
        F.length("text").cast("bigint").alias("formatted_chars"),
    )
    single_part = parsed.where("is_whole").select(
        *("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256")),
        F.length("loss").cast("bigint").alias("loss_chars"),
        *(F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"),
    )

    def hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (batch[row : row + 1] for batch in batches for row in range(len(batch)))
        for conv_id, conv_parts in groupby(parts, key=lambda part: part["conv_id"]):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for (part,) in (part.to_pylist() for part in conv_parts):
                turns_hash.update(part["turns"].encode())
                loss_hash.update(part["loss"].encode())
                n_turns += part["n_turns"]
                loss_chars += len(part["loss"])
                formatted_chars += part["formatted_chars"]
            values = (
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            yield pa.record_batch(
                [conv_id, *([value] for value in values)], output_columns
            )

    output_columns = single_part.columns
    multi_part = (
        parsed.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return single_part.union(
        multi_part.mapInArrow(
            hash_parts, f"conv_id {single_part.dtypes[0][1]}, {_DIGESTS_DDL}"
        )
    )


def _is_kind(*kinds: str) -> Column:
    return F.col("kind").isin([KINDS.index(kind) for kind in kinds])


def _rewind_seq() -> Column:
    return F.when(_is_kind(REGENERATE), F.col("seq"))


def _find_skewed_sections(events: DataFrame, skew_threshold: int) -> DataFrame:
    """Return sections that exceed `skew_threshold` (`is_busy`) or belong to a multi-section conversation (`is_long`).

    `rewound_earlier` is the `seq` of the latest rewind in the preceding sections.
    """
    conversation_window = Window.partitionBy("place.conv_id")
    preceding_sections = conversation_window.orderBy("place.section").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sections = events.groupBy("place").agg(
        F.max(_rewind_seq()).alias("rewind"), F.count("*").alias("size")
    )
    return sections.select(
        "place",
        (F.col("size") > skew_threshold).alias("is_busy"),
        (F.count("*").over(conversation_window) > 1).alias("is_long"),
        F.max("rewind").over(preceding_sections).alias("rewound_earlier"),
    ).where("is_long OR is_busy")


def _drop_superseded_events(events: DataFrame) -> DataFrame:
    """Keep each message's events from its latest non-delta onward, plus its latest start/delete and latest rewind."""
    events = events.withColumn("message", F.struct("place", "turn", "message_id"))
    seq = F.col("seq")
    latest = events.groupBy("message").agg(
        F.max(F.when(~_is_kind(DELTA), seq)).alias("text_set"),
        F.max(F.when(_is_kind(START, DELETE), seq)).alias("opening"),
        F.max(_rewind_seq()).alias("rewind"),
    )
    is_required = (
        (seq >= F.col("text_set"))
        | (seq == F.col("opening"))
        | (seq == F.col("rewind"))
    )
    id_bytes = F.coalesce(
        F.octet_length(F.col("message.message_id").cast("string")), F.lit(0)
    )
    return (
        lookup(events, materialize(latest), "message", payload=id_bytes)
        .where(is_required)
        .drop(*latest.columns)
    )


def _aggregate_message_state() -> Column:
    """Build an aggregate expression for a message's final state. `started` is null if the message is not open.

    The latest start or delete event determines whether it is open. The text is that of the latest non-delta event
    followed by the sorted later deltas. They are concatenated in one step, since appending each delta separately would
    copy the text every time.
    """
    event = F.struct("seq", "kind", "text", "role")
    lifecycle = F.max(F.when(_is_kind(START, DELETE), event))
    base_event = F.max(F.when(~_is_kind(DELTA), event))
    deltas = F.sort_array(F.collect_set(F.when(_is_kind(DELTA), event)))
    streamed_text = F.array_join(
        F.filter(deltas, lambda delta: delta > base_event)["text"], ""
    )
    return F.struct(
        F.when(lifecycle["kind"] == KINDS.index(START), lifecycle["seq"]).alias(
            "started"
        ),
        lifecycle["role"].alias("role"),
        F.concat(base_event["text"], streamed_text).alias("text"),
    )
