"""Render conversations as training examples from each participant's perspective."""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tallyhouse.llm.columns import accumulate, body
from tallyhouse.operators.running import running_sum, with_running_measures
from tallyhouse.operators.skew import compute_balanced_slices, lookup_join, salted_join
from tallyhouse.sources.scratch import materialize

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"

_MAX_TURN_POSITION = 2**63 - 1
_TURN_KEY = ["conv_id", "place", "tie"]


@dataclass(frozen=True)
class ChatTemplate:
    """Start and end markers for messages formatted as ``{start}{role}\\n{text}{end}\\n``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def escaped(self, text: Column) -> Column:
        """Escape each marker in the text with a backslash after its first character to prevent message injection."""
        pattern = "|".join(
            rf"\Q{marker[0]}\E(?=\Q{marker[1:]}\E)" for marker in (self.start, self.end)
        )
        return regexp_replace(text, pattern, r"$0\\")

    def message(self, turn: Column, perspective: Column) -> Column:
        """Render a turn from one participant's perspective as ``text`` and ``trained``, its loss span length."""
        is_assistant = turn.speaker == perspective
        named_user = concat(
            lit("user name="), regexp_replace(self.escaped(turn.speaker), r"\s", "_")
        )
        role = (
            when(is_assistant, "assistant")
            .when(turn.speaker == SYSTEM, SYSTEM)
            .otherwise(named_user)
        )
        return struct(
            concat(
                lit(self.start), role, lit("\n"), turn.content, lit(f"{self.end}\n")
            ).alias("text"),
            when(is_assistant, length(turn.content) + len(self.end))
            .otherwise(0)
            .alias("trained"),
        )


def rotate_perspectives(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_chars: int = 65_536,
) -> DataFrame:
    """Render each conversation once per participant, with that participant as assistant and the rest as named users.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``. Every role except ``system`` is a participant.
    The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``, the rendered ``text``, its ``loss_mask`` and
    ``n_trained_chars``. The mask lists the spans to train on (the participant's message contents and end markers)
    as ``start`` and exclusive ``end`` offsets in code points.

    Conversations are split at turn boundaries roughly every ``part_chars`` characters to distribute very long ones
    across rows and tasks. Concatenating the parts in ascending order restores the conversation; turns are never split.

    Null roles become the participant ``unknown``, null texts are treated as empty, and null turn numbers sort last.
    Ties on turn number are broken by a hash of role and text, and duplicate rows are rendered once. Rows with a null
    ``conv_id`` and conversations with only system messages produce no output.
    """
    turns = (
        conversations.filter(isnotnull("conv_id"))
        .select(
            "conv_id",
            coalesce("turn", lit(_MAX_TURN_POSITION)).alias("place"),
            coalesce("role", lit(UNKNOWN_SPEAKER)).alias("speaker"),
            template.escaped(body()).alias("content"),
        )
        .withColumn("tie", xxhash64("speaker", "content"))
    )
    metadata = _turn_metadata(turns, len(template.start + template.end), part_chars)
    later_parts = metadata.filter(col("part") > 0).select(*_TURN_KEY, "part")
    parts = (
        lookup_join(turns, later_parts, _TURN_KEY, "left")
        .fillna(0, "part")
        .groupBy("conv_id", "part")
        .agg(
            sort_array(collect_set(struct("place", "tie", "speaker", "content"))).alias(
                "turns"
            )
        )
    )
    participants = metadata.filter(col("speaker") != SYSTEM).select(
        "conv_id", col("speaker").alias("perspective")
    )
    part_keys = metadata.select("conv_id", "part").distinct()
    part_perspectives = salted_join(
        part_keys, participants.distinct(), ["conv_id"], sample=metadata
    )

    messages = transform(
        "turns", lambda turn: template.message(turn, col("perspective"))
    )
    return (
        parts.join(part_perspectives, ["conv_id", "part"])
        .withColumn("messages", messages)
        .select(
            "conv_id",
            "perspective",
            "part",
            size("messages").alias("n_turns"),
            array_join("messages.text", "").alias("text"),
            _loss_mask(col("messages")).alias("loss_mask"),
            aggregate(
                "messages", lit(0), lambda acc, message: acc + message.trained
            ).alias("n_trained_chars"),
        )
    )


def _loss_mask(messages: Column) -> Column:
    # Each message has a trailing newline after its end marker, which is excluded from the loss.
    def to_loss_span(message: Column, end: Column) -> Column:
        return struct(
            (end - 1 - message.trained).alias("start"), (end - 1).alias("end")
        )

    end_offsets = accumulate(
        transform(messages, lambda message: length(message.text)), add
    )
    return F.filter(
        zip_with(messages, end_offsets, to_loss_span),
        lambda span: span.start < span.end,
    )


def _turn_metadata(turns: DataFrame, marker_chars: int, part_chars: int) -> DataFrame:
    """Return the speaker and ``part`` of each distinct turn without shuffling the message text."""
    char_count = (length("content") + length("speaker") + marker_chars).alias("chars")
    sizes = materialize(
        turns.select(*_TURN_KEY, "speaker", char_count).distinct(), "turn-sizes"
    )
    keys, order_by = _TURN_KEY[:1], _TURN_KEY[1:]
    cumulative_sizes = with_running_measures(
        sizes,
        keys,
        order_by,
        compute_balanced_slices(sizes, keys, order_by),
        reach=running_sum(col("chars")),
    )
    part_assignments = cumulative_sizes.selectExpr(
        *_TURN_KEY, "speaker", f"(reach - chars) DIV {part_chars} AS part"
    )
    return materialize(part_assignments, "outline")
