"""Render conversations as ChatML from each participant's perspective, with loss masks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.columns import let, named, sanitize_text
from meterlake.operators.joins import MaterializedLookup

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
SEGMENT_TURNS = 1024


def rotate_perspectives(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Build one ChatML training example for each participant in each conversation.

    The participant gets the assistant role, other speakers become named users, and system messages
    keep their role. The output columns are `conv_id`, `perspective` (the participant), `segment`,
    `part`, `n_messages`, `rendered`, `loss_spans` and `n_loss_chars`. A loss span is a zero-based,
    half-open range of code points covering one assistant message and its closing marker.

    To bound row size, conversations are split into one `segment` per `segment_turns` turn numbers.
    If duplicate turn numbers overflow a segment, it is split into `part`s of about that many
    messages. Both are 0 for a typical conversation. Sorting by `segment` and `part`, nulls last,
    reconstructs the full conversation.

    Ties on turn are broken by speaker and text, and null turns come last. Exact duplicate messages
    are deduplicated. Null text is treated as empty, and null conversation ids form one
    conversation. A null speaker is rendered as the user "unknown" and is not a participant, so a
    conversation with only null-speaker and system messages produces no rows. ChatML markers in the
    text are escaped with a space to prevent turn injection. Other columns are ignored.
    """
    turn = named(turn_column).cast("long")
    messages = turns.select(
        named(conversation_column).alias("conv_id"),
        F.call_function("div", turn, F.lit(segment_turns)).alias("segment"),
        turn.alias("turn"),
        named(speaker_column).cast("string").alias("speaker"),
        sanitize_text(text_column).alias("text"),
    )
    keyed_messages = _with_segment_keys(messages, segment_turns)
    sorted_messages = F.sort_array(F.collect_set(F.struct("turn", "speaker", "text")))
    dialogues = keyed_messages.groupBy("place").agg(sorted_messages.alias("messages"))

    examples = dialogues.join(
        _expand_perspectives(messages, segment_turns), "place"
    ).withColumn(
        "blocks",
        F.transform(
            "messages", lambda message: _chatml_block(message, F.col("perspective"))
        ),
    )
    texts = F.transform(
        "blocks", lambda block: F.concat(block.header, block.body, F.lit("\n"))
    )
    return examples.select(
        "place.conv_id",
        "perspective",
        "place.segment",
        "place.part",
        F.size("messages").cast("long").alias("n_messages"),
        F.array_join(texts, "").alias("rendered"),
        _loss_spans(F.col("blocks")).alias("loss_spans"),
    ).withColumn(
        "n_loss_chars",
        F.aggregate(
            "loss_spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
    )


def _with_segment_keys(messages: DataFrame, segment_turns: int) -> DataFrame:
    """Add the grouping key `place` (conversation, segment, part), shuffling only turn counts."""
    turn_key = F.struct("conv_id", "turn").alias("moment")
    running_count = F.sum("count").over(
        Window.partitionBy("conv_id", "segment").orderBy("turn")
    )
    overflow = (
        messages.groupBy("conv_id", "segment", "turn")
        .count()
        .select(turn_key, F.col("count").alias("tied"), running_count.alias("so_far"))
        .filter(F.col("so_far") > segment_turns)
    )
    position = (
        F.col("so_far") - 1 - F.pmod(F.xxhash64("speaker", "text"), F.col("tied"))
    )
    part = F.coalesce(F.floor(position / segment_turns), F.lit(0)).alias("part")
    with_counts = MaterializedLookup(overflow).attach_to(
        messages.select("*", turn_key), ["moment"]
    )
    return with_counts.withColumn("place", F.struct("conv_id", "segment", part))


def _expand_perspectives(messages: DataFrame, segment_turns: int) -> DataFrame:
    """Pair each `place` key with all conversation participants, even if absent from that part."""
    conversation_key = F.struct("conv_id").alias("conversation")
    speakers = messages.filter(F.col("speaker") != SYSTEM)
    participants = speakers.select(
        conversation_key, F.col("speaker").alias("perspective")
    ).distinct()
    parts = F.sequence(F.lit(0), F.floor((F.col("count") - 1) / segment_turns))
    segment_keys = (
        messages.groupBy("conv_id", "segment")
        .count()
        .withColumn("part", F.explode(parts))
        .select(conversation_key, F.struct("conv_id", "segment", "part").alias("place"))
    )
    return segment_keys.join(participants, "conversation").drop("conversation")


def _chatml_block(message: Column, perspective: Column) -> Column:
    is_assistant = message.speaker.eqNullSafe(perspective)
    name = F.regexp_replace(
        F.coalesce(message.speaker, F.lit(UNKNOWN_SPEAKER)), r"[\s<>|]", "_"
    )
    role = (
        F.when(is_assistant, "assistant")
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise(F.concat(F.lit("user name="), name))
    )
    content = F.regexp_replace(message.text, r"<\|(?=im_(?:start|end)\|>)", "<| ")
    return F.struct(
        F.concat(F.lit(OPEN), role, F.lit("\n")).alias("header"),
        F.concat(content, F.lit(CLOSE)).alias("body"),
        is_assistant.alias("is_own"),
    )


def _loss_spans(blocks: Column) -> Column:
    def accumulate_spans(state: Column, block: Column) -> Column:
        def update_state(span: Column) -> Column:
            spans = F.when(block.is_own, F.array_append(state.spans, span)).otherwise(
                state.spans
            )
            return F.struct((span.end + 1).alias("position"), spans.alias("spans"))

        start = state.position + F.length(block.header)
        end = start + F.length(block.body)
        return let(F.struct(start.alias("start"), end.alias("end")), update_state)

    initial_state = F.struct(
        F.lit(0).cast("long").alias("position"),
        F.array().cast("array<struct<start: long, end: long>>").alias("spans"),
    )
    return F.aggregate(
        blocks, initial_state, accumulate_spans, lambda state: state.spans
    )
