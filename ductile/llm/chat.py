"""Chat examples from every speaker's point of view.

A dialogue with several speakers holds one training example for each of
them: that speaker is the assistant, everybody else is a named user, and only
the assistant's words are learned. System turns belong to nobody and open
every view unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", narrators: Sequence[str] = ("system",)) -> DataFrame:
    """One row per turn of every view of every conversation.

    Returns the conversation column, ``perspective`` (the speaker who is the
    assistant), the turn column, ``role`` (system, user or assistant),
    ``name`` (of a user), ``segment`` (the turn as formatted text) and
    ``learn_from``, ``learn_to``: the character span of ``segment`` that is a
    training target, empty unless the role is assistant. The segments of a
    view in order of turn, then name and segment, form its whole text, so a
    dialogue of any length stays in rows and never meets in one task.

    The end mark counts as learned, so that a model learns to stop. A null
    speaker is a user called "unknown" who gets no view; a null text is an
    empty turn; turns without a number sort first. Equal rows are copies of
    one turn and appear once. A conversation of system turns only has no view.
    """
    rows = turns.select(
        F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"), F.col(speaker).alias("_speaker"),
        F.coalesce(text, F.lit("")).alias("_text"),
    ).distinct()
    told = F.coalesce(F.col("_speaker").isin(*narrators), F.lit(False))
    views = rows.where(F.col("_speaker").isNotNull() & ~told).select(
        F.col("_conv").alias("_view"), F.col("_speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("_speaker") == F.col("perspective"), F.lit(False))
    role = F.when(told, "system").when(own, "assistant").otherwise("user")
    head = F.concat(F.lit("<|im_start|>"), "role", F.when(F.col("name").isNotNull(), F.concat(F.lit(" name="), "name"))
                    .otherwise(""), F.lit("\n"))
    return (
        rows.join(views, F.col("_conv").eqNullSafe(F.col("_view")))
        .withColumn("role", role)
        .withColumn("name", F.when(F.col("role") == "user", F.coalesce("_speaker", F.lit(UNKNOWN))))
        .withColumn("_head", head)
        .withColumn("segment", F.concat("_head", "_text", F.lit("<|im_end|>\n")))
        .select(
            F.col("_conv").alias(conversation), "perspective", F.col("_turn").alias(turn), "role", "name", "segment",
            F.when(F.col("role") == "assistant", F.length("_head")).otherwise(0).alias("learn_from"),
            F.when(F.col("role") == "assistant", F.length("segment") - 1).otherwise(0).alias("learn_to"),
        )
    )
