"""Conversations rendered once from every speaker's perspective.

In each rendering one speaker is the assistant, whose turns are trained on, and the others are users
named after their roles. System turns stay what they are in every rendering. A row is one segment of
at most SEGMENT_TURNS turns, so that the text of a conversation of any length needs no common task. A
later segment opens with the latest system turn and the turn just before it, which are not trained on,
so that every reply stands behind what it answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripwise.llm.spans import running_totals

#: Turn numbers that make one segment of a conversation.
SEGMENT_TURNS = 64
SYSTEM = "system"
UNNAMED = "unknown"


def _plain(text: Column) -> Column:
    """Text in which nothing reads like the mark of a turn."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def perspectives(
    conversations: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Returns per conversation, speaker and segment: the conversation's id under id_column, speaker,
    segment, text, n_turns (without those repeated from earlier segments) and mask, an array of start
    and end (code points, end exclusive) of what the speaker says, the closing mark included. In roles
    and texts, `<|` becomes `< |`, so that nobody can write a turn for someone else.

    Turns are in order of their numbers; turns with equal numbers go by role and text, and exact
    repeats of a turn count once. A turn without a number comes first. A null role is a speaker called
    `unknown`, a null text is an empty turn. A conversation with only system turns has no speaker and
    so no rendering; rows without a conversation id are left out."""
    turns = (
        conversations.select(
            F.col(id_column).alias("id"),
            F.coalesce(F.col(turn_column).cast("long"), F.lit(-1)).alias("turn"),
            _plain(F.coalesce(F.col(role_column), F.lit(UNNAMED))).alias("role"),
            _plain(F.coalesce(F.col(text_column), F.lit(""))).alias("text"),
        )
        .where("id is not null")
        .withColumn("segment", F.greatest(F.floor(F.col("turn") / SEGMENT_TURNS), F.lit(0)))
    )
    segments = turns.groupBy("id", "segment").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    # One row a segment, with at most two turns of it.
    ends = turns.groupBy("id", "segment").agg(
        F.max(F.struct("turn", "role", "text")).alias("last"),
        F.max(F.when(F.col("role") == SYSTEM, F.struct("turn", "role", "text"))).alias("system"),
    )
    earlier = Window.partitionBy("id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    before = F.array(F.last("system", ignorenulls=True).over(earlier), F.last("last").over(earlier))
    context = ends.select("id", "segment", F.array_distinct(F.array_compact(before)).alias("context"))
    segments = segments.join(context, ["id", "segment"])
    # Speakers are found over the whole conversation, so each has a rendering of every segment.
    speakers = turns.where(F.col("role") != SYSTEM).select("id", F.col("role").alias("speaker")).distinct()

    def opening(turn):
        name = F.when(turn["role"] == F.col("speaker"), "assistant").when(turn["role"] == SYSTEM, SYSTEM)
        return F.concat(F.lit("<|"), F.coalesce(name, F.concat(F.lit("user name="), turn["role"])), F.lit("|>\n"))

    closing = "<|end|>\n"

    def part(turn, own):
        return F.struct(
            F.length(opening(turn)).cast("long").alias("skip"),
            F.concat(opening(turn), turn["text"], F.lit(closing)).alias("text"),
            own.alias("own"),
        )

    rendered = segments.join(speakers, "id").withColumn(
        "parts",
        F.concat(
            F.transform("context", lambda t: part(t, F.lit(False))),
            F.transform("turns", lambda t: part(t, t["role"] == F.col("speaker"))),
        ),
    )
    before = running_totals(F.transform("parts", lambda p: F.length(p["text"]).cast("long")))
    spans = F.zip_with(
        "parts", before, lambda p, at: F.struct((at + p["skip"]).alias("start"), (at + F.length(p["text"])).alias("end"), p["own"])
    )
    mask = F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(s["start"], s["end"]))
    return rendered.select(
        F.col("id").alias(id_column),
        "speaker",
        "segment",
        F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("text"),
        F.size("turns").alias("n_turns"),
        mask.alias("mask"),
    )
