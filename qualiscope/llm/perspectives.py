"""Multi-party dialogues as chat training texts, once from every speaker's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from qualiscope.llm.storage import stored

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def _plain(text: Column) -> Column:
    """Text in which the chat format's own marks can't occur."""
    return F.replace(text, F.lit("<|"), F.lit("< |"))


def _sections(said: DataFrame, turns: int, size: int) -> DataFrame:
    """Number the distinct turns of each ``group`` in order and add the ``section`` each belongs to.

    Turns are numbered in lots, each from where the lot before it ends, so no
    task ever sorts a whole group.
    """
    order = ["turn", "speaker", "said"]
    lots = said.distinct().repartitionByRange("group", *order).withColumn("lot", F.spark_partition_id())
    lots = stored(lots, "dialogue-lots")
    earlier = Window.partitionBy("group").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    starts = lots.groupBy("group", "lot").agg(F.count(F.lit(1)).alias("turns"), F.sum("bytes").alias("size"))
    starts = starts.select("group", "lot", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("turns", "size")])
    before = Window.partitionBy("group", "lot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    numbered = lots.withColumn("number", F.count(F.lit(1)).over(before)).withColumn("at", F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    # Neither term ever falls, so their sum rises where either does.
    section = F.floor((F.col("turns") + F.col("number")) / turns) + F.floor((F.col("size") + F.col("at")) / size)
    return numbered.join(starts, ["group", "lot"]).select(*said.columns, section.alias("section"))


def rotate_perspectives(
    turns: DataFrame,
    *,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    narrators: tuple[str, ...] = ("system",),
    turns_per_part: int = 64,
    section_bytes: int = 1 << 22,
) -> DataFrame:
    """Render every dialogue once for each participant.

    In a participant's rendering its own turns are the assistant's and all
    others are turns of named users.  Turns of ``narrators`` keep their role in
    every rendering and get none of their own.  Returns one row per
    conversation, participant, part and section:

    * ``perspective``: the participant who speaks as the assistant;
    * ``part``: long dialogues go on in further parts of ``turns_per_part``
      turn numbers each;
    * ``section``: 0, and rising (not always by one) where a part goes on in
      further rows, as it has more than ``turns_per_part`` turns or
      ``section_bytes`` of text.  So no row grows without bound, even if turn
      numbers repeat or are missing;
    * ``text``: the rendered turns, in order;
    * ``trained``: the stretches of ``text`` to learn from, as ``start`` and
      ``length`` in characters: the assistant's words and their end mark.  It is
      empty where the participant doesn't speak in that section.

    Exactly repeated turns count once.  Turns without a number come last, in a
    part of their own (``part`` null); equal numbers are ordered by speaker and
    text.  A null speaker is the participant ``unknown``, and a null text is
    empty.  A conversation of narrators only has no rendering.
    """
    said = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown")).alias("speaker"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"),
    )
    narrated = F.col("speaker").isin(*narrators) if narrators else F.lit(False)
    speakers = said.filter(~narrated).select("conversation", F.col("speaker").alias("perspective")).distinct()

    # Parts are gathered before they meet the speakers: a conversation with very
    # many turns is spread over its parts, and a part with many over its sections.
    part = F.floor(F.col("turn") / turns_per_part)
    said = said.withColumn("group", F.struct("conversation", part.alias("part")))
    said = said.withColumn("bytes", F.octet_length("speaker").cast("long") + F.octet_length("said")).drop("conversation")
    sizes = said.groupBy("group").agg(F.count(F.lit(1)).alias("turns"), F.sum("bytes").alias("size"))
    large = stored(sizes.filter((F.col("turns") > turns_per_part) | (F.col("size") > section_bytes)).select("group"), "dialogue-parts")
    whole = said.withColumn("section", F.lit(0).cast("long"))
    if not large.isEmpty():
        cut = _sections(said.join(large, "group", "left_semi"), turns_per_part, section_bytes)
        whole = whole.join(large, "group", "left_anti").unionByName(cut)
    turn = F.struct(F.col("turn").isNull().alias("last"), "turn", "speaker", "said")
    parts = whole.groupBy("group", "section").agg(F.array_sort(F.collect_set(turn)).alias("turns")).select("group.*", "section", "turns")
    speakers = speakers.withColumnRenamed("conversation", "its")
    rotated = parts.join(speakers, F.col("conversation").eqNullSafe(F.col("its"))).drop("its")

    def head(turn: Column) -> Column:
        named = F.concat(F.lit("user name="), _plain(F.regexp_replace(turn["speaker"], r"\s+", "_")))
        role = F.when(turn["speaker"] == F.col("perspective"), "assistant")
        if narrators:
            role = role.when(turn["speaker"].isin(*narrators), turn["speaker"])
        return F.concat(F.lit(OPEN), role.otherwise(named), F.lit("\n"))

    rendered = F.transform(
        "turns",
        lambda t: F.struct(
            head(t).alias("head"),
            F.concat(_plain(t["said"]), F.lit(CLOSE)).alias("body"),
            (t["speaker"] == F.col("perspective")).alias("own"),
        ),
    )
    texts = rotated.withColumn("turns", rendered)
    spans = F.aggregate(
        "turns",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, t: F.struct(
            (done["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
            F.when(
                t["own"],
                F.array_append(
                    done["spans"],
                    F.struct((done["at"] + F.length(t["head"])).alias("start"), (F.length(t["body"]) - 1).alias("length")),
                ),
            )
            .otherwise(done["spans"])
            .alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return texts.select(
        F.col("conversation").alias(conversation_col),
        "perspective",
        "part",
        "section",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
        spans.alias("trained"),
    )

