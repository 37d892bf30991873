"""Render dialogues of several parties once from each speaker's side.

In a rendering, one speaker is the assistant that a model learns to be; all others are users who carry
their names.  Masks tell which characters are learned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_speakers(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                    text_col: str = "text", instructions: str = "system", turns_per_part: int | None = None) -> DataFrame:
    """One row for each speaker of each conversation: the whole dialogue with that speaker as assistant.

    Returns ``conv_id``, ``part``, ``speaker``, ``n_turns``, ``text`` and ``learn`` (character spans of the
    speaker's own words with their end mark).  ``instructions`` names the role that sets up the dialogue; it
    keeps its role from every side and is no speaker, unless it is alone.

    Conversations are rendered whole.  With ``turns_per_part``, longer ones go on in further parts by their turn
    numbers, for logs that never end.  Turns of one number stand in order of speaker and text, and repeated rows
    are repeated turns.  A null speaker is called "unknown", a null text is empty, a null turn comes first,
    and rows without conversation id are one conversation of their own.  Marks inside texts are broken up,
    so that no speaker can end a turn early.
    """
    speaker = F.coalesce(F.col(speaker_col).cast("string"), F.lit("unknown"))
    clean = lambda c: F.replace(c, F.lit("<|"), F.lit("< |"))
    part = F.coalesce(F.floor(F.col(turn_col) / turns_per_part), F.lit(0)) if turns_per_part else F.lit(0)
    rows = turns.select(F.col(conv_col).alias("conv_id"), part.cast("long").alias("part"),
                        F.col(turn_col).alias("turn"), clean(speaker).alias("speaker"), clean(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    parts = rows.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns"))
    parties = rows.groupBy("conv_id", "speaker").agg(F.lit(1).alias("one"))
    talks = rows.groupBy("conv_id").agg(F.max(F.col("speaker") != instructions).alias("talks"))
    sides = (parties.join(talks, parties["conv_id"].eqNullSafe(talks["conv_id"])).where((F.col("speaker") != instructions) | ~F.col("talks"))
             .select(parties["conv_id"].alias("_conv"), F.col("speaker").alias("side")))
    both = parts.join(sides, F.col("conv_id").eqNullSafe(F.col("_conv")))
    own = lambda t: t["speaker"] == F.col("side")
    head = lambda t: F.when(own(t), F.lit(f"{OPEN}assistant\n")).when(t["speaker"] == instructions, F.lit(f"{OPEN}{instructions}\n")).otherwise(
        F.concat(F.lit(f"{OPEN}user name="), t["speaker"], F.lit("\n")))
    shown = both.withColumn("shown", F.transform("turns", lambda t: F.struct(own(t).alias("own"), head(t).alias("head"), F.concat(t["text"], F.lit(CLOSE)).alias("body"))))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    step = lambda a, t: F.struct((a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("at"),
                                 F.when(t["own"], F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(t["head"])).alias("start"), (a["at"] + F.length(t["head"]) + F.length(t["body"])).alias("end"))))).otherwise(a["spans"]).alias("spans"))
    return shown.select("conv_id", "part", F.col("side").alias("speaker"), F.size("turns").alias("n_turns"),
                        F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
                        F.aggregate("shown", empty, step, lambda a: a["spans"]).alias("learn"))
