"""Chat training text from conversations of several speakers, once from each speaker's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Marks the start and end of a message.
START, END = "<|im_start|>", "<|im_end|>"


def _harmless(text: Column) -> Column:
    """The text with message marks taken apart by spaces."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")


def rotate_perspectives(conversations: DataFrame, system_role: str = "system") -> DataFrame:
    """Render every whole dialogue for each of its participants: ``conv_id, speaker, text, mask, n_trained``.

    The speaker's own messages are the assistant's; those of the others are
    users' with their names.  Messages of ``system_role`` stay what they are and
    have no view of their own.  ``mask`` lists the stretches of ``text`` to train
    on, as ``start, length`` in characters: what the speaker says, with the end
    mark.  ``n_trained`` is their total length.

    Rows repeated exactly count once; messages with equal turn numbers are
    ordered by role and text.  A NULL text is empty, a NULL turn is turn 0 and a
    NULL role is a user without a name or view.  Message marks inside a text or
    a name are taken apart with a space, and line breaks in a name are spaces, so neither can
    pass for a message.
    """
    turns = conversations.select("conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(0)).alias("turn"),
                                 F.col("role").cast("string").alias("role"), _harmless(F.col("text")).alias("text")).distinct()
    speakers = (conversations.filter(F.col("role") != system_role)
                .select("conv_id", F.col("role").cast("string").alias("speaker")).distinct())
    own = F.coalesce(F.col("role") == F.col("speaker"), F.lit(False))
    name = F.regexp_replace(_harmless(F.col("role")), r"[\r\n\u0085\u2028\u2029]+", " ")
    header = (F.when(own, F.lit("assistant")).when(F.col("role") == system_role, F.lit("system"))
              .when(F.col("role").isNull(), F.lit("user")).otherwise(F.concat(F.lit("user name="), name)))
    head = F.concat(F.lit(START), header, F.lit("\n"))
    before = Window.partitionBy("conv_id", "speaker").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = (turns.join(speakers, "conv_id").withColumns({"own": own, "head": head})
              .withColumn("message", F.concat("head", "text", F.lit(END + "\n")))
              .withColumn("at", F.coalesce(F.sum(F.length("message")).over(before), F.lit(0))))
    said = F.struct((F.col("at") + F.length("head")).alias("start"), (F.length("text") + len(END)).cast("long").alias("length"))
    return placed.groupBy("conv_id", "speaker").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "message"))), lambda m: m["message"]), "").alias("text"),
        F.sort_array(F.collect_list(F.when(F.col("own"), said))).alias("mask"),
        F.sum(F.when(F.col("own"), said["length"]).otherwise(0)).alias("n_trained"))
