"""Training records from preference pairs: one prompt, two masked completions.

A pair holds two conversations that begin alike, one preferred over the other.  What
they share is rendered once as the prompt.  What follows is a completion for each side,
in pieces that say whether the model learns from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A rendered turn: its header, its text and its end.
HEADER, END = "<|{role}|>\n", "<|end|>\n"

TURNS = "array<struct<turn:bigint,role:string,text:string>>"


def _header(turn: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _completion(turns: str) -> Column:
    """The turns after the prompt as pieces; only the assistant's words train the model."""
    pieces = F.transform(
        F.slice(turns, F.col("shared_turns") + 1, F.size(turns)),
        lambda turn: F.array(
            F.struct(_header(turn).alias("text"), F.lit(False).alias("train")),
            F.struct(
                F.concat(turn["text"], F.lit(END)).alias("text"), (turn["role"] == "assistant").alias("train")
            ),
        ),
    )
    return F.flatten(pieces)


def preference_records(turns: DataFrame) -> DataFrame:
    """Format preference pairs; ``turns`` has pair_id, chosen (boolean), turn, role and text.

    Returns one row for each pair: pair_id, shared_turns (the length of the longest
    common prefix, by role and text), prompt, and chosen and rejected: arrays of pieces
    (text, train) whose texts joined are the completion.  ``usable`` tells whether both
    sides have something to learn from and differ.

    Turns are ordered by their number, then by role and text; repeated turns stay.  Null
    roles and texts count as empty, and rows with a null ``chosen`` as rejected.  If one
    conversation begins with all of the other, the shorter one's completion is empty.  A
    pair with one side only shares nothing.  Other columns are ignored.
    """
    turn = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    chosen = F.coalesce("chosen", F.lit(False))
    pairs = turns.groupBy("pair_id").agg(
        F.array_sort(F.collect_list(F.when(chosen, turn))).cast(TURNS).alias("_chosen"),
        F.array_sort(F.collect_list(F.when(~chosen, turn))).cast(TURNS).alias("_rejected"),
    )
    shorter = F.least(F.size("_chosen"), F.size("_rejected"))

    def differ(i: Column) -> Column:
        a, b = F.get("_chosen", i), F.get("_rejected", i)
        return (a["role"] != b["role"]) | (a["text"] != b["text"])

    different = F.filter(F.sequence(F.lit(0), F.greatest(shorter - 1, F.lit(0))), differ)
    pairs = pairs.withColumn("shared_turns", F.coalesce(F.get(different, F.lit(0)), shorter))
    prompt = F.transform(
        F.slice("_chosen", 1, F.col("shared_turns")),
        lambda turn: F.concat(_header(turn), turn["text"], F.lit(END)),
    )
    records = pairs.select(
        "pair_id",
        "shared_turns",
        F.array_join(prompt, "").alias("prompt"),
        _completion("_chosen").alias("chosen"),
        _completion("_rejected").alias("rejected"),
    )
    learns = F.exists("chosen", lambda piece: piece["train"]) & F.exists("rejected", lambda piece: piece["train"])
    return records.withColumn("usable", learns)
