"""Training text from preference pairs: one shared prompt, and a chosen and a rejected completion.

A pair holds two conversations, one preferred over the other. The turns that both begin with are the
prompt and are rendered once. From the first turn that differs, each side is a completion of its own,
in which only the assistant's turns are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_TURNS = "array<struct<role:string,text:string>>"


def _turns(*parts: str) -> Column:
    """The parts as one conversation: roles in lower case, ``unknown`` if null, and null texts empty."""
    whole = F.concat(*[F.coalesce(F.col(part).cast(_TURNS), F.array().cast(_TURNS)) for part in parts])
    present = F.filter(whole, lambda turn: turn.isNotNull())
    return F.transform(present, lambda turn: F.struct(F.coalesce(F.lower(turn["role"]), F.lit("unknown")).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text")))


def rendered(turn: Column) -> Column:
    """A turn with its role in front and an end mark. Marks that stand in a text get a blank, so that they end no turn."""
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), F.replace(turn["text"], F.lit("<|"), F.lit("< |")), F.lit("<|end|>\n"))


def _completion(turns: Column) -> Column:
    return F.transform(turns, lambda turn: F.struct(rendered(turn).alias("text"), (turn["role"] == ASSISTANT).alias("trained")))


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pair_id``, ``prompt``, ``chosen``, ``rejected`` and ``complete``, one row for each row of ``pairs``.

    ``pairs`` has ``pair_id`` and three lists of turns (``role`` and ``text``): ``prompt``, and the ``chosen`` and
    the ``rejected`` continuation of it. The prompt that comes out also has the turns that both continuations
    begin with. Completions are lists of rendered turns, each ``trained`` on or not; joined, they are the
    completion's text. Null lists count as empty. ``complete`` is false if either side has nothing to train
    on, as when it is missing or both are equal; such pairs are kept for the caller to judge.
    """
    sides = pairs.select("pair_id", _turns("prompt", "chosen").alias("left"), _turns("prompt", "rejected").alias("right"))
    differing = F.array_position(F.zip_with("left", "right", lambda one, other: one.eqNullSafe(other)), False)
    parted = sides.withColumn("shared", F.when(differing > 0, differing - 1).otherwise(F.size("left")).cast("int"))
    after = F.col("shared") + 1
    texts = parted.select(
        "pair_id",
        F.array_join(F.transform(F.slice("left", 1, F.col("shared")), rendered), "").alias("prompt"),
        _completion(F.slice("left", after, F.size("left"))).alias("chosen"),
        _completion(F.slice("right", after, F.size("right"))).alias("rejected"),
    )
    return texts.withColumn("complete", F.exists("chosen", lambda turn: turn["trained"]) & F.exists("rejected", lambda turn: turn["trained"]))
