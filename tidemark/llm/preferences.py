"""Format preference pairs: one shared prompt and two completions with training masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit(CLOSE + "\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(END + "\n"))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def _trained(turns: Column, role: str) -> Column:
    """Character ranges of a rendering that are trained on: what the role says, with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(so_far: Column, turn: Column) -> Column:
        begin = so_far["at"] + F.length(_header(turn))
        end = begin + F.length(_body(turn))
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == role, F.concat(so_far["spans"], span)).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda done: done["spans"])


def format_preferences(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render chosen and rejected conversations as a shared prompt and two completions.

    turns has pair_id, side ('chosen' or 'rejected'), turn, role and text. The
    prompt is the longest run of turns, from the first on, with equal role and
    text on both sides. Returns pair_id, n_shared (turns in the prompt), prompt,
    chosen, rejected, and chosen_trained and rejected_trained: the character
    ranges of each completion that a model is trained on.

    Turns go by turn number, then role and text; a missing number comes first. A null role reads 'user' and a
    null text is empty. Markers inside roles and texts are parted by a space, so that they
    cannot open or end a turn. A pair with one side only has an empty other
    completion, and equal sides leave both empty. Turns without a pair_id belong
    to no pair and are left out, as are other sides. An empty table gives an
    empty result, and other columns are ignored.
    """

    def plain(name: str, default: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(default))
        return F.replace(text, F.lit(OPEN), F.lit("< |"))

    turn = F.struct(F.col("turn").alias("turn"), plain("role", "user").alias("role"), plain("text", "").alias("text"))
    sides = {s: F.sort_array(F.collect_list(F.when(F.col("side") == s, turn))) for s in ("chosen", "rejected")}
    pairs = (
        turns.where("pair_id is not null and side in ('chosen', 'rejected')")
        .groupBy("pair_id")
        .agg(*(turns_of.alias(s) for s, turns_of in sides.items()))
    )
    same = F.zip_with(
        "chosen",
        "rejected",
        lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)),
    )
    first = F.array_position(same, False)
    shared = F.when(first > 0, first - 1).otherwise(F.size("chosen")).cast("int")
    split = pairs.withColumn("n_shared", shared)
    rest = {s: F.slice(s, F.col("n_shared") + 1, F.size(s)) for s in ("chosen", "rejected")}
    return split.select(
        "pair_id",
        "n_shared",
        _render(F.slice("chosen", F.lit(1), F.col("n_shared"))).alias("prompt"),
        *(_render(turns_left).alias(s) for s, turns_left in rest.items()),
        *(_trained(turns_left, trained_role).alias(f"{s}_trained") for s, turns_left in rest.items()),
    )
