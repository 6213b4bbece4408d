"""Preference pairs of conversations as one prompt and two masked completions, in SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def conversation_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """(conv_id, turns): each conversation's (role, text) in turn order; equal turn numbers go by role and text."""
    whole = F.array_sort(F.collect_list(F.struct(F.col(turn_col).alias("turn"), "role", "text")))
    return turns.groupBy(conv_col).agg(F.transform(whole, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _rendered(turn: Column) -> Column:
    """One turn between its markers; a null role or text is empty."""
    return F.concat(F.lit("<|im_start|>"), F.coalesce(turn["role"], F.lit("")), F.lit("\n"), F.coalesce(turn["text"], F.lit("")),
                    F.lit("<|im_end|>\n"))


def _completion(turns: Column) -> Column:
    """The text of the turns, and the (start, end) character spans of it that the loss counts: what the assistant says.

    The header of an assistant's turn is masked; its end marker counts, since the model has to stop there.
    """
    def place(done: Column, turn: Column) -> Column:
        end = done["end"] + F.length(_rendered(turn))
        start = done["end"] + F.length(F.concat(F.lit("<|im_start|>"), turn["role"], F.lit("\n")))
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["role"] == "assistant", F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("end"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.struct(F.array_join(F.transform(turns, _rendered), "").alias("text"),
                    F.aggregate(turns, start, place, lambda done: done["spans"]).alias("loss_spans"))


def format_preferences(pairs: DataFrame, chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """``pairs`` with ``prompt``, ``chosen_completion``, ``rejected_completion`` and ``prompt_turns``.

    The two columns hold arrays of (role, text) turns.  Their longest common prefix, nulls being equal
    to nulls, is rendered once as the prompt.  Each completion is a struct of the text after it and
    ``loss_spans``, the character ranges to train on.  Null conversations are empty.  Equal
    conversations leave both completions empty, and with no common turn the prompt is.  Input columns
    of the result's names are replaced; repeated rows stay.
    """
    def turns(name: str) -> Column:
        return F.coalesce(F.col(name).cast(TURNS), F.array().cast(TURNS))

    def common(both: Column) -> Column:
        shorter = F.least(F.size(both["a"]), F.size(both["b"]))
        same = F.zip_with(both["a"], both["b"], lambda x, y: x.eqNullSafe(y))
        first_other = F.array_position(F.slice(same, 1, F.greatest(shorter, F.lit(0))), F.lit(False)).cast("int")
        return F.when(first_other > 0, first_other - 1).otherwise(shorter)

    def parts(both: Column) -> Column:
        def cut(n: Column) -> Column:
            def rest(side: str) -> Column:
                return _let(F.slice(both[side], n + 1, F.size(both[side])), _completion)

            return F.struct(F.array_join(F.transform(F.slice(both["a"], 1, n), _rendered), "").alias("prompt"),
                            rest("a").alias("chosen_completion"), rest("b").alias("rejected_completion"), n.alias("prompt_turns"))

        return _let(common(both), cut)

    both = F.struct(turns(chosen_col).alias("a"), turns(rejected_col).alias("b"))
    names = ["prompt", "chosen_completion", "rejected_completion", "prompt_turns"]
    kept = [c for c in pairs.columns if c not in names]
    return pairs.select(F.struct(*kept).alias("row"), _let(both, parts).alias("out")).select("row.*", *(f"out.{n}" for n in names))
