"""Positions of pattern matches in texts, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int,value:string,score:double>"


#: Characters that every match has at least where ``context`` is asked for.
SHORTEST = 5
#: Matches handled together. Spark copies an array for each slice and each appended element, so working in
#: blocks keeps texts with very many matches fast.
BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(text: Column, pattern: str, score: Callable[[Column, Column], Column], context: int) -> Column:
    """The text as blocks of (gap, value, score): what lies before each match, and the match. The last
    value is NULL."""
    back = -(-context // SHORTEST)

    def piece(part: Column, gap: Column, at: Column) -> Column:
        value = F.get(part["values"], at)
        before = gap
        if back:
            first, n = F.greatest(at - back, F.lit(0)) + 1, F.least(at, F.lit(back))
            earlier = F.zip_with(F.slice(part["gaps"], first, n), F.slice(part["values"], first, n), lambda g, v: F.concat(g, v))
            before = F.when((at == 0) | (F.char_length(gap) >= context), gap).otherwise(F.concat(F.array_join(earlier, ""), gap))
        return F.struct(gap.alias("gap"), value.alias("value"), F.when(value.isNotNull(), score(value, before)).alias("score"))

    def block(both: Column, number: Column) -> Column:
        lead = F.least(number * BLOCK, F.lit(back))  # earlier matches that context words may stand before
        first = number * BLOCK - lead + 1
        part = F.struct(F.slice(both["gaps"], first, lead + BLOCK).alias("gaps"), F.slice(both["values"], first, lead + BLOCK).alias("values"), lead.alias("lead"))
        return _bound(part, lambda p: F.transform(F.slice(p["gaps"], p["lead"] + 1, F.lit(BLOCK)), lambda gap, at: piece(p, gap, at + p["lead"])))

    both = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))
    return _bound(both, lambda b: F.transform(F.sequence(F.lit(0), F.floor((F.size(b["gaps"]) - 1) / BLOCK).cast("int")), lambda number: block(b, number)))


def _length(step: Column) -> Column:
    return F.char_length(step["gap"]) + F.coalesce(F.char_length(step["value"]), F.lit(0))


def spans(text: Column, kind: str, pattern: str, needs: str, score: Callable[[Column, Column], Column], context: int = 0) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of ``SPAN``.

    ``needs`` is a cheap pattern that occurs in every match; a text without it is skipped.
    ``score`` gets a match and the text before it, of which at least the last ``context`` characters
    are there; a match with a NULL score is dropped. Positions count code points from 0, ends are exclusive. Splitting a text
    at its matches gives what lies between them, so the lengths of both add up to positions.
    """
    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.char_length(step["gap"])
        end = state["at"] + _length(step)
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["value"].alias("value"), step["score"].alias("score"))
        return F.struct(
            end.alias("at"),
            F.when(step["score"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"),
        )

    nothing = F.array().cast(f"array<{SPAN}>")

    def starts(blocks: Column) -> Column:
        """Where each block begins, and the end of the text."""
        sizes = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, step: n + _length(step)))
        return F.aggregate(sizes, F.array(F.lit(0)), lambda ends, n: F.concat(ends, F.array(F.element_at(ends, -1) + n)))

    def found_in(blocks: Column, begins: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, number: F.aggregate(
            block, F.struct(F.get(begins, number).alias("at"), nothing.alias("spans")), add, lambda state: state["spans"],
        )))

    found_spans = _bound(_blocks(text, pattern, score, context), lambda blocks: _bound(starts(blocks), lambda begins: found_in(blocks, begins)))
    return F.when(text.rlike(needs), found_spans).otherwise(nothing)


def replaced(text: Column, pattern: str, score: Callable[[Column, Column], Column], by: str, context: int = 0) -> Column:
    """``text`` with the matches that ``spans`` would return replaced by ``by``."""
    return F.array_join(F.transform(F.flatten(_blocks(text, pattern, score, context)), lambda p: F.concat(
        p["gap"], F.when(p["value"].isNull(), "").when(p["score"].isNull(), p["value"]).otherwise(by),
    )), "")


def listed(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long")
