"""Pattern matches with their positions, as Spark SQL expressions.

A span is a struct ``(start, rank, end, kind, value)``: code point offsets with the end excluded,
the place of its kind in the caller's list, and the matched text. Sorting an array of spans orders
them by start, then by kind.

Repeated groups in patterns are possessive (``(...)++``): the regular expression engine then loops
over them instead of recursing, so a very long run cannot overflow its stack.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.llm.arrays import let

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"
# Results gathered before they join the others, and characters of a text that are searched at once.
BLOCK = 256
PIECE = 1000


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], none: Column) -> Column:
    """What ``step(state, item)`` adds to the result for each item in turn, beside the next state.

    ``none`` is an empty result. Adding to an array copies it, so results are gathered in blocks, and
    the time stays in proportion to the number of items.
    """
    def add(acc: Column, item: Column) -> Column:
        state, more = step(acc["state"], item)
        return F.struct(state.alias("state"), F.concat(acc["found"], more).alias("found"))

    def add_block(acc: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(acc["state"].alias("state"), none.alias("found")), add, lambda done: F.struct(
            done["state"].alias("state"), F.concat(acc["found"], F.array(done["found"])).alias("found")))

    def in_blocks(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
        return F.aggregate(F.transform(firsts, lambda i: F.slice(items, i, F.lit(BLOCK))),
                           F.struct(start.alias("state"), F.array(none).alias("found")), add_block,
                           lambda done: F.flatten(done["found"]))

    return let(items, in_blocks)


def find_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost non-overlapping matches of ``pattern``; an empty array for a null text.

    Splitting at the pattern gives the gaps between the matches, and their lengths give the offsets.
    """
    text = F.coalesce(text, F.lit(""))
    parts = F.arrays_zip(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        gap, hit = part.getField("0"), part.getField("1")
        begin = at + F.length(gap)
        end = begin + F.length(hit)
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind).alias("kind"), hit.alias("value"))
        return F.coalesce(end, at), F.when(hit.isNull(), no_spans()).otherwise(F.array(span))

    return F.when(text.rlike(pattern), running(parts, F.lit(0), step, no_spans())).otherwise(no_spans())


def with_fields(rows: DataFrame, fields: Column) -> DataFrame:
    """``rows`` with each field of a struct as a column; columns with these names are replaced."""
    # A name longer than all others is free.
    name = "_" + max(rows.columns, key=len)
    held = rows.withColumn(name, fields)
    return held.withColumns({f: held[name][f] for f in held.schema[name].dataType.names}).drop(name)


def no_spans() -> Column:
    """An empty array of spans."""
    return F.from_json(F.lit("[]"), f"array<{SPAN}>")


def in_order(*spans: Column) -> Column:
    """Spans of several arrays, sorted by start and then by kind."""
    return F.sort_array(F.concat(*spans))


def render(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    """How many spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def near(spans: Column, others: Column, scope: int, wanted: bool = True) -> Column:
    """The ``spans`` with one of ``others`` at most ``scope`` characters away, in no fixed order.

    With ``wanted`` false, all those without one. A scope of -1 asks for a shared character. Going
    through both in the order of their places, the furthest end so far decides.
    """
    event = lambda at, mine, span: F.struct(at.alias("at"), F.lit(mine).alias("mine"), span.alias("span"))
    events = F.sort_array(F.concat(F.transform(others, lambda s: event(s["start"], False, s)),
                                   F.transform(spans, lambda s: event(s["end"] + scope, True, s))))

    def step(reach: Column, e: Column) -> tuple[Column, Column]:
        close = F.coalesce(reach >= e["span"]["start"] - scope, F.lit(False))
        return (F.when(e["mine"], reach).otherwise(F.greatest(reach, e["span"]["end"])),
                F.when(e["mine"] & (close == F.lit(wanted)), F.array(e["span"])).otherwise(no_spans()))

    return F.when(F.size(spans) > 0, running(events, F.lit(None).cast("int"), step, no_spans())).otherwise(no_spans())


def pieces(text: Column) -> Column:
    """``text`` cut for ``excerpt``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))


def excerpt(cut: Column, start: Column, length: Column) -> Column:
    """``length`` characters from offset ``start`` of a text cut into ``pieces``.

    Finding an offset in a whole text would read everything before it.
    """
    first = F.floor(start / PIECE).cast("int")
    last = F.floor((start + length) / PIECE).cast("int")
    return F.substring(F.array_join(F.slice(cut, first + 1, last - first + 1), ""), start % PIECE + 1, length)


def mask(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets.

    ``spans`` must be sorted by start; a span that begins inside an earlier one adds no second mark.
    """
    none = F.array().cast("array<string>")

    def rebuild(both: Column) -> Column:
        cut, marked = both["cut"], both["spans"]

        def step(at: Column, span: Column) -> tuple[Column, Column]:
            gap = excerpt(cut, at, F.greatest(span["start"] - at, F.lit(0)))
            mark = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(gap, mark)).otherwise(none)

        end = F.array_max(F.transform(marked, lambda s: s["end"]))
        return F.concat(F.array_join(running(marked, F.lit(0), step, none), ""), F.substring(text, end + 1, F.length(text)))

    return F.when(F.size(spans) > 0, let(F.struct(pieces(text).alias("cut"), spans.alias("spans")), rebuild)).otherwise(text)
