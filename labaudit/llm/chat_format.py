"""Chat conversations as training text: typed content parts flattened into one marked string.

A conversation is a list of turns, each with a role and typed parts. Text parts are written out;
image, audio and document parts become ordered placeholders, and a list beside the text records
each one's reference and the tokens it expands to. The template marks turns with control strings
that begin with ``<``. Inside texts and roles, ``<`` and ``\\`` are escaped so that no control
string can occur there and the original comes back exactly.

A conversation becomes one row by definition, so its turns are gathered into one array.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.llm.arrays import let, total

PART = "struct<type:string,text:string,reference:string,units:int>"
TURN, SAYS, END = "<turn>", "<says>", "</turn>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}


def escape(text: Column) -> Column:
    """``text`` without ``<``; a null text is empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\e")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\e"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A content list that holds one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(None).cast("int").alias("units")))


def visit(part: Column) -> Column:
    """A part as it stands in the text: escaped text, or a placeholder named after its type."""
    return F.when(part["type"] == "text", escape(part["text"])).otherwise(
        F.concat(F.lit("<"), escape(part["type"]), F.lit(">")))


def format_conversations(messages: DataFrame, tokens_per_unit: Mapping[str, int] = TOKENS_PER_UNIT,
                         learned_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id`` from rows ``(conv_id, turn, role, parts)``.

    Returns ``formatted``, ``loss`` (spans of ``formatted``, in code points with the end excluded,
    that hold what ``learned_role`` said), ``attachments`` (``type``, ``reference``, ``tokens``, in
    the order of their placeholders) and ``attachment_tokens``. Turns are sorted by ``turn``, then
    role and content; repeated rows stay. Null texts and roles are empty. A null ``conv_id`` is a
    conversation of its own. Types without a token count expand to one token per unit.
    """
    rates = F.create_map(*[F.lit(x) for pair in tokens_per_unit.items() for x in pair])
    turns = messages.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.col("parts").cast(f"array<{PART}>").alias("parts")).alias("t"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))

    def write(turn: Column) -> Column:
        head = F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS))
        return F.struct(head.alias("head"), F.array_join(F.transform(turn["parts"], visit), "").alias("body"),
                        (turn["role"] == learned_role).alias("learned"))

    def assemble(written: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

        def step(acc: Column, w: Column) -> Column:
            begin = acc["at"] + F.length(w["head"])
            end = begin + F.length(w["body"])
            span = F.array(F.struct(begin.alias("start"), end.alias("end")))
            return F.struct((end + len(END)).alias("at"),
                            F.when(w["learned"], F.concat(acc["loss"], span)).otherwise(acc["loss"]).alias("loss"))

        return F.struct(
            F.array_join(F.transform(written, lambda w: F.concat(w["head"], w["body"], F.lit(END))), "").alias("formatted"),
            F.aggregate(written, start, step, lambda acc: acc["loss"]).alias("loss"))

    parts = F.flatten(F.transform("turns", lambda t: t["parts"]))
    attachments = F.transform(F.filter(parts, lambda p: p["type"] != "text"), lambda p: F.struct(
        p["type"].alias("type"), p["reference"].alias("reference"),
        (F.coalesce(p["units"], F.lit(1)) * F.coalesce(rates[p["type"]], F.lit(1))).cast("long").alias("tokens")))
    text = let(F.transform("turns", write), assemble)
    done = grouped.select("conv_id", text.alias("text"), attachments.alias("attachments"))
    return done.select("conv_id", "text.formatted", "text.loss", "attachments",
                       total(F.transform("attachments", lambda a: a["tokens"])).alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs ``(role, text)``.

    Placeholders of attachments stay in the text as they are.
    """
    pieces = F.filter(F.split(formatted, END), lambda p: p != "")
    return F.transform(pieces, lambda p: let(F.split(p, SAYS), lambda s: F.struct(
        unescape(F.substring(s[0], len(TURN) + 1, F.length(s[0]))).alias("role"), unescape(s[1]).alias("text"))))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")
