"""Find the order of certificates that the audit cannot tie to one, from what their texts print.

Three things tie a text to an order: the order's number with a year, the serial number of its instrument
and its calibration date. Two of them must stand in the text, so every fitting order shares either its
number or both other things with it. These are the keys of two equality joins, and only pairs found by
them are compared in full. No join pairs a text with all orders of a day or all instruments of a kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Nothing that stands in a text has a letter or digit directly before or after it.
_BEFORE, _AFTER = r"(?<![\p{L}\p{Nd}])", r"(?![\p{L}\p{Nd}])"
ORDER_NUMBER = rf"{_BEFORE}([0-9]+)(?=/[0-9]{{2}}{_AFTER})"
PRINTED_DATE = rf"{_BEFORE}([0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}){_AFTER}"
WORD = r"([\p{L}\p{Nd}]+)"


def _all(text: Column, pattern: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(pattern), 1))


def stands_in(text: Column, part: Column) -> Column:
    """Whether ``part`` occurs in ``text`` as a whole, taken literally."""
    literal = F.concat(F.lit(r"\Q"), F.replace(part, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp(text, F.concat(F.lit(_BEFORE), literal, F.lit(_AFTER)))


def recover_orders(texts: DataFrame, parsed: DataFrame, orders: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per text without a known order: how many orders fit it, and the one that fits best.

    ``texts`` are the stored certificate texts (repeated names are copies), ``parsed`` the typed answers,
    ``orders`` and ``instruments`` the current views. The order is NULL when none fits or the best are tied.
    """
    known = parsed.join(orders.select("order_id"), "order_id", "left_semi").select("pdf_filename")
    open_texts = texts.select("pdf_filename", "raw_text").join(known, "pdf_filename", "left_anti").dropDuplicates(["pdf_filename"])

    serials = instruments.select("instrument_id", F.lower(F.btrim("serial_number", F.lit(" \t\r\n"))).alias("serial"))
    # The longest word of a serial is a word of every text that the serial stands in; '' where it has none.
    words = F.regexp_extract_all("serial", F.lit(WORD), 1)
    longest = F.coalesce(F.array_max(F.transform(words, lambda w: F.struct(F.length(w).alias("n"), w.alias("word"))))["word"], F.lit(""))
    wanted = (orders.select("order_id", "instrument_id", F.date_format("calibrated_at", "dd/MM/yyyy").alias("date"))
              .join(serials.where("serial != ''"), "instrument_id", "left")
              .select("order_id", "date", "serial", F.when(F.col("serial").isNotNull(), longest).alias("word")))

    printed = open_texts.select("pdf_filename", _all(F.col("raw_text"), ORDER_NUMBER).alias("numbers"),
                                _all(F.col("raw_text"), PRINTED_DATE).alias("dates"),
                                F.array_append(_all(F.lower("raw_text"), WORD), "").alias("words"))
    by_number = printed.select("pdf_filename", F.explode("numbers").alias("order_id")).join(wanted.select("order_id"), "order_id")
    by_date = (printed.select("pdf_filename", "words", F.explode("dates").alias("date"))
               .select("pdf_filename", "date", F.explode("words").alias("word"))
               .join(wanted.select("order_id", "date", "word"), ["date", "word"]))
    pairs = by_number.select("pdf_filename", "order_id").union(by_date.select("pdf_filename", "order_id")).distinct()

    stands = lambda test: F.coalesce(test, F.lit(False)).cast("int")
    text = F.col("raw_text")
    scored = (pairs.join(wanted, "order_id").join(open_texts, "pdf_filename")
              .select("pdf_filename", "order_id",
                      (stands(F.regexp(text, F.concat(F.lit(_BEFORE), "order_id", F.lit(f"/[0-9]{{2}}{_AFTER}"))))
                       + stands(stands_in(F.lower(text), F.col("serial"))) + stands(stands_in(text, F.col("date")))).alias("score"))
              .where("score >= 2"))
    of = lambda score: F.count_if(F.col("score") == score)
    only = lambda score: F.when(of(score) == 1, F.max(F.when(F.col("score") == score, F.col("order_id"))))
    best = scored.groupBy("pdf_filename").agg(F.count(F.lit(1)).alias("candidates"),
                                              F.when(of(3) > 0, only(3)).otherwise(only(2)).alias("order_id"))
    return open_texts.select("pdf_filename").join(best, "pdf_filename", "left").fillna(0, "candidates")
