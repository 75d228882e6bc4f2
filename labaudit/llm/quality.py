"""Line-first cleaning: judge every line, drop the failing ones, then judge what is left.

Each line is tested by itself: symbols and shouting (punctuation), menus (navigation) and legal or
interactive stock phrases (boilerplate). Failing lines are removed. A document that loses too large
a share of its words this way is rejected as a whole, and so is one that is too short or mostly
repeats itself. All of it is Spark SQL expressions on one row, so nothing is shuffled.

A null text has no lines and no words and is rejected as too short. Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.llm.arrays import WORD, let, total, words

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Of a document's words, the percentage that its passing lines must hold.
MIN_KEPT_PERCENT = 50

# A line fails with more than one symbol or one shout (doubled ! or ?) to so many words.
WORDS_PER_SYMBOL = 4
# Separators of a menu, and how many of them make one.
MENU_SEPARATOR = r"[|»›•·]"
MENU_MIN_SEPARATORS = 3
#: Stock phrases that carry no content of their own, matched anywhere in a short line.
BOILERPLATE = (r"(?i)all rights reserved|licensed under|terms of (?:use|service)|privacy policy"
               r"|(?:accept|use[sd]?) (?:all )?cookies|enable javascript|click here|sign up|log in"
               r"|subscribe to|share (?:this|on)|back to top|read more|copyright ©")
BOILERPLATE_MAX_WORDS = 20


def line_passes(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules; a blank one does."""
    n = F.regexp_count(line, F.lit(WORD))
    noise = F.regexp_count(line, F.lit(rf"{SYMBOLS}+|!!+|\?\?+"))
    menu = F.regexp_count(line, F.lit(MENU_SEPARATOR)) >= MENU_MIN_SEPARATORS
    stock = (n <= BOILERPLATE_MAX_WORDS) & line.rlike(BOILERPLATE)
    return ~((noise * WORDS_PER_SYMBOL > n) | menu | stock)


def repeated_window_words(word_list: Column, size: int = REPEAT_WINDOW) -> Column:
    """Words that lie in a window of ``size`` words found twice or more in the text."""
    def windows(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(0), F.size(w) - size),
                             lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return F.when(F.size(w) >= size, hashed).otherwise(F.array().cast("array<bigint>"))

    def covered(starts: Column) -> Column:
        # Each start covers the words up to the next start, a whole window at most.
        return total(F.transform(starts, lambda at, i: F.least(
            F.lit(size), F.coalesce(F.get(starts, i + 1) - at, F.lit(size)))))

    def repeated_starts(sorted_windows: Column) -> Column:
        twin = lambda e, i: ((F.get(sorted_windows, i + 1)["hash"] == e["hash"])
                             | (F.get(sorted_windows, F.greatest(i - 1, F.lit(0)))["hash"] == e["hash"]) & (i > 0))
        return F.sort_array(F.transform(
            F.filter(sorted_windows, lambda e, i: F.coalesce(twin(e, i), F.lit(False))), lambda e: e["at"]))

    def count(h: Column) -> Column:
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return (F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long"))
                .otherwise(let(let(pairs, repeated_starts), covered)))

    return let(let(word_list, windows), count)


def clean_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``quality``: statistics, the cleaned text and the verdict.

    ``quality`` is a struct: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` (``bigint``), ``base_failed`` (too short or too repetitive), ``kept_words``
    (words of passing lines), ``cleaned`` (the passing lines) and ``kept`` (the verdict).
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(body, "\n")
    with_words = F.filter(lines, lambda x: x.rlike(WORD))
    statistics = let(words(body), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        total(F.transform(w, F.length)).alias("word_chars"),
        repeated_window_words(w).alias("n_repeat_words")))
    passing = F.filter(lines, line_passes)
    measured = documents.withColumn("quality", F.struct(
        statistics.alias("words"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        F.array_join(passing, "\n").alias("cleaned")))
    q = F.col("quality")
    n, repeats = q["words"]["n_words"], q["words"]["n_repeat_words"]
    failed = (n < MIN_WORDS) | (repeats * 100 > n * MAX_REPEAT_PERCENT)
    kept_words = F.regexp_count(q["cleaned"], F.lit(WORD)).cast("long")
    return measured.withColumn("quality", let(kept_words, lambda k: F.struct(
        n.alias("n_words"), q["words"]["word_chars"].alias("word_chars"), q["n_symbols"].alias("n_symbols"),
        q["n_dup_lines"].alias("n_dup_lines"), repeats.alias("n_repeat_words"),
        failed.alias("base_failed"), k.alias("kept_words"), q["cleaned"].alias("cleaned"),
        (~failed & (k * 100 >= n * MIN_KEPT_PERCENT)).alias("kept"))))
