"""Personal data in texts: strict patterns, plus spans that weak labelers agree on.

Strict patterns give the certain spans. Looser patterns give candidates: addresses written with
``[at]``, phone numbers without a country code, card numbers with a typing error. Three labelers
vote on each candidate (its format, a gazetteer of known prefixes and domains, the words before
it) and may abstain. Expectation-maximisation over the counts of vote patterns estimates how
reliable each labeler is and how likely each candidate is personal data. These estimates are the
soft labels of the final classifier, a naive Bayes model over features of the span itself and its
surroundings, which decides every candidate, also where all labelers abstain.

Votes and features take few values, so the whole corpus reduces to one small table of counts
(``pattern_counts``): a fixed number of rows at every corpus size. Only that table reaches the
driver; finding, counting and deciding are Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from labaudit.llm.arrays import let
from labaudit.llm.spans import excerpt, find_spans, in_order, near, pieces, with_fields

KINDS = ("email", "ip", "card", "phone")
# Addresses are tried only where a run of their characters begins or the last match ended (\G):
# a later start in the run could not match either, and trying all takes quadratic time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Numbers up to 255, leading zeros allowed, in four parts.
IP_IN_RANGE = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"

LOOSE_EMAIL = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[a-z0-9-]+"
               r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z0-9-]+)++")
LOOSE_NUMBER = r"(?<![A-Za-z0-9])[0-9(][\x20().0-9/-]{5,}[0-9](?![A-Za-z0-9])"

#: Top-level domains of common mail providers.
MAIL_DOMAINS = r"(?i)(com|net|org|edu|de|fr|es|it|uk|eu|io)$"
#: First digits of the large card networks.
CARD_PREFIXES = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65)"
#: Trunk prefixes that start a national phone number.
PHONE_PREFIXES = r"^\(?0[1-9]"
CONTEXT_LENGTH = 24
#: Words that announce personal data or another kind of number, in the languages of the corpus.
PERSONAL_CUES = (r"(?i)\b(e-?mail|mail|contact|call|phone|tel|tel[eé]fono|t[eé]l[eé]phone|telefon|mobile"
                 r"|fax|whatsapp|card|visa|mastercard|tarjeta|carte|karte|correo)\b")
OTHER_CUES = (r"(?i)\b(order|invoice|isbn|issn|version|article|model|serial|page|pages|year|factura"
              r"|pedido|commande|rechnung|bestellung|no|nr|id)\b[\x20.:#]*$")

EM_ROUNDS = 50
# Counts added to every cell, so that nothing unseen has probability zero.
PRIOR = 1.0
PRIOR_POSITIVE = 0.5


def digits(value: Column) -> Column:
    """The digits of a text."""
    return F.regexp_replace(value, "[^0-9]", "")


def strict_spans(text: Column) -> Column:
    """Certain spans of every kind, sorted by start."""
    ok = {
        "email": lambda v: F.lit(True),
        "ip": lambda v: v.rlike(IP_IN_RANGE),
        "card": lambda v: F.length(digits(v)).between(14, 19) & F.call_function("luhn_check", digits(v)),
        "phone": lambda v: F.length(digits(v)).between(10, 15),
    }
    valid = lambda kind, rank: F.filter(find_spans(text, STRICT[kind], kind, rank), lambda s: ok[kind](s["value"]))
    return in_order(*[valid(kind, rank) for rank, kind in enumerate(KINDS)])


def candidates(text: Column, strict: Column) -> Column:
    """Loosely matching spans that share no character with a strict one, with votes and features.

    Votes are 1 (personal), 0 (not) or null (abstains).
    """
    loose = F.concat(find_spans(text, LOOSE_EMAIL, "email", 0), find_spans(text, LOOSE_NUMBER, "phone", 3))
    free = near(loose, strict, -1, wanted=False)

    def describe(span: Column, cut: Column) -> Column:
        value, number = span["value"], digits(span["value"])
        length = F.length(number)
        before = excerpt(cut, F.greatest(span["start"] - CONTEXT_LENGTH, F.lit(0)),
                         F.least(span["start"], F.lit(CONTEXT_LENGTH)))
        is_mail = span["kind"] == "email"
        kind = F.when(is_mail, "email").when(length.between(14, 19), "card").otherwise("phone")
        vote = lambda yes, no: F.when(yes, 1).when(no, 0)
        # A number as long as a card's would be a strict span if its check digit were right.
        fits = F.when(is_mail, F.lit(1)).otherwise(vote(length.between(9, 12), (length < 7) | (length >= 14)))
        known = F.when(is_mail, vote(value.rlike(MAIL_DOMAINS), F.lit(False))).otherwise(
            F.when(length.between(14, 19), vote(number.rlike(CARD_PREFIXES), ~number.rlike(CARD_PREFIXES)))
            .otherwise(vote(value.rlike(PHONE_PREFIXES), F.lit(False))))
        return F.struct(
            span["start"].alias("start"),
            F.when(kind == "email", 0).when(kind == "card", 2).otherwise(3).alias("rank"),
            span["end"].alias("end"), kind.alias("kind"), value.alias("value"),
            F.struct(fits.alias("format"), known.alias("gazetteer"),
                     vote(before.rlike(PERSONAL_CUES), before.rlike(OTHER_CUES)).alias("context")).alias("votes"),
            F.struct(F.least(length, F.lit(20)).alias("digits"),
                     F.length(F.regexp_replace(value, r"[^(/]", "")).between(1, 2).alias("brackets"),
                     value.rlike(r"[0-9]{8}").alias("long_run"),
                     before.rlike(r"[:+]\x20?$").alias("announced")).alias("features"))

    # Texts without candidates need no cutting.
    return let(free, lambda spans: let(F.when(F.size(spans) > 0, pieces(text)), lambda cut: F.transform(
        spans, lambda s: describe(s, cut))))


def with_candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``strict`` spans and loose ``candidates``."""
    body = F.coalesce(F.col(text), F.lit(""))
    both = let(strict_spans(body), lambda s: F.struct(s.alias("strict"), candidates(body, s).alias("candidates")))
    return with_fields(documents, both)


def pattern_counts(found: DataFrame) -> DataFrame:
    """How often each combination of kind, votes and features occurs in all documents."""
    spans = found.select(F.explode("candidates").alias("c"))
    return (spans.groupBy(F.col("c.kind").alias("kind"), F.col("c.votes").alias("votes"),
                          F.col("c.features").alias("features"))
            .agg(F.count(F.lit(1)).alias("n")))


def _posteriors(patterns: Iterable[tuple[tuple, float]]) -> dict[tuple, float]:
    """Probability of being personal per vote pattern, by expectation-maximisation.

    Labelers are taken as independent given the truth; an abstention says nothing.
    """
    patterns = list(patterns)
    belief = {v: (sum(x == 1 for x in v) + 0.5) / (sum(x is not None for x in v) + 1) for v, _ in patterns}
    for _ in range(EM_ROUNDS):
        weight = {True: PRIOR, False: PRIOR}
        says = {(k, truth, vote): PRIOR * (3 if truth == bool(vote) else 1)
                for v, _ in patterns for k in range(len(v)) for truth in (True, False) for vote in (0, 1)}
        for v, n in patterns:
            for truth, p in ((True, belief[v]), (False, 1 - belief[v])):
                weight[truth] += n * p
                for k, vote in enumerate(v):
                    if vote is not None:
                        says[k, truth, vote] += n * p
        for v, _ in patterns:
            odds = math.log(weight[True] / weight[False])
            for k, vote in enumerate(v):
                if vote is not None:
                    odds += math.log(says[k, True, vote] / (says[k, True, 0] + says[k, True, 1]))
                    odds -= math.log(says[k, False, vote] / (says[k, False, 0] + says[k, False, 1]))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


def fit_span_classifier(counts: Iterable[Row]) -> Mapping[str, Mapping[str, float]]:
    """Log-odds per kind: one for the kind itself and one for every feature value and vote.

    ``counts`` are the rows of ``pattern_counts``. Kinds without candidates have no entry.
    """
    by_kind = defaultdict(list)
    for row in counts:
        by_kind[row["kind"]].append((tuple(row["votes"]), row["features"].asDict() | {
            f"vote_{k}": v for k, v in row["votes"].asDict().items()}, row["n"]))
    model = {}
    for kind, rows in by_kind.items():
        votes = defaultdict(float)
        for v, _, n in rows:
            votes[v] += n
        belief = _posteriors(votes.items())
        mass = defaultdict(lambda: [PRIOR, PRIOR])
        for v, features, n in rows:
            for name in ["", *(f"{k}={str(x).lower()}" for k, x in features.items())]:
                mass[name][0] += n * belief[v]
                mass[name][1] += n * (1 - belief[v])
        yes, no = mass[""]
        model[kind] = {name: math.log(a / b) - (math.log(yes / no) if name else 0) for name, (a, b) in mass.items()}
    return model


def decide(found: DataFrame, model: Mapping[str, Mapping[str, float]],
           threshold: float = PRIOR_POSITIVE) -> DataFrame:
    """Replace ``candidates`` by ``spans``: the strict spans and the candidates judged personal."""
    weights = {f"{kind} {name}": w for kind, names in model.items() for name, w in names.items()}
    table = F.create_map(*[F.lit(x) for pair in (weights or {"": 0.0}).items() for x in pair])

    def personal(c: Column) -> Column:
        names = [F.lit("")] + [
            F.concat(F.lit(f"{prefix}{field}="), F.coalesce(c[group][field].cast("string"), F.lit("none")))
            for group, prefix, fields in (("features", "", ("digits", "brackets", "long_run", "announced")),
                                          ("votes", "vote_", ("format", "gazetteer", "context")))
            for field in fields]
        odds = sum((F.coalesce(table[F.concat(c["kind"], F.lit(" "), n)], F.lit(0.0)) for n in names), F.lit(0.0))
        return odds > math.log(threshold / (1 - threshold))

    plain = lambda c: F.struct(*[c[f].alias(f) for f in ("start", "rank", "end", "kind", "value")])
    added = F.transform(F.filter("candidates", personal), plain)
    return found.withColumn("spans", in_order(F.col("strict"), added)).drop("candidates")


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with ``strict`` and ``spans``, both sorted arrays of spans.

    Reads the documents twice: to count the patterns of candidates, then to decide them. Null and
    empty texts have no spans; without any candidate, ``spans`` equals ``strict``. Columns of the
    input named ``strict``, ``candidates`` or ``spans`` are replaced.
    """
    found = with_candidates(documents, text)
    return decide(found, fit_span_classifier(pattern_counts(with_candidates(documents.select(text), text)).collect()))
