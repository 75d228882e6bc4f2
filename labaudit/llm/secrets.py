"""Credentials in texts, with weak parts reported only beside their complements.

Assignments to secret names, access identifiers and long hexadecimal strings are reported as found.
A bare random-looking string or an endpoint says little alone, as a checksum or an ordinary link
looks the same. Such weak parts are linked within a scope of neighbouring characters: a bare key
counts only near an access identifier or an endpoint that takes credentials, and an endpoint only
near an access identifier or a secret. The link is an interval join of the parts of one document,
so it needs no shuffle, and a popular document or source weighs on no single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labaudit.llm.arrays import let
from labaudit.llm.spans import find_spans, in_order, near, with_fields

ASSIGN = (r"""((?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
          r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY]))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# Runs that are long enough: at least 18 characters with the prefix, and at least 16.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12

#: A bare string of the length and alphabet of a secret access key.
BARE_KEY = r"(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])"
#: Hosts and addresses of services that are called with credentials.
ENDPOINT = (r"(?:https?|s3|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[A-Za-z0-9._:@/-]+"
            r"|(?<![A-Za-z0-9.-])[A-Za-z0-9.-]{1,200}\.(?:amazonaws|googleapis|windows)\.(?:com|net)")
SCOPE = 200


def strong_secrets(text: Column) -> Column:
    """Assignments, access identifiers and hexadecimal strings of sufficient length, sorted by start."""
    assigned = F.filter(find_spans(text, ASSIGN, "assign", 0),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= MIN_ASSIGNED)
    return in_order(assigned, find_spans(text, ACCESS, "access", 1), find_spans(text, HEX, "hex", 2))


def linked_parts(text: Column, strong: Column, scope: int = SCOPE) -> Column:
    """Weak parts (bare keys and endpoints) with a complementary part in their scope."""
    free = lambda spans: near(spans, strong, -1, wanted=False)
    keys, endpoints = free(find_spans(text, BARE_KEY, "key", 3)), free(find_spans(text, ENDPOINT, "endpoint", 4))

    def link(parts: Column) -> Column:
        k, e = parts["keys"], parts["endpoints"]
        access = F.filter(strong, lambda s: s["kind"] == "access")
        return F.concat(near(k, F.concat(access, e), scope), near(e, F.concat(strong, k), scope))

    return let(F.struct(keys.alias("keys"), endpoints.alias("endpoints")), link)


def find_secrets(documents: DataFrame, text: str = "text", scope: int = SCOPE) -> DataFrame:
    """``documents`` with ``strong`` and ``secrets`` (strong and linked weak), sorted arrays of spans.

    Null and empty texts have none. Columns of the input with these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    both = let(strong_secrets(body), lambda s: F.struct(
        s.alias("strong"), in_order(s, linked_parts(body, s, scope)).alias("secrets")))
    return with_fields(documents, both)
