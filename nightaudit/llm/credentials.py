"""Credentials in texts: certain ones by form, uncertain ones by the parts found around them.

A connection needs an identifier, a secret and an endpoint.  A labelled secret, an access key id
or a long hexadecimal string is reported wherever it stands.  A bare random-looking string, a
login name, a web address or a network address is common in ordinary text; these are reported only
when parts that complete each other lie within reach.
"""

from __future__ import annotations

import bisect
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In the order in which kinds are listed where spans start at the same place.
KINDS = ("assign", "access", "hex", "opaque", "login", "endpoint")

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
LOGIN = re.compile(r"""(?ai:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""")
ENDPOINT = re.compile(r"(?a:\b[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?\b)")
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")

SPANS = "array<struct<kind: string, start: int, end: int>>"


def _random_looking(text: str) -> bool:
    return any(c.isdigit() for c in text) and any(c.isupper() for c in text) and any(c.islower() for c in text)


class Intervals:
    """Sorted, possibly overlapping spans that can be asked for one within reach of another."""

    def __init__(self, spans):
        self.spans = sorted(spans)
        self.furthest = []
        for _, end in self.spans:
            self.furthest.append(max(end, self.furthest[-1] if self.furthest else end))

    def near(self, start: int, end: int, reach: int) -> bool:
        last = bisect.bisect_right(self.spans, (end + reach, float("inf")))
        return last > 0 and self.furthest[last - 1] >= start - reach


def find_spans(text: str, reach: int) -> list[tuple[str, int, int]]:
    """All credential parts of one text as (kind, start, end), by start and then kind."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    logins = [m.span() for m in LOGIN.finditer(text)]
    endpoints = [m.span() for m in ENDPOINT.finditer(text)]
    access = [span for kind, *span in found if kind == "access"]
    if logins or endpoints or access:
        certain = Intervals((start, end) for _, start, end in found)
        partners = Intervals([*logins, *endpoints, *map(tuple, access)])
        addresses = Intervals(endpoints)
        opaque = []
        if partners.spans:
            for m in OPAQUE.finditer(text):
                start, end = m.span()
                if _random_looking(m[0]) and not certain.near(start, end, -1) and partners.near(start, end, reach):
                    if not addresses.near(start, end, -1):
                        opaque.append((start, end))
        secrets = Intervals([*opaque, *((start, end) for kind, start, end in found if kind != "access")])
        found += [("opaque", *span) for span in opaque]
        for kind, spans in (("login", logins), ("endpoint", endpoints)):
            found += [(kind, *span) for span in spans if secrets.near(*span, reach)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_credentials(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``credentials``: the spans of every text's credential parts, in code points, end exclusive.

    Parts complete each other when at most ``reach`` characters lie between them: a random-looking
    string needs a login, an endpoint or an access key id; a login or an endpoint needs a secret.
    A null or empty text has no spans.  Every row is kept as it is, repeated ones included; a
    column already named ``credentials`` is replaced.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(text or "", reach)])

    return docs.withColumn("credentials", spans(F.col("text").cast("string")))


def span_text(spans: Column) -> Column:
    """Spans written as kind:start:end and joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
