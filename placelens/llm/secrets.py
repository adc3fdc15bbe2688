"""Find and mask secrets in texts that mix prose, source code and settings.

Three well-known shapes are always reported: assignments to a telling name,
access key ids and long hexadecimal strings.  On top of them an
assignment-aware lexer reads ``name = literal`` pairs (also ``:``, ``:=``,
``=>``, joined strings and quoted keys), carries constants to the names that
later use them, and weighs every literal by how sensitive its target names
are.  That finds short or oddly shaped passwords which no pattern knows.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_QUOTED = r""""(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'"""
_PAIR = re.compile(rf"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)["'\]]{{0,2}}[ \t]*+(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+({_QUOTED}|[^\s"',;(){{}}\[\]]++)""")
_JOINED = re.compile(rf"[ \t]*+[+.][ \t]*+({_QUOTED})")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# How telling a word in a name is, and words that make the name harmless.
_SENSITIVE = {"password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "pass": 0.8, "secret": 1.0, "secrets": 1.0,
              "credential": 0.9, "credentials": 0.9, "token": 0.9, "apikey": 1.0, "key": 0.6, "auth": 0.6, "signature": 0.6}
_KEY_OWNERS = {"api", "private", "access", "secret", "encryption", "signing", "client", "master"}
_HARMLESS = {"public", "name", "id", "url", "uri", "path", "file", "field", "count", "length", "size", "type", "expiry", "label"}
_PLACEHOLDER = re.compile(r"(?i)example|change.?me|placeholder|your|dummy|redacted|xxx|\*\*\*|\$\{|\{\{|^<.*>$|^%\w|^(?:true|false|none|null|undefined)$")


class Span(NamedTuple):
    """A finding in code points, end exclusive; the secret itself begins at ``secret``."""
    kind: str
    start: int
    end: int
    secret: int


def name_weight(name: str) -> float:
    """How sensitive a name is, from 0 to 1."""
    words = [word.lower() for word in _NAME_WORDS.findall(name)]
    weight = max((_SENSITIVE.get(word, 0.0) for word in words), default=0.0)
    if "key" in words and _KEY_OWNERS.intersection(words):
        weight = 1.0
    return weight * 0.3 if _HARMLESS.intersection(words) else weight


def literal_weight(literal: str, quoted: bool) -> float:
    """How much a literal looks like a secret, from 0 to 1."""
    n = len(literal)
    if n < 6 or _PLACEHOLDER.search(literal) or len(set(literal)) < 4:
        return 0.0
    classes = sum(bool(re.search(kind, literal)) for kind in ("[a-z]", "[A-Z]", "[0-9]", r"[^\w\s]"))
    if not quoted and (classes < 2 or not re.search("[0-9]", literal)):
        return 0.0
    bits = -sum(c / n * math.log2(c / n) for c in Counter(literal).values())
    spaced = 0.5 if re.search(r"\s", literal) else 1.0
    return spaced * min(1.0, 0.25 * classes + bits * n / 100)


def _literals(text: str) -> list[Span]:
    """Literals whose target names, followed through constants, are sensitive."""
    constants: dict[str, tuple[int, int, bool]] = {}
    found: dict[tuple[int, int], float] = {}
    at = 0
    while pair := _PAIR.search(text, at):
        name, value = pair.groups()
        start, at = pair.span(2)
        quoted = value[0] in "\"'"
        places = []
        if quoted:
            places = [(start + 1, at - 1, True)]
            while more := _JOINED.match(text, at):
                places.append((more.start(1) + 1, more.end(1) - 1, True))
                at = more.end()
        elif value.rstrip(".") in constants:
            places = constants[value.rstrip(".")]
        else:
            places = [(start, at, False)]
        constants[name] = places
        weight = name_weight(name)
        if weight:
            whole = "".join(text[a:b] for a, b, _ in places)
            score = weight * literal_weight(whole, places[0][2])
            for a, b, _ in places:
                if b > a:
                    found[a, b] = max(score, found.get((a, b), 0.0))
    return [Span("literal", a, b, a) for (a, b), score in found.items() if score >= 0.5]


def find_secrets(text: str | None) -> list[Span]:
    """All findings by start, then kind.  A literal that one of the known
    shapes already covers is not reported twice."""
    text = text or ""
    known = [Span("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    known += [Span("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    known += [Span("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    known.sort(key=lambda x: x.start)
    starts, ends = [x.start for x in known], list(accumulate((x.end for x in known), max))
    more = [x for x in _literals(text) if not (i := bisect_right(starts, x.start)) or ends[i - 1] < x.end]
    return sorted(known + more, key=lambda x: (x.start, KINDS.index(x.kind), x.end))


def mask(text: str, spans: list[Span], by: str = "[secret]") -> str:
    """``text`` with every secret replaced; overlapping findings become one."""
    out, at = [], 0
    for start, end in sorted((x.secret, x.end) for x in spans):
        if start >= at:
            out += [text[at:start], by]
        at = max(at, end)
    return "".join(out) + text[at:]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{x.kind}:{x.start}:{x.end}" for x in spans)


def scan_secrets(df: DataFrame, text: str = "text", into: str = "found") -> DataFrame:
    """Add a struct column ``into``: n_assign, n_access, n_hex, base_sha256
    (digest of the listed findings of the known shapes), spans (all findings as
    kind:start:end, joined by commas) and n_literal.

    NULL and empty texts have no findings.  Every row is judged on its own, so
    repeated rows, extra columns and empty tables need no care."""

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_literal long")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            spans = find_secrets(value)
            kinds = Counter(x.kind for x in spans)
            base = _listed([x for x in spans if x.kind != "literal"])
            rows.append((kinds["assign"], kinds["access"], kinds["hex"], hashlib.sha256(base.encode()).hexdigest(), _listed(spans), kinds["literal"]))
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_literal"])

    return df.withColumn(into, scan(F.col(text)))


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace the secrets in ``text``; texts without any, NULL among them, stay as they are."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda value: mask(value, find_secrets(value)) if value else value)

    return df.withColumn(text, masked(F.col(text)))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by shape, their digest and all spans."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return scan_secrets(documents).select("doc_id", "found.*")
