"""Secret scans that read assignments, not only patterns.

Three patterns find plain credentials anywhere. Texts that name something
sensitive are also read as source or configuration: name-literal pairs are
collected, names that are assigned another name take over its literal, and a
literal is reported if a sensitive name holds it and it looks like a value.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsmith.llm.common import read_table

KINDS = ("assign", "access", "hex", "literal")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: How strongly a part of a name tells that its value is secret.
SENSITIVE_NAMES = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 0.8, "secret": 1.0, "token": 0.9, "apikey": 1.0,
    "api_key": 1.0, "access_key": 1.0, "private_key": 1.0, "client_key": 0.8, "credential": 0.9, "auth": 0.5,
}
LEAST_SCORE = 1.0
#: From this weight on, a quoted literal with spaces counts as a passphrase, not as prose.
STRONG_NAME = 0.8

#: Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)(none|null|true|false|changeme|example|placeholder|your[-_ ].*|x{3,}|\*{3,}|\.{3,}|<.*>|\$\{.*\}|%.*%)")

#: Tokens of source code and configuration. Whatever fits none is skipped.
TOKEN = re.compile(
    r"""(?P<triple>\"{3}(?:[^\\]|\\.)*?\"{3}|'{3}(?:[^\\]|\\.)*?'{3})"""
    r"""|(?P<string>(?<!\w)"(?:[^"\\\n]|\\.)*"|(?<!\w)'(?:[^'\\\n]|\\.)*')"""
    r"""|<(?P<tag>[A-Za-z_][\w.-]*)(?:[ \t][^<>\n]*)?>(?P<element>[^<]*)</(?P=tag)>"""
    r"""|(?P<assign>:=|=>|(?<![=!<>])=(?!=)|:)"""
    r"""|(?P<word>[^\s"'=:,;()\[\]{}<>]+)"""
    r"""|(?P<mark>[\[\]=])""", re.DOTALL)

_HEX_BYTES = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPAN = "kind string, start int, end int"


def sensitivity(name: str) -> float:
    """The weight of the most telling whole part of a name, 0 if it has none."""
    parts = re.findall(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+", name)
    flat = "_".join(["", *(re.sub(r"(?<=[^s])s$", "", part.lower()) for part in parts), ""])
    return max((w for part, w in SENSITIVE_NAMES.items() if f"_{part}_" in flat), default=0.0)


def value_score(value: str) -> float:
    """0 for placeholders and short or plain values, up to 2 for long random ones."""
    if len(value) < 6 or PLACEHOLDER.fullmatch(value):
        return 0.0
    bits = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    kinds = sum(bool(re.search(x, value)) for x in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(2.0, bits / 3 * (0.6 + 0.2 * kinds))


def assignments(text: str) -> list[tuple[str, int, int, bool]]:
    """Name, start and end of the value, and whether it is quoted, for each assignment of a text.

    Takes ``name = value``, ``name: value``, ``name: type = value``,
    ``"name": value``, ``holder["name"] = value`` and ``<name>value</name>``.
    """
    tokens, found = list(TOKEN.finditer(text)), []
    inside = lambda t: t.span(t.lastgroup) if t.lastgroup in ("word", "element") else (t.start() + (3 if t.lastgroup == "triple" else 1), t.end() - (3 if t.lastgroup == "triple" else 1))
    same_line = lambda a, b: not text[a.end() : b.start()].strip(" \t")
    for i, token in enumerate(tokens):
        if token.lastgroup == "element":
            found.append((token["tag"], *token.span("element"), True))
        if token.lastgroup != "assign" or not 0 < i < len(tokens) - 1:
            continue
        at = i - 2 if tokens[i - 1][0] == "]" and i > 2 and tokens[i - 3][0] == "[" else i - 1
        if tokens[at].lastgroup not in ("word", "string") or not same_line(tokens[i - 1], token):
            continue
        name, first = text[slice(*inside(tokens[at]))], i + 1
        if token[0] == ":" and i + 3 < len(tokens) and tokens[i + 1].lastgroup == "word" and tokens[i + 2][0] == "=" and same_line(tokens[i + 1], tokens[i + 2]):
            first = i + 3  # the word between is a type
        value = tokens[first]
        if not same_line(tokens[first - 1], value) or value.lastgroup not in ("word", "string", "triple"):
            continue
        start, end = inside(value)
        if value.lastgroup == "word":
            while first + 1 < len(tokens) and tokens[first + 1].start() == end and tokens[first + 1].lastgroup in ("word", "assign", "mark") and tokens[first + 1][0] not in "[]":
                first, end = first + 1, tokens[first + 1].end()
        found.append((name, start, end, value.lastgroup != "word"))
    return found


def assigned_secrets(text: str, begun: dict[int, int]) -> list[tuple[int, int]]:
    """Spans of the literals that a sensitive name holds, directly or by way of other names.

    A name stands for the value it was last given before, or else first given
    after. ``begun`` has the start and end of values that a pattern has found.
    A quoted literal that goes on after such an end is reported whole.
    """
    pairs, found = assignments(text), set()
    given: dict[str, list[int]] = {}
    for i, (name, *_) in enumerate(pairs):
        given.setdefault(name, []).append(i)
    for i, (name, start, end, quoted) in enumerate(pairs):
        if quoted and begun.get(start, end) < end:
            found.add((start, end))
        weight = sensitivity(name)
        if not weight:
            continue
        seen = {i}
        while not quoted and (others := given.get(text[start:end])):
            at = others[max(bisect_left(others, i) - 1, 0)]
            if at in seen:
                break
            seen.add(at)
            _, start, end, quoted = pairs[at]
        value = text[start:end]
        if (weight >= STRONG_NAME or " " not in value) and weight * value_score(value) >= LEAST_SCORE:
            found.add((start, end))
    return sorted(found)


def secret_spans(text: str) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) in code points, by start and then by kind."""
    found: list[tuple[int, int, str]] = []
    begun: dict[int, int] = {}
    low = text.lower()
    if any(name in low for name in ASSIGN_NAMES):
        assigned = [m for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
        found += [(*m.span(), "assign") for m in assigned]
        begun = dict(m.span(2) for m in assigned)
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    if b"0" * 24 in text.encode("utf-8", "replace").translate(_HEX_BYTES):
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(name in low for name in SENSITIVE_NAMES) or "key" in low:
        found += [(*span, "literal") for span in assigned_secrets(text, begun)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))


def find_secrets(text: Column) -> Column:
    """Array of (kind, start, end) structs for a text column; empty for null and empty texts."""

    def scan(batch: pa.Array) -> pa.Array:
        rows = [[{"kind": k, "start": a, "end": b} for a, b, k in secret_spans(text)] if text else [] for text in batch.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, f"array<struct<{SPAN.replace(' ', ':').replace(',:', ',')}>>")(text)


def redacted(text: str) -> str:
    """The text with each secret replaced by ``[secret]``; overlapping spans count as one."""
    out, at = [], 0
    for start, end, _ in secret_spans(text):
        if start >= at:
            out += (text[at:start], "[secret]")
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(text: Column) -> Column:
    """A text column without its secrets; null stays null."""
    return F.arrow_udf(lambda batch: pa.array([x and redacted(x) for x in batch.to_pylist()], pa.string()), "string")(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark, base_dir: str) -> DataFrame:
    """Every document's secrets: counts by pattern, a digest of those, and all spans."""
    found = read_table(spark, base_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS[:3]),
        F.sha2(_joined(F.filter("spans", lambda s: s["kind"] != "literal")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"))
