"""Secrets in texts: known patterns, and random-looking strings by sliding-window entropy."""

import re
from bisect import bisect_right
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Known patterns: kind, pattern, the group whose length counts, its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
#: Character classes of random strings: kind, candidates, window, least bits per character in a window.
#: Random letters of smaller alphabets repeat more often, so each class has its own least bits.
CLASSES = [
    ("random_hex", re.compile(r"(?<![0-9A-Za-z])(?:[0-9a-f]{24,}|[0-9A-F]{24,})(?![0-9A-Za-z])"), 20, 2.9),
    ("random_lower", re.compile(r"(?<![0-9A-Za-z])(?=[0-9a-f]*[g-z])[a-z0-9]{24,}(?![0-9A-Za-z])"), 24, 3.45),
    ("random_upper", re.compile(r"(?<![0-9A-Za-z])(?=[0-9A-F]*[G-Z])[A-Z0-9]{24,}(?![0-9A-Za-z])"), 24, 3.4),
    ("random_base64", re.compile(r"[A-Za-z0-9+/_=-]{24,}"), 24, 4.0),
]
#: Strings that look random but are no secrets.
ALLOWED = re.compile(
    r"[0-9]+|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"  # numbers, UUIDs
    r"|[^0-9]*|[a-z]+([/_-][a-z0-9]{1,12})+"  # without digits, or words as in a path or name
)
#: Alphabets and placeholders, with the letters and digits around them; what stands beside such a part is judged by itself.
PLACEHOLDERS = re.compile(r"(?<![0-9A-Za-z])[0-9A-Za-z]*(?:0123456789|abcdefghijkl|ABCDEFGHIJKL|(?i:example|sample|placeholder|dummy))[0-9A-Za-z]*[/_=+-]*")
#: Parts of names and paths: words in lower case or with a capital, and whole numbers.  Random strings hardly have any.
WORDS = re.compile(r"[A-Z]?[a-z]{3,}|(?<![0-9A-Za-z])[0-9]+(?![0-9A-Za-z])")
MOST_WORDS = 0.5
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
KINDS = [kind for kind, *_ in PATTERNS + CLASSES]


def random_stretches(text: str, window: int, least: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows with at least ``least`` bits of entropy per character.

    The sum of n log n over character counts is kept up to date as one
    character enters and one leaves, so each step costs the same.
    """
    term = [0.0] + [n * np.log2(n) for n in range(1, window + 1)]
    counts, total, found = dict.fromkeys(text, 0), 0.0, []
    for i, c in enumerate(text):
        total += term[counts[c] + 1] - term[counts[c]]
        counts[c] += 1
        if i >= window - 1:
            if np.log2(window) - total / window >= least:
                if found and i - window + 1 <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((i - window + 1, i + 1))
            gone = text[i - window + 1]
            counts[gone] -= 1
            total -= term[counts[gone] + 1] - term[counts[gone]]
    return found


def _judged_parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """The parts of a candidate between placeholders, without those on the allow-list."""
    cuts = [start]
    for m in PLACEHOLDERS.finditer(text, start, end):
        cuts += [cuts[-1] + len(text[cuts[-1] : m.start()].rstrip("/_=+-")), m.end()]
    cuts.append(end)
    return [(a, b) for a, b in zip(cuts[::2], cuts[1::2]) if b > a and not ALLOWED.fullmatch(text, a, b)]


def _reads_like_a_name(kind: str, text: str) -> bool:
    """Whether a random-looking stretch is a name or path: half of it words, or in lower case with one number at most."""
    if kind == "random_lower":
        return len(re.findall("[0-9]+", text)) < 2
    return kind == "random_base64" and sum(len(w) for w in WORDS.findall(text)) >= MOST_WORDS * len(text)


def _covering(spans: list[tuple[str, int, int]]):
    """A test whether one of ``spans`` covers a stretch; each takes the time of one binary search."""
    by_start = sorted((a, b) for _, a, b in spans)
    starts, reach = [a for a, _ in by_start], list(accumulate((b for _, b in by_start), max))

    def covered(a: int, b: int) -> bool:
        before = bisect_right(starts, a)
        return before > 0 and reach[before - 1] >= b

    return covered


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end) in ``text`` by start, then kind; ends are exclusive.

    A random-looking stretch is left out if the allow-list has its whole
    string, if it reads like a name or path, or if a known pattern or an
    earlier class covers it already.
    """
    spans = [(kind, *m.span()) for kind, pattern, group, least in PATTERNS for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    for kind, pattern, window, least in CLASSES:
        covered = _covering(spans)
        for m in pattern.finditer(text):
            for first, last in _judged_parts(text, *m.span()):
                found = [(first + a, first + b) for a, b in random_stretches(text[first:last], window, least)]
                spans += [(kind, a, b) for a, b in found if not covered(a, b) and not _reads_like_a_name(kind, text[a:b])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _spans(texts: pa.Array) -> pa.Array:
    rows = ([{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t.as_py() or "")] for t in texts)
    return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``, an array of (kind, start, end) in code points, to ``docs``.

    Reads ``text`` whole; null and empty texts have no secrets.  Kinds are
    ``assign`` (a value given to a password or key), ``access`` (access key
    ids), ``hex`` (long hexadecimal strings), ``random_hex``,
    ``random_lower``, ``random_upper`` and ``random_base64`` (strings of high
    entropy that no pattern covers, by the characters they are made of).
    """
    return docs.withColumn("secrets", F.arrow_udf(_spans, SPANS)(F.col("text")))


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by known kind and all spans as ``kind:start:end`` text, for comparing two scans."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(*kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    known = [kind for kind, *_ in PATTERNS]
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in known]
    return found.select("doc_id", *counts, F.sha2(listed(of_kind(*known)), 256).alias("base_sha256"), listed("secrets").alias("spans"))
