"""Benchmark passages in documents, found by q-gram counts and confirmed by banded alignment.

Texts are compared by their letters and digits alone, in lower case, so that
spacing and punctuation don't matter.  A passage of n letters that was changed
in at most e places still shares n + 1 - q - q * e of its q-grams with the
original, and all of them lie on neighbouring diagonals.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.texts import Words, mix, text_slices
from revlens.llm.toxicity import NOT_LETTERS

Q = 8
FOUND = T.ArrayType(T.StructType([T.StructField("item_id", T.LongType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("edits", T.IntegerType())]))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TABLE_BITS = np.uint64(22)


def _letters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The compared bytes and where they stand."""
    place = np.flatnonzero(~NOT_LETTERS[data])
    return _LOWER[data[place]], place


def _grams(letters: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as one number."""
    grams = letters.astype(np.uint64)
    for n in (1, 2, 4):
        grams = grams[:-n] | (grams[n:] << np.uint64(8 * n)) if len(grams) > n else grams[:0]
    return grams


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> (np.uint64(64) - _TABLE_BITS)


@dataclass
class PassageIndex:
    """Q-grams of a block of benchmark items, sorted, with the item and place of each."""

    items: list[tuple[int, bytes, int]]  # id, letters, edit budget
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: hashes of short items, sorted, with their ids

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_rate: float, least_letters: int) -> "PassageIndex":
        items, grams, short = [], [], {}
        for item_id, text in rows:
            letters = _letters(np.frombuffer(text.encode(), np.uint8))[0]
            if 0 < len(letters) < max(least_letters, Q):
                words = Words(pa.array([text]), NOT_LETTERS).hash
                short.setdefault(len(words), []).append((_run_hashes(words, len(words))[0], item_id))
            elif len(letters):
                items.append((item_id, letters.tobytes(), min(int(edit_rate * len(letters)), (len(letters) - Q) // Q)))
                grams.append(_grams(letters))
        every = np.concatenate([*grams, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        sizes = [len(g) for g in grams]
        return cls(items, every[order], np.repeat(np.arange(len(items)), sizes)[order], np.concatenate([*map(np.arange, sizes), np.zeros(0, int)])[order], {n: tuple(np.array(x) for x in zip(*sorted(found))) for n, found in short.items()})

    def table(self) -> np.ndarray:
        """Marks the slots of all q-grams, to pass over most of a text quickly."""
        marked = np.zeros(1 << int(_TABLE_BITS), bool)
        marked[_slots(self.grams)] = True
        return marked


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all ``n`` words in a row."""
    runs = words[: max(len(words) - n + 1, 0)]
    for k in range(1, n):
        runs = mix(runs * np.uint64(3) + words[k : k + len(runs)])
    return runs


def _short_finds(column: pa.Array, index: PassageIndex):
    """(row, item id, first byte, byte after the last) of short items that stand in a text word for word."""
    if not index.short:
        return
    words = Words(column, NOT_LETTERS)
    for n, (hashes, ids) in index.short.items():
        runs = _run_hashes(words.hash, n)
        first, last = np.searchsorted(hashes, runs), np.searchsorted(hashes, runs, side="right")
        for k in np.flatnonzero(last > first).tolist():
            row = int(np.searchsorted(words.row, k, side="right")) - 1
            if k + n <= words.row[row + 1]:
                for item in ids[first[k] : last[k]].tolist():
                    yield row, item, int(words.start[k]), int(words.end[k + n - 1])


def _best_apart(finds: list[dict]) -> list[dict]:
    """Of finds of one item that overlap, only the one with the fewest edits."""
    kept = []
    for find in sorted(finds, key=lambda f: (f["item_id"], f["start"], f["edits"])):
        if not kept or find["item_id"] != kept[-1]["item_id"] or find["start"] >= kept[-1]["end"]:
            kept.append(find)
        elif find["edits"] < kept[-1]["edits"]:
            kept[-1] = find
    return kept


def banded_alignment(item: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into some part of ``text``, with that part's start and end.

    The part may start in the first ``band`` places of ``text``; only
    diagonals within ``band`` of those are filled in.
    """
    width, steps = 2 * band + 1, np.arange(2 * band + 1)
    far = len(item) + len(text) + 1
    cost = np.zeros(width, np.int64)  # of ending at text place i - band + k after i letters of the item, start open
    start = np.maximum(steps - band, 0)
    padded = np.concatenate([np.zeros(band, np.int64) - 1, text.astype(np.int64), np.zeros(width + len(item), np.int64) - 1])
    for i, letter in enumerate(item.tolist()):
        along = cost + (padded[i : i + width] != letter)
        above = np.append(cost[1:], far) + 1
        start = np.where(above < along, np.append(start[1:], 0), start)
        cost = np.minimum(along, above)
        packed = np.minimum.accumulate(((cost - steps) << 32) + start)  # letters skipped in the text
        cost, start = (packed >> 32) + steps, packed & 0xFFFFFFFF
    best = int(cost.argmin())
    return int(cost[best]), int(start[best]), min(len(text), max(0, len(item) + best - band))


def _candidates(grams: np.ndarray, index: PassageIndex, table: np.ndarray) -> np.ndarray:
    """(item, first diagonal) of the bands that share enough q-grams with an item."""
    if not len(index.grams):
        return np.zeros((0, 2), int)
    at = np.flatnonzero(table[_slots(grams)])
    first, last = np.searchsorted(index.grams, grams[at]), np.searchsorted(index.grams, grams[at], side="right")
    times = last - first
    entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    item = index.item[entry]
    letters, budget = (np.array([x[k] if k == 2 else len(x[k]) for x in index.items]) for k in (1, 2))
    diagonal = np.repeat(at, times) - index.place[entry] + letters[item]  # never negative
    half = budget + 1
    band = diagonal // half[item]
    # Each band is two halves wide and overlaps the next by one, so every run of budget + 1 diagonals lies within one.
    key = np.concatenate([item * (1 << 40) + band, item * (1 << 40) + np.maximum(band - 1, 0)])
    key, shared = np.unique(key, return_counts=True)
    item, band = key >> 40, key & ((1 << 40) - 1)
    enough = shared >= np.maximum(1, letters[item] + 1 - Q - Q * budget[item])
    return np.stack([item[enough], band[enough] * half[item[enough]] - letters[item[enough]]], axis=1)


def _find(column: pa.Array, index: PassageIndex, table: np.ndarray) -> pa.Array:
    out = []
    for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])]):
        texts = part.column("text").cast(pa.large_string()).fill_null("")
        raw = [np.frombuffer(t.as_buffer(), np.uint8) if len(t.as_buffer()) else np.zeros(0, np.uint8) for t in texts]
        data = np.concatenate([*raw, np.zeros(0, np.uint8)])
        bounds = np.cumsum([0, *map(len, raw)])
        letters, place = _letters(data)
        rows = np.searchsorted(place, bounds)
        found: list[list[dict]] = [[] for _ in raw]

        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte

        def add(row: int, item_id: int, first: int, after: int, edits: int):
            start, end = (int(points[x] - points[bounds[row]]) for x in (first, after))
            found[row].append({"item_id": item_id, "start": start, "end": end, "edits": edits})

        for row, item_id, first, after in _short_finds(texts, index):
            add(row, item_id, first, after, 0)
        for item, diagonal in _candidates(_grams(letters), index, table).tolist():
            item_id, wanted, budget = index.items[item]
            band = 2 * (budget + 1)
            low, high = max(0, diagonal - budget), max(0, diagonal + band + len(wanted) + budget)
            for row in range(max(0, int(np.searchsorted(rows, low, side="right")) - 1), len(raw)):
                if rows[row] >= high:
                    break
                a, b = max(low, rows[row]), min(high, rows[row + 1])
                if b - a < len(wanted) - budget:
                    continue
                exact = letters[a:b].tobytes().find(wanted)
                edits, start, end = (0, exact, exact + len(wanted)) if exact >= 0 else banded_alignment(np.frombuffer(wanted, np.uint8), letters[a:b], band + 2 * budget)
                if edits <= budget and end > start:
                    add(row, item_id, int(place[a + start]), int(place[a + end - 1]) + 1, edits)
        out += map(_best_apart, found)
    return pa.array(out, pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("edits", pa.int32())])))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08, least_letters: int = 20, block_bytes: int = 2 << 20) -> DataFrame:
    """Where documents contain benchmark items, exactly or with few changes.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id``
    (long) and ``text``; other columns are ignored.  Returns a row for each
    passage found: ``doc_id``, ``item_id``, ``start``, ``end`` (code points)
    and ``edits`` (changed letters, at most ``edit_rate`` of the item's).

    Null and empty texts contain nothing.  Items with fewer than
    ``least_letters`` letters and digits (in UTF-8 bytes) are found only as whole words without
    any change.  Of finds of one item that overlap, the closest counts.  The benchmark is sent to the tasks in blocks of about
    ``block_bytes``; each block is held against all documents.
    """
    texts, out = docs.select("doc_id", "text"), None
    for find in _finders(benchmark, edit_rate, least_letters, block_bytes):
        found = texts.select("doc_id", F.explode(find(F.col("text"))).alias("found")).select("doc_id", "found.*")
        out = found if out is None else out.union(found)
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.08, least_letters: int = 20, block_bytes: int = 2 << 20) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, exactly or with few changes; null texts stay.

    Items with fewer than ``least_letters`` letters and digits stand in many
    texts by chance, so they don't make a text a leak.
    """
    letters = F.octet_length(F.regexp_replace("text", "[^0-9A-Za-z\\x{80}-\\x{10FFFF}]", ""))
    for find in _finders(benchmark.where(letters >= least_letters), edit_rate, 0, block_bytes):
        docs = docs.where(F.size(find(F.col("text"))) == 0)
    return docs


def _finders(benchmark: DataFrame, edit_rate: float, least_letters: int, block_bytes: int) -> list:
    """One column function per block of the benchmark; each lists the passages in a text."""
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = 1 + int(items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // block_bytes
    finders = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = PassageIndex.build([tuple(r) for r in rows], edit_rate, least_letters)
        finders.append(_finder(benchmark.sparkSession.sparkContext.broadcast(index)))
    return finders


def _finder(index):
    tables = []

    def find(column: pa.Array) -> pa.Array:
        if not tables:
            tables.append(index.value.table())
        return _find(column, index.value, tables[0])

    return F.arrow_udf(find, FOUND)
