"""The documents that match each item's words best, found through treaps over a grid of terms and documents.

Documents are dealt into ranges.  For each range, a term's impact on a
document is a point in a grid: terms are its rows, documents its columns.  The
grid is halved both ways again and again, and each quarter that isn't empty
keeps the largest impact in it.  A search walks down the rows of all its terms
at once.  Their maxima add up to a bound on the score of any document among
the columns reached so far, so the most promising columns are opened first and
hopeless ones never.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.texts import Words, text_slices
from revlens.sources.staging import stage_table

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BETWEEN = ~np.isin(np.arange(256), [*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)])
#: A range of documents is closed once it has this many points or documents.
_MOST_POINTS, _MOST_DOCUMENTS = 1 << 20, 1 << 13
#: Item terms that are searched for in one pass over the treaps.
MOST_TERMS = 1 << 20
#: Column ranges opened at once.
_OPENED = 64
_BITS_SET = np.array([bin(x).count("1") for x in range(16)], np.int64)
_PARTS = {"docs": np.int64, "terms": np.uint64, "holders": np.int32, "quarters": np.uint8, "drops": np.int32}
_TREAP = ", ".join(f"{name} binary" for name in _PARTS) + ", top int"


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct terms: their hashes, rows and counts; and all texts' lengths in terms."""
    words = Words(column, _BETWEEN)
    sizes = np.diff(words.row)
    distinct, which = np.unique(words.hash, return_inverse=True)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    points, times = np.unique(which * max(len(sizes), 1) + owner, return_counts=True)
    return distinct[points // max(len(sizes), 1)], points % max(len(sizes), 1), times, sizes


def _spread_bits(x: np.ndarray) -> np.ndarray:
    """Puts a zero before each bit of numbers below 2^31."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def _treap(docs: np.ndarray, hashes: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> dict:
    """The grid's quarters from the whole grid down to its points, level by level.

    A quarter is four bits that tell which of its own quarters have points;
    its largest impact is kept as the difference from that of the quarter
    around it.
    """
    terms, rows, holders = np.unique(hashes, return_inverse=True, return_counts=True)
    places = (_spread_bits(rows) << np.uint64(1)) | _spread_bits(columns)
    order = np.argsort(places)
    places, tops = places[order], impacts[order]
    quarters, drops = [], []
    for _ in range(_depth(len(terms), len(docs))):
        around = places >> np.uint64(2)
        first = np.flatnonzero(np.append(True, around[1:] != around[:-1]))
        above = np.maximum.reduceat(tops, first)
        drops.append(np.repeat(above, np.diff(np.append(first, len(tops)))) - tops)
        quarters.append(np.bitwise_or.reduceat(np.left_shift(1, (places & np.uint64(3)).astype(np.int64)), first))
        places, tops = around[first], above
    whole = [np.concatenate(x[::-1]) if x else np.zeros(0, np.int64) for x in (quarters, drops)]
    parts = {"docs": docs, "terms": terms, "holders": holders, "quarters": whole[0], "drops": whole[1]}
    return {name: _packed(values.astype(_PARTS[name])) for name, values in parts.items()} | {"top": int(tops[0])}


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers after their size in bytes; Spark then has little to hold and to copy."""
    return values.nbytes.to_bytes(8, "little") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def _unpacked(batch: pa.RecordBatch, name: str, row: int) -> np.ndarray:
    packed = batch.column(name)[row].as_py()
    return np.frombuffer(pa.decompress(packed[8:], int.from_bytes(packed[:8], "little"), "zstd"), _PARTS[name])


def _depth(terms: int, docs: int) -> int:
    return max(terms - 1, docs - 1).bit_length()


def _size_batches(batches):
    for part in text_slices(batches):
        sizes = np.diff(Words(part.column("text"), _BETWEEN).row)
        yield pa.RecordBatch.from_arrays([pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())])], ["documents", "terms"])


def _treap_batches(batches, documents: int, all_terms: int):
    held, points, docs = [], 0, 0

    def close():
        ids, hashes, columns, impacts = (np.concatenate(x) for x in zip(*held))
        return pa.RecordBatch.from_pylist([_treap(ids, hashes, columns, impacts)], pa.schema([*((name, pa.binary()) for name in _PARTS), ("top", pa.int32())]))

    for part in text_slices(batches):
        hashes, owner, times, sizes = _terms(part.column("text"))
        length = 10 + 90 * sizes * documents // all_terms
        impacts = 1_000_000_000 * times // (1000 * times + 8 * length[owner])
        ids = part.column("doc_id").to_numpy()
        if len(hashes):
            held.append((ids, hashes, owner + docs, impacts))
            points, docs = points + len(hashes), docs + len(ids)
        if points > _MOST_POINTS or docs > _MOST_DOCUMENTS:
            yield close()
            held, points, docs = [], 0, 0
    if held:
        yield close()


@dataclass
class Index:
    """One row per range of documents, and the number of documents that have a term."""

    treaps: DataFrame
    documents: int


def build_index(docs: DataFrame) -> Index:
    """Treaps over all terms of all rows with a ``doc_id`` (long) and a ``text``.

    An impact is (10^9 tf) div (1000 tf + 8 m), where tf counts the term in the
    document and m = 10 + (90 n N) div L follows from the document's length n in
    terms, the number N of documents with terms and the sum L of their lengths.
    Rows with a null ``doc_id`` take no part.  The index lies in the shared
    folder and takes about as much room as the texts.
    """
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sizes = texts.select("text").mapInArrow(_size_batches, "documents long, terms long")
    documents, terms = sizes.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()
    treaps = texts.mapInArrow(lambda b: _treap_batches(b, documents, terms), _TREAP)
    return Index(stage_table(treaps, label="search-treaps"), documents)


class _Grid:
    """A stored treap, opened for searching."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.docs, self.terms, quarters, drops = (_unpacked(batch, name, row) for name in ("docs", "terms", "quarters", "drops"))
        self.depth = _depth(len(self.terms), len(self.docs))
        inside = _BITS_SET[quarters]
        # Quarters follow each other level by level, so a quarter's parts start after the whole grid and all parts before.
        self.first = np.append(1 + np.cumsum(inside) - inside, 0)
        self.quarters = np.append(quarters, 0).astype(np.int64)
        self.tops = np.empty(len(drops) + 2, np.int64)
        self.tops[0], self.tops[-1] = batch.column("top")[row].as_py(), 0
        begin, end = 0, 1
        for _ in range(self.depth):
            parts = inside[begin:end]
            after = end + int(parts.sum())
            self.tops[end:after] = np.repeat(self.tops[begin:end], parts) - drops[end - 1 : after - 1]
            begin, end = end, after

    def best(self, terms: np.ndarray, weights: np.ndarray, most: int, found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """``found`` (scores and document ids) with this range's documents, as far as they are among the ``most`` best."""
        rows = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        here = (self.terms[rows] == terms) & (weights > 0)
        rows, weights = rows[here], weights[here]
        nowhere = len(self.tops) - 1
        cells = np.zeros((1, len(rows)), np.int64)
        column, level, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, (weights * self.tops[0]).sum())
        while True:
            least = found[0][-1] if len(found[0]) == most else 1
            open_ = bound >= least
            if not open_.all():
                cells, column, level, bound = cells[open_], column[open_], level[open_], bound[open_]
            done = level == self.depth
            if done.any():
                found = _ranked(np.append(found[0], bound[done]), np.append(found[1], self.docs[column[done]]), most)
                cells, column, level, bound = cells[~done], column[~done], level[~done], bound[~done]
                continue
            if not len(bound):
                return found
            if len(bound) > _OPENED:
                order = np.argpartition(-bound, _OPENED)
                cells, column, level, bound = cells[order], column[order], level[order], bound[order]
            now = cells[:_OPENED]
            half = (rows[None, :] >> (self.depth - 1 - level[:_OPENED, None])) & 1
            quarters, first = self._inner(now)
            parts = []
            for side in (0, 1):
                wanted = 2 * half + side
                below = _BITS_SET[quarters & ((1 << wanted) - 1)]
                parts.append(np.where((quarters >> wanted) & 1 == 1, first + below, nowhere))
            opened = np.concatenate(parts)
            cells = np.concatenate([cells[_OPENED:], opened])
            column = np.concatenate([column[_OPENED:], 2 * column[:_OPENED], 2 * column[:_OPENED] + 1])
            level = np.concatenate([level[_OPENED:], level[:_OPENED] + 1, level[:_OPENED] + 1])
            bound = np.concatenate([bound[_OPENED:], self.tops[opened] @ weights])

    def _inner(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = np.minimum(cells, len(self.quarters) - 1)
        return self.quarters[known], self.first[known]


def _ranked(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:most]
    return scores[order], ids[order]


def _holder_batches(batches, wanted: np.ndarray):
    """In how many documents of each range the wanted terms stand."""
    for batch in batches:
        for row in range(batch.num_rows):
            hashes, counts = _unpacked(batch, "terms", row).view(np.int64), _unpacked(batch, "holders", row)
            here = np.isin(hashes, wanted, assume_unique=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes[here]), pa.array(counts[here].astype(np.int64))], ["term", "df"])


def _search_batches(batches, items: list[tuple], most: int):
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items)
    for batch in batches:
        for k in range(batch.num_rows):
            grid = _Grid(batch, k)
            found = [grid.best(terms, weights, most, f) for (_, terms, weights), f in zip(items, found)]
    for (item, _, _), (scores, ids) in zip(items, found):
        yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])


def _item_batches(batches):
    for part in text_slices(batches):
        hashes, owner, _, _ = _terms(part.column("text"))
        yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["item_id", "term"])


def search(index: Index, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``items`` needs ``item_id`` and ``text``; rows that share an ``item_id``
    are one item with the terms of all.  A score is the sum of the impacts of
    the item's distinct terms, each times floor(1000 ln((2N + 2) / (2 df + 1)))
    for the df of N documents that have it.  Documents that score 0 are left
    out, and of equal ones the smaller ``doc_id`` comes first.

    Terms go to all tasks, at most about ``MOST_TERMS`` at once; larger tables
    of items are searched for in several passes over the treaps.  A task passes
    on no more than ``most`` documents for each item.
    """
    terms = items.select(F.col("item_id").cast("long").alias("item_id"), "text").mapInArrow(_item_batches, "item_id long, term long")
    terms = stage_table(terms.distinct(), label="item-terms")
    passes = -(-terms.count() // MOST_TERMS)
    context, hits = items.sparkSession.sparkContext, None
    for k in range(max(passes, 1)):
        now = terms.where(F.pmod(F.xxhash64("item_id"), F.lit(max(passes, 1))) == k).orderBy("item_id", "term").toArrow()
        hashes = now.column("term").to_numpy()
        wanted = context.broadcast(np.unique(hashes))
        counts = index.treaps.select("terms", "holders").mapInArrow(lambda b, wanted=wanted: _holder_batches(b, wanted.value), "term long, df long")
        weight = F.floor(1000 * F.log((2.0 * index.documents + 2) / (2 * F.col("df") + 1)))
        weights = dict(counts.groupBy("term").agg(F.sum("df").alias("df")).select("term", weight).toLocalIterator())
        chosen = context.broadcast(_items(now.column("item_id").to_pylist(), hashes, np.array([weights.get(h, 0) for h in hashes.tolist()], np.int64)))
        best = index.treaps.drop("holders").mapInArrow(lambda b, chosen=chosen: _search_batches(b, chosen.value, most), "item_id long, doc_id long, score long")
        place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
        best = best.withColumn("rank", place).where(F.col("rank") <= most)
        best = stage_table(best.select("item_id", "rank", "doc_id", "score"), label="search-hits")
        hits = best if hits is None else hits.union(best)
    return hits


def _items(ids: list, hashes: np.ndarray, weights: np.ndarray) -> list[tuple]:
    """Each item with its terms that some document has, from rows sorted by item."""
    cuts = [k for k in range(len(ids)) if k == 0 or ids[k] != ids[k - 1]] + [len(ids)]
    return [(ids[a], hashes[a:b].view(np.uint64)[weights[a:b] > 0], weights[a:b][weights[a:b] > 0]) for a, b in zip(cuts[:-1], cuts[1:])]
