"""Passages that several documents share, removed from all but the first.

Running text has no line breaks to go by, so any ``least_words`` words in a row
count as a line.  Documents that share a line are paired, each with the first
document that has it.  Patience diff aligns the lines of a pair: lines that
occur once on either side and come in the same order form the backbone, and
what is left is aligned by itself, so passages may also repeat or change their
order.  The aligned blocks are the repeated passages of the later document.

To move only few lines, each is first known by the smallest hash among its
shorter runs of words, which equal lines have in common and neighbours mostly
share; lines whose smallest hash no other document has can't be shared.
"""

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.membership import split_members
from revlens.llm.texts import Words, mix, text_slices
from revlens.sources.staging import stage_table

LEAST_WORDS = 20
#: Documents that keep less than this share of their letters are dropped.
LEAST_LEFT = 0.25
#: Marks for the smallest hashes that several documents have: so many bits for each, and at most 128 MB.
_BITS_EACH, _MOST_BITS = 16, 1 << 30
#: Spark's setting for deleting shuffle files at the end of each query.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PASSAGES = "array<struct<start: int, end: int, source: long>>"


def _stage(table: DataFrame, label: str) -> DataFrame:
    """Stage ``table`` and delete the shuffle files behind it at once.

    By default they stay until the driver's garbage collector finds their plan
    unused, which a large heap puts off while the disks fill up.
    """
    conf = table.sparkSession.conf
    before = conf.get(_CLEAN_UP, "false")
    conf.set(_CLEAN_UP, "true")
    try:
        return stage_table(table, label=label)
    finally:
        conf.set(_CLEAN_UP, before)


def _over_runs(values: np.ndarray, n: int, combine) -> np.ndarray:
    """``combine`` over every ``n`` values in a row, by doubling; the last two parts may overlap."""
    size = 1
    while size < n:
        step = min(size, n - size)
        values = combine(values[:-step], values[step:]) if len(values) > step else values[:0]
        size += step
    return values


def _run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    return _over_runs(words, n, lambda a, b: mix(a * np.uint64(3) + b))


def _lines(words: Words, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all lines that lie within one row, and the smallest hash in each."""
    short = max(1, 2 * least_words // 5)
    smallest = _over_runs(_run_hashes(words.hash, short), least_words - short + 1, np.minimum)
    owner = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    first = np.flatnonzero(owner[: len(smallest)] == owner[len(owner) - len(smallest) :])
    return first, smallest[first]


def _smallest_batches(batches, least_words: int):
    for part in text_slices(batches):
        words = Words(part.column("text"))
        first, smallest = _lines(words, least_words)
        ids = part.column("doc_id").to_numpy()[np.searchsorted(words.row, first, side="right") - 1]
        new = np.ones(len(first), bool)
        new[1:] = (smallest[1:] != smallest[:-1]) | (ids[1:] != ids[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(smallest[new].view(np.int64)), pa.array(ids[new])], ["smallest", "doc_id"])


def _shared_marks(texts: DataFrame, least_words: int) -> np.ndarray:
    """A bitmap of the smallest hashes that several documents have; others may share their bits."""
    hashes = texts.mapInArrow(lambda b: _smallest_batches(b, least_words), "smallest long, doc_id long")
    shared = hashes.groupBy("smallest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    shared = _stage(shared.select("smallest"), "shared-hashes")
    bits = min(_MOST_BITS, 1 << max(15, (_BITS_EACH * shared.count()).bit_length()))
    slot = F.col("smallest").bitwiseAND(F.lit(bits - 1)) + 1  # the bitmap functions count from 1
    rows = shared.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("marks"))
    marks = np.zeros((bits >> 15, 4096), np.uint8)
    for bucket, marked in rows.toLocalIterator():
        marks[bucket - 1] = np.frombuffer(marked, np.uint8)
    return marks.reshape(-1)


def _line_batches(batches, least_words: int, marks: np.ndarray):
    """Each document's lines that may be shared: their hashes, and in runs (first word, number of lines) where they begin."""
    for part in text_slices(batches):
        words = Words(part.column("text"))
        first, smallest = _lines(words, least_words)
        slot = smallest & np.uint64(8 * len(marks) - 1)
        first = first[(marks[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1]
        hashes = _run_hashes(words.hash, least_words)[first]
        rows = np.searchsorted(first, words.row)
        place = first - np.repeat(words.row[:-1], np.diff(rows))
        new = np.append(True, np.diff(first) != 1)[: len(first)]
        new[rows[:-1][rows[:-1] < len(first)]] = True
        run = np.flatnonzero(new)
        sizes, runs = np.diff(np.append(run, len(first))), np.searchsorted(run, rows)
        lists = [pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(x)) for at, x in ((rows, hashes.view(np.int64)), (runs, place[run].astype(np.int32)), (runs, sizes.astype(np.int32)))]
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("version"), *lists], ["doc_id", "version", "hashes", "starts", "sizes"]).filter(pa.array(np.diff(rows) > 0))


def _cover(places: list[int], least_words: int):
    """Which of the (sorted) places of lines are enough to cover all words of all lines."""
    k = 0
    while k < len(places):
        yield k
        k = max(k + 1, bisect_left(places, places[k] + least_words + 1) - 1)


def _cover_batches(batches, least_words: int):
    """Lines that an earlier document has, as few as cover all words that such lines have."""
    for batch in batches:
        ids, versions, places, hashes = [], [], [], []
        for doc_id, version, lines, starts, sizes, own in zip(*(batch.column(c) for c in ("doc_id", "version", "hashes", "starts", "sizes", "own"))):
            lines, starts, sizes = (x.values.to_numpy() for x in (lines, starts, sizes))
            at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(len(lines))
            if own.is_valid:
                later = ~np.isin(lines, own.values.to_numpy())
                at, lines = at[later], lines[later]
            chosen = list(_cover(at.tolist(), least_words))
            ids += [doc_id.as_py()] * len(chosen)
            versions += [version.as_py()] * len(chosen)
            places.append(at[chosen])
            hashes.append(lines[chosen])
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(versions), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes))], ["doc_id", "version", "place", "hash"])


def _rising(values: list[int]) -> list[int]:
    """Where the longest strictly rising chain of ``values`` stands."""
    if all(a < b for a, b in zip(values, values[1:])):
        return list(range(len(values)))
    tops, piles, before = [], [], []
    for k, value in enumerate(values):
        pile = bisect_left(tops, value)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [value], [k]
    chain, k = [], piles[-1]
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def align(places: list[int], lines: list[int], least_words: int) -> list[tuple[int, int]]:
    """Blocks of words that a document shares with an earlier one, by patience diff.

    ``places`` (rising) are the first words of the shared lines, ``lines`` their
    numbers in the earlier document.  The longest chain of lines that keep their
    order there, each standing once, is the backbone; lines beside it form
    blocks as far as they follow each other.
    """
    times: dict[int, int] = {}
    for line in lines:
        times[line] = times.get(line, 0) + 1
    once = [k for k, line in enumerate(lines) if times[line] == 1]
    backbone = {once[k] for k in _rising([lines[k] for k in once])} if once else set()
    blocks = []
    for part in (sorted(backbone), [k for k in range(len(lines)) if k not in backbone]):
        last = None
        for k in part:
            if last is not None and lines[k] > lines[last] and places[k] <= blocks[-1][1]:
                blocks[-1] = (blocks[-1][0], places[k] + least_words)
            else:
                blocks.append((places[k], places[k] + least_words))
            last = k
    return blocks


def _passage_batches(batches, least_words: int):
    """Aligns each document with all earlier ones that it shares lines with."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source", pa.int64())]))
    for batch in (b.slice(k, 128) for b in batches for k in range(0, b.num_rows, 128)):  # few at a time, since lines become objects
        found, words = [], []
        for shared in batch.column("shared").to_pylist():
            by_source: dict[int, list] = {}
            for line in sorted(shared, key=lambda x: x["place"]):
                by_source.setdefault(line["source"], []).append(line)
            blocks = sorted((*block, source) for source, own in by_source.items() for block in align([x["place"] for x in own], [x["line"] for x in own], least_words))
            found.append([{"start": a, "end": b, "source": source} for a, b, source in blocks])
            done = count = 0
            for a, b, _ in blocks:
                count, done = count + max(0, b - max(a, done)), max(done, b)
            words.append(count)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(found, kind), pa.array(words, pa.int64())], ["doc_id", "version", "passages", "words"])


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """All runs of at least ``least_words`` words that stand in an earlier document too.

    ``docs`` needs ``doc_id`` (long) and ``text``; earlier means a smaller
    ``doc_id``.  Returns a row for each document with such passages:
    ``doc_id``, ``passages`` (their first words, from 0, the words after their
    last, and the ``source``, an earlier document that has them; passages from
    different sources may overlap) and ``words`` (how many words they have).  Words are parted by
    white space and compared without regard to ASCII case.  Null and empty
    texts and rows with a null ``doc_id`` take no part.  Equal rows are one
    document; texts that share a ``doc_id`` don't repeat each other, and each
    has its own row.

    A document is paired only with the first one that has a line, so a passage
    in very many documents makes one pair for each of them.
    """
    return _text_passages(docs, least_words).drop("version")


def _text_passages(docs: DataFrame, least_words: int) -> DataFrame:
    """``repeated_passages`` with the ``version`` of each text, which tells texts of one ``doc_id`` apart."""
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("version"))
    marks = docs.sparkSession.sparkContext.broadcast(_shared_marks(texts, least_words))
    lines = texts.mapInArrow(lambda b: _line_batches(b, least_words, marks.value), "doc_id long, version long, hashes array<long>, starts array<int>, sizes array<int>")
    lines = stage_table(lines, label="lines")
    first = lines.select("doc_id", F.posexplode("hashes").alias("line", "hash")).groupBy("hash").agg(F.min("doc_id").alias("source"), F.min_by("line", "doc_id").alias("line"))
    first = _stage(first, "first-lines")
    own = first.groupBy(F.col("source").alias("doc_id")).agg(F.collect_list("hash").alias("own"))
    later = lines.join(own, "doc_id", "left").select("doc_id", "version", "hashes", "starts", "sizes", "own")
    later = later.mapInArrow(lambda b: _cover_batches(b, least_words), "doc_id long, version long, place int, hash long")
    pairs = later.join(first, "hash").groupBy("doc_id", "version").agg(F.collect_set(F.struct("place", "source", "line")).alias("shared"))
    return pairs.mapInArrow(lambda b: _passage_batches(b, least_words), f"doc_id long, version long, passages {PASSAGES}, words long")


def _without_passages(column: pa.Array, gone: pa.Array) -> pa.Array:
    out = []
    for part in text_slices([pa.RecordBatch.from_arrays([column, gone], ["text", "gone"])]):
        words = Words(part.column("text"))
        for k, drop in enumerate(part.column("gone")):
            text, start = words.data[words.bounds[k] : words.bounds[k + 1]], words.bounds[k]
            keep = np.ones(len(text), bool)
            for passage in drop.as_py() or []:
                a, b = words.row[k] + passage["start"], words.row[k] + passage["end"]
                keep[words.start[a] - start : (words.start[b] if b < words.row[k + 1] else words.bounds[k + 1]) - start] = False
            out.append(text[keep].tobytes().decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS, least_left: float = LEAST_LEFT) -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    A text that keeps less than ``least_left`` of its letters was a copy with
    small changes; what is left of it makes no sense, so the row is dropped.
    Columns stay as they are; only ``text`` changes, and ``n_chars`` with it if
    there is one.  Documents without such passages, empty and null texts
    included, are kept unchanged.
    """
    found = _stage(_text_passages(docs, least_words).select("doc_id", "version", "passages"), "repeated-passages")
    perhaps, others = split_members(docs, found.select("doc_id"))
    found = found.select(F.col("doc_id").alias("__doc"), F.col("version").alias("__version"), F.col("passages").alias("__gone"))
    joined = perhaps.join(found, (F.col("doc_id") == F.col("__doc")) & (F.xxhash64("text") == F.col("__version")), "left")
    changed = joined.where("__gone IS NOT NULL").withColumn("__left", F.arrow_udf(_without_passages, "string")("text", "__gone"))
    changed = changed.where(_letters("__left") > 0).where(_letters("__left") >= least_left * _letters("text")).withColumn("text", F.col("__left"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    same = others.union(joined.where("__gone IS NULL").select(*docs.columns))
    return same.union(changed.select(*docs.columns))


def _letters(column: str) -> Column:
    return F.length(F.translate(column, " \t\n\v\f\r", ""))
