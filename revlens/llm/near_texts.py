"""Near-duplicate documents by fast similarity sketches.

Two documents are linked if their sets of five-word shingles overlap in at
least three quarters of their union.  Sketches only propose pairs; every link
is confirmed on the full sets.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.blocks import meeting, pair_blocks, sorted_groups, spanning_links
from revlens.llm.components import connected_components
from revlens.llm.membership import split_members
from revlens.llm.texts import Words, mix, text_slices
from revlens.sources.staging import stage_table

SHINGLE_WORDS = 5
BINS = 128
BAND_ROWS = 4
#: Sets that overlap in 0.75 of their union agree in fewer coordinates than this with a chance of about 1 in 30,000.
LEAST_AGREEING = 77
_ROUND_SALTS = mix(np.arange(1, 2 * BINS + 1, dtype=np.uint64))
_EMPTY = np.uint64((1 << 64) - 1)


def shingle_sets(words: Words) -> list[np.ndarray]:
    """Each row's distinct shingles as sorted 64-bit hashes; a shorter text is one shingle."""
    h, n = words.hash, len(words.hash)
    step = np.uint64(0xD6E8FEB86659FD93)
    joined = np.zeros(max(0, n - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * step + h[k : k + len(joined)]
    joined, out = mix(joined), []
    for first, last in zip(words.row[:-1], words.row[1:]):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(joined[first : last - SHINGLE_WORDS + 1]))
        elif last > first:
            whole = np.full(1, last - first, np.uint64)
            for k in range(first, last):
                whole = mix(whole * step + h[k])
            out.append(whole)
        else:
            out.append(h[:0])
    return out


def similarity_sketch(items: np.ndarray) -> np.ndarray:
    """One value for each of ``BINS`` coordinates; two sets agree in a coordinate with about their similarity.

    Round i throws every item into a hashed bin, and an earlier round always
    wins over a later one.  Most sets fill all bins in a few rounds.  From
    round ``BINS`` on, round i serves bin i - BINS alone, so that every bin
    is filled in the end whatever the hashes are.
    """
    sketch = np.full(BINS, _EMPTY)
    at_once = max(1, 4 * BINS // len(items))
    for first in range(0, BINS, at_once):
        rounds = np.arange(first, min(BINS, first + at_once), dtype=np.uint64)
        thrown = mix(items[None, :] ^ _ROUND_SALTS[rounds.astype(int)][:, None])
        value = (rounds[:, None] << np.uint64(48)) | (thrown & np.uint64((1 << 48) - 1))
        np.minimum.at(sketch, (thrown >> np.uint64(57)).astype(np.int64).ravel(), value.ravel())
        if sketch.max() != _EMPTY:
            return sketch
    for empty in np.flatnonzero(sketch == _EMPTY):
        i = BINS + int(empty)
        sketch[empty] = np.uint64(i << 48) | (mix(items ^ _ROUND_SALTS[i]).min() >> np.uint64(16))
    return sketch


def _bands(sketch: np.ndarray) -> np.ndarray:
    rows = sketch.reshape(-1, BAND_ROWS)
    key = np.arange(1, len(rows) + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        key = mix(key ^ rows[:, k]) + np.uint64(k)
    return key.view(np.int64)


def _sketch_batches(batches):
    for part in text_slices(batches):
        sets = shingle_sets(Words(part.column("text")))
        sketches = [similarity_sketch(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([None if s is None else _bands(s) for s in sketches], pa.list_(pa.int64())),
                pa.array([None if s is None else s.astype(np.uint8).tobytes() for s in sketches], pa.binary()),
            ],
            ["doc_id", "n_shingles", "digest", "bands", "marks"],
        )


def _agreeing_batches(batches):
    """Join a bucket's members whose sketches agree enough to be worth a comparison, if it spans components."""
    for cell in sorted_groups(batches, ["band", "lo", "hi"]):
        ids, component = cell.column("b").to_numpy(), cell.column("component").to_numpy()
        pairs = meeting(cell) & (component[:, None] != component[None, :])
        if pairs.any():
            marks = np.frombuffer(b"".join(cell.column("marks").to_pylist()), np.uint8).reshape(-1, BINS)
            agreeing = np.zeros(pairs.shape, np.uint8)
            for mark in marks.T:
                agreeing += mark[:, None] == mark[None, :]
            yield spanning_links(ids, pairs & (agreeing >= LEAST_AGREEING))


def _overlap(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common."""
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    rank = np.cumsum(times > 1) - 1
    common = times[item] > 1
    item, owner = rank[item[common]], owner[common]
    order = np.argsort(item, kind="stable")
    item, owner, width = item[order], owner[order], 4096
    overlap = np.zeros((len(sets), len(sets)))
    for first in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        part = slice(*np.searchsorted(item, [first, first + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], item[part] - first] = 1
        overlap += has @ has.T
    return overlap


def _linking_batches(batches):
    """Join the members of a cell that are near copies and were in different components."""
    for cell in sorted_groups(batches, ["near", "lo", "hi"]):
        ids, component = cell.column("doc_id").to_numpy(), cell.column("component").to_numpy()
        pairs = meeting(cell) & (component[:, None] != component[None, :])
        if pairs.any():
            sets = [s for part in text_slices(cell.select(["text"]).to_batches()) for s in shingle_sets(Words(part.column("text")))]
            size, common = np.array([len(s) for s in sets]), _overlap(sets)
            yield spanning_links(ids, pairs & (100 * common >= 75 * (size[:, None] + size[None, :] - common)))


def _confirm_batches(batches):
    """Keep the pairs whose sets overlap enough; rows come as (a, b, text, other)."""
    for batch in batches:
        for part in text_slices([batch], most=1 << 19):
            kept = []
            for other in text_slices([part], column="other"):
                left, right = shingle_sets(Words(other.column("text"))), shingle_sets(Words(other.column("other")))
                for x, y in zip(left, right):
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    kept.append(100 * common >= 75 * (len(x) + len(y) - common))
            yield part.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    rows = pairs.join(texts.select(F.col("doc_id").alias("a"), "text"), "a").join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("other")), "b")
    return stage_table(rows.select("a", "b", "text", "other").mapInArrow(_confirm_batches, "a long, b long"), label="near-links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents that are near copies of each other.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of
    its shingle set), ``component_id`` (smallest ``doc_id`` reachable by
    links, itself included) and ``kept`` (whether it is that document).
    Null, empty and blank texts have empty sets and stay alone.  Rows that
    repeat a ``doc_id`` with the same text give equal rows; a null ``doc_id``
    is kept and linked with nothing.

    Documents with equal sets are first reduced to one.  Then each band of
    equal sketch values links its members with the smallest one, so a bucket
    of n documents gives n candidates.  Members that this leaves in different
    components are compared with each other in blocks in a second pass, which
    makes the outcome the same as that of comparing all pairs of each bucket.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketched = stage_table(texts.mapInArrow(_sketch_batches, "doc_id long, n_shingles long, digest binary, bands array<long>, marks binary"), label="sketches")
    full = sketched.where("doc_id IS NOT NULL AND digest IS NOT NULL")
    classes = full.groupBy("digest").agg(F.min(F.struct("doc_id", "bands", "marks")).alias("first")).select("digest", "first.*")
    buckets = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).where("a < z").select("band", "a")
    buckets = stage_table(buckets.join(shared, "band").select("band", "a", F.col("doc_id").alias("b")), label="buckets")

    pairs = stage_table(buckets.where("a < b").select("a", "b").distinct(), label="candidates")
    wanted = stage_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), label="wanted")
    needed = stage_table(split_members(texts, wanted)[0].join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), label="texts")
    links = _confirmed(pairs, needed)

    found = connected_components(links)
    placed = buckets.join(found.withColumnRenamed("id", "b"), "b", "left").select("band", "b", F.coalesce("component", "b").alias("component"))
    open_bands = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi").select("band")
    placed = placed.join(open_bands, "band", "left_semi").join(classes.select(F.col("doc_id").alias("b"), "marks"), "b")
    agreeing = pair_blocks(stage_table(placed, label="open-buckets"), "band", "b", 512).mapInArrow(_agreeing_batches, "a long, b long")
    near = connected_components(agreeing).select(F.col("id").alias("doc_id"), F.col("component").alias("near"))
    near = near.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    cells = pair_blocks(stage_table(near.join(needed, "doc_id"), label="open-texts"), "near", "doc_id", 128)
    links = found.select("component", "id").union(stage_table(cells.mapInArrow(_linking_batches, "a long, b long"), label="near-links"))

    found = connected_components(links)
    classes = classes.join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("digest", F.coalesce("component", "doc_id").alias("class_id"))
    component = F.coalesce("class_id", "doc_id")
    return sketched.join(classes, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller ``doc_id``; null ids stay."""
    dropped = stage_table(near_duplicates(docs).where("NOT kept").select("doc_id").distinct(), label="dropped")
    perhaps, others = split_members(docs, dropped)
    return others.union(perhaps.join(dropped, "doc_id", "left_anti").select(*docs.columns))
