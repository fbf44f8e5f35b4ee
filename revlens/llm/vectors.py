"""Near-duplicate embeddings by spherical caps around structured random directions."""

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.blocks import deal_to_cells, gather_cells, meeting, sorted_groups, spanning_links
from revlens.llm.components import connected_components
from revlens.sources.staging import stage_table

#: Caps that each vector lies in per set of directions, and directions per vector for each of them.
CAPS, SPREAD = 8, 50
#: The chance with which two vectors just at the threshold meet in a cap.
RECALL = 0.999
#: Numbers that a step of the cap search holds at a time.
_AT_ONCE = 1 << 21


def random_pairs(dim: int, cosine: float, pairs: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in two arrays, those in the same row at ``cosine``."""
    one, other = np.random.default_rng(seed).normal(size=(2, pairs, dim))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)  # nothing is left in one dimension
    return one, cosine * one + math.sqrt(max(0.0, 1 - cosine * cosine)) * other


class CapFilters:
    """Directions made of one codeword per block of coordinates; a vector lies in the caps around the closest ones.

    With b codewords for each of four blocks there are b ** 4 directions, yet
    those closest to a vector are found from the closest codewords alone.
    Each vector has its own threshold, and lies in the caps of all directions
    that exceed it: ``CAPS`` per set, so that none is left without.  (One
    threshold for all leaves a quarter of the vectors in no cap, because their
    length is spread unevenly over the blocks.)  The directions grow with the
    number of vectors: two vectors that aren't close rarely share a cap at any
    size, while close ones prefer the same directions.

    With more directions, close vectors share a cap of one set less often too.
    So there are as many independent sets as it takes to find a pair at
    ``cosine`` with a chance of ``recall``; how often one set is enough is tried
    on random pairs.  Each set has its own random rotation, which makes every
    pair a random one, so the chance doesn't depend on the data.
    """

    def __init__(self, dim: int, vectors: int, cosine: float, recall: float = RECALL):
        self.blocks = min(4, dim)
        wanted = max(8, math.ceil((SPREAD * CAPS * max(vectors, 1)) ** (1 / self.blocks)))
        self.codewords = min(wanted, 4 ** min(16, dim // self.blocks))  # there are few directions in few dimensions
        self.sets = [self._directions(dim, 0)]
        missed = 1 - self._meeting_rate(dim, cosine)
        self.sets += [self._directions(dim, seed) for seed in range(1, max(2, math.ceil(math.log(1 - recall) / math.log(missed))))]

    def _directions(self, dim: int, seed: int) -> list[np.ndarray]:
        random = np.random.default_rng(seed)
        rotation, codes = np.linalg.qr(random.normal(size=(dim, dim)))[0], []
        for part in np.array_split(np.arange(dim), self.blocks):
            code = random.normal(size=(self.codewords, len(part)))
            codes.append(rotation[:, part] @ (code / np.linalg.norm(code, axis=1, keepdims=True) * math.sqrt(len(part) / dim)).T)
        return codes

    def _meeting_rate(self, dim: int, cosine: float, pairs: int = 1024) -> float:
        """How many of random pairs at ``cosine`` share a cap of the sets so far; never quite none or all."""
        one, other = random_pairs(dim, cosine, pairs, seed=1_000_003)
        met = sum(len(np.intersect1d(a, b)) > 0 for a, b in zip(self.caps(one), self.caps(other)))
        return (met + 0.5) / (pairs + 1)

    def caps(self, units: np.ndarray) -> np.ndarray:
        """The numbers of each unit vector's caps, sorted."""
        rows = max(1, _AT_ONCE // self.codewords)
        return np.concatenate([self._caps(units[k : k + rows]) for k in range(0, len(units), rows)])

    def _caps(self, units: np.ndarray) -> np.ndarray:
        found = []
        for number, codes in enumerate(self.sets):
            direction, score = np.zeros((2, len(units), 1), np.int64)
            for code in codes:  # the highest sums are made of the highest parts
                word, part = _highest(units @ code)
                score = (score[:, :, None] + part[:, None, :]).reshape(len(units), -1)
                direction = (direction[:, :, None] * self.codewords + word[:, None, :]).reshape(len(units), -1)
                best, score = _highest(score)
                direction = np.take_along_axis(direction, best, axis=1)
            found.append(direction * len(self.sets) + number)
        return np.sort(np.concatenate(found, axis=1), axis=1)


def _highest(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``CAPS`` highest numbers of each row stand, and what they are."""
    best = np.argpartition(-scores, min(CAPS, scores.shape[1]) - 1, axis=1)[:, :CAPS]
    return best, np.take_along_axis(scores, best, axis=1)


def _units(packed: pa.Array, dim: int) -> np.ndarray:
    """Unit vectors in double precision, from single or double numbers."""
    data = b"".join(packed.to_pylist())
    vectors = np.frombuffer(data, np.float32 if len(data) == 4 * dim * len(packed) else np.float64).reshape(-1, dim).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _class_batches(batches):
    """The numbers of each vector as they are, and a digest of its direction; both null for those that link with nothing."""
    for batch in batches:
        digests, dims, vectors = [], [], []
        for value in batch.column("embedding"):
            numbers = value.values.to_numpy(zero_copy_only=False) if value.is_valid and len(value.values) and not value.values.null_count else np.zeros(1)
            links = np.isfinite(numbers).all() and numbers.any()
            vectors.append(numbers.tobytes() if links else None)
            dims.append(len(numbers) if links else None)
            digests.append(hashlib.blake2b(_units(pa.array(vectors[-1:]), len(numbers)).tobytes(), digest_size=16).digest() if links else None)
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(digests, pa.binary()), pa.array(dims, pa.int32()), pa.array(vectors, pa.binary())], ["vec_id", "digest", "dim", "vector"])


def _cap_batches(batches, filters: dict[int, CapFilters]):
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(pa.array(dims == dim))
            caps = list(filters[dim].caps(_units(rows.column("vector"), dim)) * 65_536 + dim)
            yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in ("id", "copies", "dim", "vector")), pa.array(caps, pa.list_(pa.int64()))], ["id", "copies", "dim", "vector", "caps"])


def _link_batches(batches, cosine: float):
    """Links within a cell: how many copies each vector meets (``n``), and what joins its component (``b``).

    A pair is counted only in the first cap that both vectors are in.
    """
    for cell in sorted_groups(batches, ["cap", "lo", "hi"]):
        units = _units(cell.column("vector"), cell.column("dim")[0].as_py())
        close = units @ units.T >= cosine
        if np.count_nonzero(close) <= len(units):  # each with itself
            continue
        linked = meeting(cell) & close
        caps, cap = cell.column("caps").combine_chunks(), cell.column("cap")[0].as_py()
        owner, value = np.repeat(np.arange(len(caps)), caps.value_lengths().to_numpy()), caps.flatten().to_numpy()
        owner, (_, value, times) = owner[value < cap], np.unique(value[value < cap], return_inverse=True, return_counts=True)
        number = np.cumsum(times > 1) - 1  # of the caps that several vectors are in
        owner, value = owner[times[value] > 1], number[value[times[value] > 1]]
        for first in range(0, int(value.max(initial=-1)) + 1, 4096):
            part = (value >= first) & (value < first + 4096)
            earlier = np.zeros((len(caps), min(4096, int(value.max()) + 1 - first)), np.float32)
            earlier[owner[part], value[part] - first] = 1
            linked &= earlier @ earlier.T == 0
        ids, copies = cell.column("id").to_numpy(), cell.column("copies").to_numpy()
        met = (linked | linked.T) @ copies
        some = np.flatnonzero(met)
        links = spanning_links(ids, linked)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.nulls(len(some), pa.int64()), pa.array(met[some])], ["a", "b", "n"])
        yield pa.RecordBatch.from_arrays([*links.columns, pa.nulls(links.num_rows, pa.int64())], ["a", "b", "n"])


def _meetings(capped: DataFrame) -> DataFrame:
    """Which vectors (``id``) lie in which ``cap``, as far as others lie there too.

    Close vectors share many caps.  Of caps with the same members only one is
    kept, so that most groups meet once.
    """
    members = capped.select("id", F.explode("caps").alias("cap"))
    shared = members.groupBy("cap").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("members")).where("n > 1")
    return members.join(stage_table(shared.groupBy("n", "members").agg(F.min("cap").alias("cap")).select("cap"), label="shared-caps"), "cap")


def near_vectors(vectors: DataFrame, cosine: float = 0.9, block: int = 512, recall: float = RECALL) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``, whatever else is known about them.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    other columns are ignored.  Returns one row per row of ``vectors``:
    ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest ``vec_id`` reachable by links, itself included) and ``kept``
    (whether it is that vector).  Vectors that are null, empty, zero, or hold
    null or non-finite numbers link with nothing, nor do vectors of different
    lengths.

    Two vectors just at ``cosine`` are found with a chance of ``recall``, closer
    ones more surely; each 9 more costs about a third more memberships.

    Equal vectors are reduced to one with a count.  Each then goes to every
    cap that it lies in, and the members of a cap are compared in blocks.  A
    block gives a count per vector and the few links that hold its components
    together, so large groups of near copies don't turn into rows of pairs.
    """
    embedding = F.col("embedding")
    if vectors.schema["embedding"].dataType != T.ArrayType(T.FloatType()):
        embedding = embedding.cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))
    rows = stage_table(rows.mapInArrow(_class_batches, "vec_id long, digest binary, dim int, vector binary"), label="vectors")
    classes = rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("dim").alias("dim"), F.first("vector").alias("vector"))
    filters = {r["dim"]: CapFilters(r["dim"], r["count"], cosine, recall) for r in rows.where("dim IS NOT NULL").groupBy("dim").count().collect()}
    capped = stage_table(classes.drop("digest").mapInArrow(lambda b: _cap_batches(b, filters), "id long, copies long, dim int, vector binary, caps array<long>"), label="caps")

    members = stage_table(_meetings(capped), label="cap-members")
    lists = members.groupBy("id").agg(F.collect_list("cap").alias("caps"))  # at most the caps of one vector
    cells = deal_to_cells(members, "cap", "id", block).join(capped.drop("caps").join(lists, "id"), "id")
    links = stage_table(gather_cells(cells, "cap").mapInArrow(lambda b: _link_batches(b, cosine), "a long, b long, n long"), label="vector-links")
    met = links.where("n IS NOT NULL").groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("met"))
    found = connected_components(links.where("b IS NOT NULL").select("a", "b"))
    classes = classes.select("digest", "id", "copies").join(met, "id", "left").join(found, "id", "left")
    component = F.coalesce("component", "id", "vec_id")
    return rows.select("vec_id", "digest").join(classes, "digest", "left").select(
        "vec_id", (F.coalesce("met", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept")
    )
