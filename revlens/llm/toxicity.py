"""Toxic passages by maximum-scoring segments of word log-odds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.texts import Words, mix, text_slices

#: Words are runs of letters and digits; bytes from 128 on belong to letters.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Besides whole words, their first bytes count, which catches inflected and compound forms.
PREFIX_BYTES = (4, 5, 6, 7, 8)
GAP_COST = 0.15
RESULT = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("passages", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))),
    ]
)


@dataclass
class ToxicityModel:
    """``parts`` (sorted hashes) with their log-odds ``odds``; the rest calibrates the scores of passages."""

    parts: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    chance: float = 1.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)


def _word_parts(words: Words) -> list[np.ndarray]:
    """Hashes of each word and of its prefixes; 0 where a word isn't longer than the prefix."""
    parts = [words.hash]
    for n in PREFIX_BYTES:
        longer = words.end - words.start > n
        parts.append(np.where(longer, mix(words.span_hash(words.start, np.where(longer, words.start + n, words.end)) + np.uint64(n)), np.uint64(0)))
    return parts


def _presence_batches(batches):
    """In how many clean and toxic documents of a slice each part occurs."""
    for part in text_slices(batches):
        words = Words(part.column("text"), NOT_LETTERS)
        hashes = np.stack(_word_parts(words), axis=1)
        seen = [np.unique(hashes[a:b]) for a, b in zip(words.row[:-1], words.row[1:])]
        toxic = np.repeat(part.column("label").to_numpy(zero_copy_only=False) == 1, [len(s) for s in seen])
        item, place = np.unique(np.concatenate(seen), return_inverse=True)
        yield pa.RecordBatch.from_arrays([pa.array(item.view(np.int64)), pa.array(np.bincount(place[~toxic], minlength=len(item))), pa.array(np.bincount(place[toxic], minlength=len(item)))], ["part", "clean", "toxic"])


def best_segments(place: np.ndarray, gain: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a text in linear time.

    Word ``place[i]`` scores ``gain[i]`` and every other word minus
    ``GAP_COST``.  Keeps a list of candidates, each with the running total
    before and after it; a new one merges with earlier ones while that gives a
    higher total.
    """
    found = []
    total, at = 0.0, 0
    for i, g in zip(place.tolist(), gain.tolist()):
        before = total - GAP_COST * (i - at)
        total, at = before + g, i + 1
        new = (i, i, before, total)
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= new[2]:
                j = found[j][4]
            if j < 0 or found[j][3] >= new[3]:
                break
            new = (found[j][0], i, found[j][2], total)
            del found[j:]
        found.append((*new, j))
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _passages(column: pa.Array, model: ToxicityModel):
    """For each row its number of words and its passages as (first byte, last byte, score), with the words."""
    words = Words(column, NOT_LETTERS)
    gain = np.full(len(words.hash), -np.inf)
    for part in _word_parts(words) if len(model.parts) else []:
        place = np.minimum(np.searchsorted(model.parts, part), len(model.parts) - 1)
        gain = np.where(model.parts[place] == part, np.maximum(gain, model.odds[place]), gain)
    positive = np.flatnonzero(gain > 0)
    rows = np.searchsorted(positive, words.row)
    for k, (a, b) in enumerate(zip(rows[:-1], rows[1:])):
        yield int(words.row[k + 1] - words.row[k]), best_segments(positive[a:b], gain[positive[a:b]]) if b > a else [], words, k


def _surplus(length: int, score: float, model: ToxicityModel) -> float:
    """How far a passage's score exceeds the best one that chance gives in a clean text of this length."""
    return max(0.0, model.decay * score - float(np.log(model.chance * length + 1)))


def _evidence(length: int, scores: list[float], model: ToxicityModel) -> tuple[float, float, float]:
    """What the calibration weighs: a constant, the best passage, and all passages against their expected sum."""
    expected = model.chance * length
    return 1.0, float(np.log1p(_surplus(length, max(scores, default=0.0), model))), float(np.arcsinh((model.decay * sum(scores) - expected) / np.sqrt(expected + 1)))


def _score(column: pa.Array, model: ToxicityModel) -> pa.Array:
    out = []
    for part in text_slices([pa.RecordBatch.from_arrays([column], ["text"])]):
        for length, segments, words, k in _passages(part.column("text"), model):
            found, whole = [], words.data[words.bounds[k] : words.bounds[k + 1]]
            for first, last, score in segments:
                if _surplus(length, score, model) > 0:
                    a, b = (np.count_nonzero((whole[: x - words.bounds[k]] & 0xC0) != 0x80) for x in (words.start[first], words.end[last]))
                    found.append({"start": a, "end": b, "score": score})
            weighed = np.dot(model.weights, _evidence(length, [s for _, _, s in segments], model))
            out.append({"score": 1 / (1 + np.exp(-weighed)), "passages": found})
    return pa.array(out, pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct of ``score`` (0 to 1) and ``passages`` (start, end in code points, score) for a text column.

    Null and empty texts have no passages and the lowest score.
    """
    return F.arrow_udf(lambda column: _score(column, model), RESULT)(text)


def _logistic(features: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights of a slightly damped logistic fit, by Newton steps."""
    weight, damping = np.zeros(features.shape[1]), 1e-2 * np.eye(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weight, -30, 30)))
        curve = (features * (p * (1 - p))[:, None]).T @ features + damping
        weight = weight + np.linalg.solve(curve, features.T @ (y - p) - damping @ weight)
    return tuple(weight.tolist())


def fit_toxicity(labelled: DataFrame, most_rows: int = 20_000, least_z: float = 4.0, prior: float = 20.0) -> ToxicityModel:
    """Learn from labelled texts (``doc_id``, ``text``, ``label`` 0 or 1; rows with nulls are left out).

    Uses at most ``most_rows`` rows, those that come first by a hash of
    ``doc_id``.  Three quarters of them give the log-odds of words and
    prefixes between toxic and clean documents, with a Dirichlet prior in
    proportion to their overall frequency; only those ``least_z`` standard
    errors above zero count.  The last quarter gives the calibration: how
    passage scores decay by chance in clean texts, and how their surplus over
    that translates to a probability.  Without labels of both kinds every text
    scores the share of toxic labels (0.5 if there are none).
    """
    rows = labelled.where("text IS NOT NULL AND label IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "text", "label")
    chosen = rows.select("doc_id", "label").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    totals = {(r["late"], r["label"]): r["count"] for r in chosen.groupBy((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0).alias("late"), "label").count().collect()}
    clean, toxic = (totals.get((False, k), 0) for k in (0, 1))
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0))
    if not clean or not toxic or not totals.get((True, 0)) or not totals.get((True, 1)):
        ones, everything = sum(n for (_, label), n in totals.items() if label == 1), sum(totals.values())
        nothing.weights = (float(np.log((ones + 1e-3) / (everything - ones + 1e-3))), 0.0, 0.0)
        return nothing
    sample = rows.join(chosen.select("doc_id").distinct(), "doc_id", "left_semi").withColumn("late", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0)

    counts = sample.where("NOT late").select("text", "label").mapInArrow(_presence_batches, "part long, clean long, toxic long").groupBy("part").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).where("toxic >= 3 AND part <> 0")
    share = (F.col("clean") + F.col("toxic")) / (clean + toxic)
    in_toxic, in_clean = F.col("toxic") + prior * share, F.col("clean") + prior * share
    not_toxic, not_clean = toxic + prior - in_toxic + 1, clean + prior - in_clean + 1
    odds = F.log(in_toxic / not_toxic) - F.log(in_clean / not_clean)
    known = counts.withColumns({"odds": odds, "z": odds / F.sqrt(1 / in_toxic + 1 / not_toxic + 1 / in_clean + 1 / not_clean)}).where(F.col("z") >= least_z).select("part", "odds").toPandas()
    parts = known["part"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(parts)
    model = ToxicityModel(parts[order], known["odds"].to_numpy(float)[order])

    def segment_batches(batches):
        for part in text_slices(batches):
            found = [(length, [s for _, _, s in segments]) for length, segments, _, _ in _passages(part.column("text"), model)]
            yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int32()), pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], pa.list_(pa.float64()))], ["label", "length", "scores"])

    late = sample.where("late").select("text", "label").mapInArrow(segment_batches, "label int, length long, scores array<double>").toPandas()
    by_chance = np.concatenate([*late["scores"][late["label"] == 0], np.zeros(0)])
    if len(by_chance) > 1:
        model.decay = float(1 / max(by_chance.mean(), 0.1))  # scores above zero fall off exponentially
    model.chance = float((len(by_chance) + 1) / max(1, late["length"][late["label"] == 0].sum()))
    evidence = np.array([_evidence(n, list(scores), model) for n, scores in zip(late["length"], late["scores"])])
    model.weights = _logistic(evidence, late["label"].to_numpy(float))
    return model
