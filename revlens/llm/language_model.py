"""Log probabilities of texts: counted words, backed by a lattice of subword pieces.

The probability of a word is the sum over all ways to put it together from the
pieces of an existing vocabulary, plus its share among the training words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import Words, text_slices
from revlens.sources.staging import stage_table

#: Words with at least this share of all words go to every task; there can't be more than 1 / share of them.
FREQUENT_SHARE = 1e-6
#: Longer words are spelled in parts of so many letters, as data without spaces can be megabytes long.
LONGEST_SPELLED = 256
_WHOLE = np.zeros(256, bool)
_WORD_MARK = "▁"


@dataclass
class Pieces:
    """Piece hashes, sorted, with their log probabilities at the start of a word and within it."""

    hashes: np.ndarray
    first: np.ndarray
    inner: np.ndarray
    longest: int
    mark: float  # a word that starts with no piece of its own
    stop: float
    byte: float

    @classmethod
    def load(cls, path: str) -> "Pieces":
        """Read a sentencepiece vocabulary whose scores count down from its most frequent piece.

        By Zipf's law a piece's probability falls as one over its rank.  Any
        byte can stand for itself with a small probability, so every word can
        be put together.  Texts are lower-cased, so pieces with capital
        letters never fit and are left out.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        usable = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        weights: dict[str, list[float]] = {}
        mark = 0.0
        for i in usable:
            piece, weight = model.id_to_piece(i), 1 / (10 - min(0.0, model.get_score(i)))
            starts = piece.startswith(_WORD_MARK)
            text = piece[starts:]
            if not text:
                mark += weight
            elif not any("A" <= c <= "Z" or c == _WORD_MARK for c in text):
                weights.setdefault(text, [0.0, 0.0])[0 if starts else 1] += weight
        texts, table = list(weights), np.array(list(weights.values())).reshape(-1, 2)
        starting, inner = table[:, 0].sum() + mark, table[:, 1].sum()
        byte = 1e-3 * (starting + inner)
        everything = starting + inner + byte
        hashes = Words(pa.array(texts, pa.string()), _WHOLE).hash
        order = np.argsort(hashes)
        with np.errstate(divide="ignore"):
            return cls(hashes[order], np.log(table[order, 0] / starting), np.log(table[order, 1] / everything), max(len(t.encode()) for t in texts), float(np.log(max(mark, 1e-9) / starting)), float(np.log(starting / everything)), float(np.log(byte / 256 / everything)))


def lattice_log_probs(column: pa.Array, pieces: Pieces) -> np.ndarray:
    """Natural log of each (non-empty) word's probability, summed over all its segmentations.

    The forward recursion goes through all words side by side, one byte at a
    time: what leads to a place is the sum over the pieces that end there.
    """
    words = Words(column, _WHOLE)
    order = np.argsort(words.start - words.end, kind="stable")
    start, size = words.start[order], (words.end - words.start)[order]
    n, longest = len(words.data), min(pieces.longest, int(size.max(initial=0)))
    ends = np.repeat(words.end, words.end - words.start)
    inner = np.full((longest + 1, n), -np.inf)
    first = np.full((longest + 1, len(start)), -np.inf)
    marked = np.zeros(1 << 18, bool)
    marked[pieces.hashes >> np.uint64(46)] = True
    for length in range(1, longest + 1):
        at = np.flatnonzero(np.arange(n) + length <= ends)
        hashes = words.span_hash(at, at + length)
        maybe = marked[hashes >> np.uint64(46)]
        at, hashes = at[maybe], hashes[maybe]
        place = np.minimum(np.searchsorted(pieces.hashes, hashes), len(pieces.hashes) - 1)
        fits = pieces.hashes[place] == hashes
        inner[length, at[fits]] = pieces.inner[place[fits]]
        opening = np.full(n, -np.inf)
        opening[at[fits]] = pieces.first[place[fits]]
        first[length] = opening[start]
    inner[1] = np.logaddexp(inner[1], pieces.byte) if longest else inner[1:]

    total = np.full((len(start), longest + 1), -np.inf)  # by place modulo the longest piece's length + 1
    total[:, 0] = pieces.mark
    result = np.zeros(len(start))
    for place in range(1, int(size.max(initial=0)) + 1):
        active = int(np.searchsorted(-size, -place, side="right"))
        lengths = np.arange(1, min(place, longest) + 1)
        before = place - lengths
        ways = total[:active, before % (longest + 1)] + inner[lengths[None, :], start[:active, None] + before[None, :]]
        if place <= longest:
            ways = np.concatenate([ways, first[place, :active, None]], axis=1)
        top = np.maximum(ways.max(axis=1), -1e300)
        now = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
        total[:active, place % (longest + 1)] = now
        done = size[:active] == place
        result[:active][done] = now[done] + pieces.stop
    out = np.empty(len(start))
    out[order] = result
    return out


def spelled_log_probs(column: pa.Array, pieces: Pieces) -> np.ndarray:
    """``lattice_log_probs`` in bounded memory; of words over ``LONGEST_SPELLED`` letters, the sum over their parts."""
    parts = [[w[k : k + LONGEST_SPELLED] for k in range(0, len(w), LONGEST_SPELLED)] for w in column.to_pylist()]
    flat = pa.RecordBatch.from_arrays([pa.array([p for word in parts for p in word], pa.large_string())], ["part"])
    values = np.concatenate([lattice_log_probs(some.column("part"), pieces) for some in text_slices([flat], "part", most=1 << 18)])
    return np.add.reduceat(values, np.cumsum([0, *map(len, parts)])[:-1])


def _count_batches(batches):
    """Each slice's distinct words in lower case, with how often they occur in training rows and in all."""
    for part in text_slices(batches, most=4 << 20):
        words = Words(part.column("text"))
        training = np.repeat(part.column("training").to_numpy(zero_copy_only=False), np.diff(words.row))
        _, one, which, times = np.unique(words.hash, return_index=True, return_inverse=True, return_counts=True)
        start, size = words.start[one], words.end[one] - words.start[one]
        bounds = np.concatenate([[0], np.cumsum(size)])
        letters = words.data[np.repeat(start - bounds[:-1], size) + np.arange(bounds[-1])]
        letters = letters + np.where((letters >= 65) & (letters <= 90), 32, 0).astype(np.uint8)
        text = pa.Array.from_buffers(pa.string(), len(one), [None, pa.py_buffer(bounds.astype(np.int32).tobytes()), pa.py_buffer(letters.tobytes())])
        yield pa.RecordBatch.from_arrays([text, pa.array(np.bincount(which[training], minlength=len(one))), pa.array(times)], ["word", "known", "times"])


def _vocabulary_batches(batches, pieces: Pieces):
    for part in text_slices(batches, "word", most=1 << 18):
        yield pa.RecordBatch.from_arrays([pa.array(Words(part.column("word"), _WHOLE).hash.view(np.int64)), part.column("known"), part.column("times"), pa.array(spelled_log_probs(part.column("word"), pieces))], ["hash", "known", "times", "spelled"])


def _sum_batches(batches, frequent):
    """Sums over each text's frequent words, and the hashes of the others."""
    hashes, known, base, score = frequent.value
    row = TaskContext.get().partitionId() << 33
    for part in text_slices(batches):
        words = Words(part.column("text"))
        place = np.minimum(np.searchsorted(hashes, words.hash), max(len(hashes) - 1, 0))
        hit = hashes[place] == words.hash if len(hashes) else np.zeros(len(place), bool)
        sums = []
        for values in (known, base, score):
            running = np.concatenate([[0], np.cumsum(np.where(hit, values[place], 0) if len(hashes) else np.zeros(len(place)))])
            sums.append(np.diff(running[words.row]))
        others = np.concatenate([[0], np.cumsum(~hit)])[words.row].astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(others), pa.array(words.hash[~hit].view(np.int64)))
        rows = np.arange(row, row + part.num_rows)
        row += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(rows), part.column("doc_id"), part.column("training"), pa.array(np.diff(words.row).astype(np.int64)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), rare], ["row", "doc_id", "training", "n_words", "n_known", "base", "score", "rare"])


def score_texts(docs: DataFrame, training: Column, vocabulary_path: str) -> DataFrame:
    """The log10 probability of each text, learning from the rows where ``training`` holds.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Words are separated by ASCII white space, A-Z count as a-z, and every text
    ends in one more token; null and empty texts are that token alone.
    Returns one row per row of ``docs``: ``doc_id``, ``training``,
    ``n_tokens``, ``n_known`` (tokens that the training rows have),
    ``train_tokens`` (all tokens of the training rows), ``base_score`` (single
    words with add-one-half smoothing) and ``score``.

    The model counts V pseudo-words for V distinct training words and spreads
    them over all possible words by the piece lattice (very long words are
    spelled in parts), so
    P(word) = (count + V * lattice(word)) / (all tokens + V).  Word counts come
    from the whole corpus.  Frequent words, of which there can be a million at
    most, are looked up in each task; the others are joined by hash, and none
    of them is frequent enough to make a task large.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("training"), "text")
    pieces = Pieces.load(vocabulary_path)
    counts = texts.select("training", "text").mapInArrow(_count_batches, "word string, known long, times long").groupBy("word").agg(F.sum("known").alias("known"), F.sum("times").alias("times"))
    words = stage_table(counts.mapInArrow(lambda b: _vocabulary_batches(b, pieces), "hash long, known long, times long, spelled double"), label="vocabulary")
    known, distinct, every = words.agg(F.coalesce(F.sum("known"), F.lit(0)), F.count(F.when(F.col("known") > 0, 1)), F.coalesce(F.sum("times"), F.lit(0))).first()
    endings = texts.where("training").count()
    tokens, distinct = known + endings, distinct + (endings > 0)

    base_total, total = np.log10(tokens + 0.5 * (distinct + 1)), np.log10(tokens + distinct + 1)
    spelled = F.col("spelled") + float(np.log(distinct + 1))  # one more, so that words have a probability before anything is learned
    counted = F.log(F.col("known").cast("double"))
    top = F.greatest(counted, spelled)
    either = F.when(F.col("known") == 0, spelled).otherwise(top + F.log1p(F.exp(F.least(counted, spelled) - top)))
    words = words.select("hash", "times", (F.col("known") > 0).cast("int").alias("is_known"), (F.log10(F.col("known") + 0.5) - float(base_total)).alias("word_base"), (either / float(np.log(10)) - float(total)).alias("word_score"))
    is_frequent = F.col("times") >= max(1.0, every * FREQUENT_SHARE)
    frequent = words.where(is_frequent).drop("times").toPandas()
    hashes = frequent["hash"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    table = docs.sparkSession.sparkContext.broadcast((hashes[order], *(frequent[c].to_numpy(float)[order] for c in ("is_known", "word_base", "word_score"))))

    summed = stage_table(texts.mapInArrow(lambda b: _sum_batches(b, table), "row long, doc_id long, training boolean, n_words long, n_known long, base double, score double, rare array<long>"), label="word-sums")
    rare = summed.select("row", F.explode("rare").alias("hash")).join(words.where(~is_frequent), "hash").groupBy("row").agg(F.sum("is_known").alias("k"), F.sum("word_base").alias("b"), F.sum("word_score").alias("s"))
    nothing = F.lit(0)
    end_base, end_score = float(np.log10(endings + 0.5) - base_total), float(np.log10(endings + 0.5) - total)
    return summed.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "training",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("k", nothing) + int(endings > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("b", nothing) + end_base).alias("base_score"),
        (F.col("score") + F.coalesce("s", nothing) + end_score).alias("score"),
    )
