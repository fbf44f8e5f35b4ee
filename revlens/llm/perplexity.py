"""Texts rejected because their letters follow each other too oddly, or too predictably, for their language.

An n-gram model of letters tells how surprising a text is.  Tables, codes and
machine debris surprise it much more than prose, endless repetition much less.
Each language gets its own band of usual values.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import SPACE, Words, text_slices
from revlens.sources.staging import stage_table

#: Letters in an n-gram; at 16 bits each, four fill a 64-bit key.
ORDER = 4
_BITS = 16
#: Tasks hold the most frequent n-grams of each order, at most 1 / share of them; texts meet the others in a join.
LEAST_SHARE = 1e-6
#: Distinct n-grams that a task holds before it passes them on.
_MOST_HELD = 1 << 20

LEAST_WORDS = 20
#: Largest percentage of words in repeated runs of ``REPEATED_RUN`` words.
MOST_REPEATED = 30
REPEATED_RUN = 8
#: How many interquartile ranges a text may lie outside the quartiles of its language.
FENCE = 3.0
#: Least interquartile range, for languages with few or very similar texts.
LEAST_SPREAD = 0.01
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each letter, and each text's first place; texts begin with zeros."""
    texts = column.fill_null("").to_pylist()
    gap = ORDER - 1
    codes = np.frombuffer("".join("\0" * gap + t for t in texts).encode("utf-32-le"), np.uint32)
    codes = codes.astype(np.uint64) & np.uint64((1 << _BITS) - 1)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    keys = np.zeros(max(len(codes) - gap, 0), np.uint64)
    for k in range(ORDER):
        keys = (keys << np.uint64(_BITS)) | codes[k : k + len(keys)]
    # A key starts gap places before its letter, so the gaps' own keys are those after each text.
    after = np.cumsum(sizes + gap)[:-1]
    real = np.ones(len(keys), bool)
    for k in range(1, gap + 1):
        real[after - k] = False
    return keys[real], np.concatenate([[0], np.cumsum(sizes)])


def _merged(held: list) -> tuple[np.ndarray, np.ndarray]:
    keys, times = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(times[order], first)


def _gram_batches(batches):
    held, size = [], 0
    for part in text_slices(batches):
        keys, _ = _grams(part.column("text"))
        if len(keys):
            held.append(np.unique(keys, return_counts=True))
            size += len(held[-1][0])
        if size > 2 * _MOST_HELD:
            held = [_merged(held)]
            size = len(held[0][0])
            if size > _MOST_HELD:
                yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), pa.array(held[0][1])], ["gram", "n"])
                held, size = [], 0
    if held:
        keys, times = _merged(held)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["gram", "n"])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted ``keys``, and which of them are there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


@dataclass
class LetterModel:
    """Per order, from 1: sorted frequent n-grams with log10 probabilities, and sorted histories with log10 back-off weights."""

    grams: list[tuple[np.ndarray, np.ndarray]]
    backs: list[tuple[np.ndarray, np.ndarray]]

    def log_probs(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of the last letter of each n-gram after the others; shorter n-grams stand in for those not held."""
        total, left = np.zeros(len(keys)), np.arange(len(keys))
        for order in range(len(self.grams), 0, -1):
            keys = keys & np.uint64((1 << _BITS * order) - 1)
            place, hit = _find(self.grams[order - 1][0], keys)
            total[left[hit]] += self.grams[order - 1][1][place[hit]]
            keys, left = keys[~hit], left[~hit]
            place, hit = _find(self.backs[order - 1][0], keys >> np.uint64(_BITS))
            total[left[hit]] += self.backs[order - 1][1][place[hit]]
        total[left] -= _BITS * np.log10(2)
        return total

    def held(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each n-gram that is held, 0 for others; and which are held."""
        longest, values = self.grams[-1]
        place, hit = _find(longest, keys)
        found = np.zeros(len(keys))
        found[hit] = values[place[hit]]
        return found, hit


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney smoothing takes from counts of one, two, and three or more."""
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    found = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 0.5]
    return [min(max(d, 0.1), k + 0.9) for k, d in enumerate(found)]


def letter_probabilities(texts: DataFrame) -> list[DataFrame]:
    """Modified Kneser-Ney n-gram model of the letters in all rows of the column ``text``.

    Per order, from 1: each n-gram of the texts (gram, n, prob), with the
    probability of its last letter after the others.  The highest order counts
    occurrences; each lower order counts in how many different n-grams of the
    next order a run of letters stands.
    """
    grams = texts.select("text").mapInArrow(_gram_batches, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = []
    for order in range(ORDER, 0, -1):
        counts.insert(0, stage_table(grams, label="letter-grams"))
        grams = counts[0].groupBy(_ending(order - 1).alias("gram")).agg(F.count("*").alias("n"))
    tables, n = [], F.col("n")
    for order, grams in enumerate(counts, 1):
        one, two, more = _discounts(*grams.agg(*[F.count_if(n == k) for k in (1, 2, 3, 4)]).first())
        rows = grams.select("gram", "n", F.shiftrightunsigned("gram", _BITS).alias("history"), F.when(n == 1, one).when(n == 2, two).otherwise(more).alias("less"))
        histories = rows.groupBy("history").agg(F.sum("n").alias("all"), F.sum("less").alias("left"))
        rows, shorter = rows.join(histories, "history"), F.lit(2.0**-_BITS)
        if tables:
            rows, shorter = rows.withColumn("ending", _ending(order - 1)).join(tables[-1].select(F.col("gram").alias("ending"), F.col("prob").alias("shorter")), "ending"), F.col("shorter")
        tables.append(stage_table(rows.select("gram", "n", ((n - F.col("less") + F.col("left") * shorter) / F.col("all")).alias("prob")), label="letter-probabilities"))
    return tables


def _ending(order: int) -> Column:
    """The last ``order`` letters of an n-gram."""
    return F.col("gram").bitwiseAND((1 << _BITS * order) - 1)


def hold_frequent(tables: list[DataFrame], least_share: float = LEAST_SHARE) -> LetterModel:
    """The most frequent n-grams of :func:`letter_probabilities`, at most 1 / ``least_share`` per order, however large the corpus is."""
    model = LetterModel([], [])
    for table in tables:
        # Counts are told apart by their powers of two, which are few.
        sizes = table.groupBy(F.floor(F.log2("n")).alias("power")).agg(F.count("*").alias("grams"), F.sum("n").alias("n")).orderBy(F.desc("power")).collect()
        least, room = least_share * sum(r.n for r in sizes), 1 / least_share
        for r in sizes:
            room -= r.grams
            if room < 0:
                break
            least = min(least, 2**r.power)
        rows = table.where(F.col("n") >= least).select("gram", "prob").toArrow()
        keys = rows.column(0).to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, probs = keys[order], rows.column(1).to_numpy()[order]
        # What a history's held n-grams leave over is shared by the other letters, in proportion to their shorter n-grams.
        histories, which = np.unique(keys >> np.uint64(_BITS), return_inverse=True)
        over, shorter = (np.maximum(1 - np.bincount(which, p, len(histories)), 1e-12) for p in (probs, 10 ** model.log_probs(keys)))
        model.grams.append((keys, np.log10(probs)))
        model.backs.append((histories, np.log10(over / shorter)))
    return model


def fit_letters(texts: DataFrame, least_share: float = LEAST_SHARE) -> LetterModel:
    """The frequent part of the letter model of ``texts``, which also gives any other n-gram a probability."""
    return hold_frequent(letter_probabilities(texts), least_share)


def _covered(words: Words, run: int) -> np.ndarray:
    """Which words lie in a run of ``run`` words that their text has twice or more."""
    n = len(words.hash) - run + 1
    owner = np.repeat(np.arange(len(words.row) - 1), np.diff(words.row))
    if n < 2:
        return np.zeros(len(words.hash), bool)
    value = owner[:n].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for k in range(run):
        value = (value ^ words.hash[k : k + n]) * np.uint64(0x9E3779B97F4A7C15)
        value ^= value >> np.uint64(29)
    whole = np.flatnonzero(owner[:n] == owner[run - 1 :])
    _, which, times = np.unique(value[whole], return_inverse=True, return_counts=True)
    edge = np.zeros(len(words.hash) + 1, np.int64)
    again = whole[times[which] > 1]
    edge[again] += 1
    edge[again + run] -= 1
    return np.cumsum(edge[:-1]) > 0


def _repeated_lines(words: Words) -> np.ndarray:
    """How many lines of each text have a word and equal an earlier line."""
    breaks = np.flatnonzero(words.data == 10)
    edges = np.unique(np.concatenate([words.bounds, breaks, breaks + 1]))
    start, end = edges[:-1], edges[1:]
    some = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)  # a word starts in it
    start, end = start[some], end[some]
    row = np.searchsorted(words.bounds, start, side="right") - 1
    pairs = np.stack([row.astype(np.uint64), words.span_hash(start, end)], axis=1)
    distinct = np.unique(pairs, axis=0)[:, 0].astype(np.int64) if len(pairs) else np.zeros(0, np.int64)
    n = len(words.bounds) - 1
    return np.bincount(row, minlength=n) - np.bincount(distinct, minlength=n)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array(np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds]))


_MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _measure_batches(batches, model: LetterModel):
    for part in text_slices(batches):
        words = Words(part.column("text"), exact=True)
        letters = (words.data & 0xC0) != 0x80  # every first byte of a code point
        columns = [
            pa.array(np.diff(words.row).astype(np.int64)),
            _per_text(letters & ~SPACE[words.data], words.bounds),
            _per_text(SYMBOLS[words.data], words.bounds),
            pa.array(_repeated_lines(words)),
            _per_text(_covered(words, REPEATED_RUN), words.row),
        ]
        keys, bounds = _grams(part.column("text"))
        found, hit = model.held(keys)
        sums = np.diff(np.concatenate([[0], np.cumsum(found)])[bounds])
        others = np.concatenate([[0], np.cumsum(~hit)])[bounds].astype(np.int32)
        rare = pa.ListArray.from_arrays(pa.array(others), pa.array(keys[~hit].view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [*(part.column(c) for c in ("row", "doc_id", "language")), *columns, pa.array(np.diff(bounds)), pa.array(sums), rare],
            ["row", "doc_id", "language", *_MEASURES, "letters", "held", "rare"],
        )


def _surprise(measured: DataFrame, grams: DataFrame) -> DataFrame:
    """``measured`` with the mean of -log10 of its letters' probabilities: of those held by the tasks, and of the rare ones from ``grams``."""
    rare = measured.select("row", F.explode("rare").alias("gram")).join(grams, "gram").groupBy("row").agg(F.sum(F.log10("prob")).alias("others"))
    total = F.col("held") + F.coalesce("others", F.lit(0.0))
    return measured.drop("rare").join(rare, "row", "left").withColumn("surprise", -total / F.nullif("letters", F.lit(0))).drop("row", "letters", "held", "others")


def judge_texts(docs: DataFrame, language: str | Column = "lang", fence: float = FENCE, least_share: float = LEAST_SHARE) -> DataFrame:
    """Which texts read like their language, with the counts behind the verdict.

    ``docs`` needs ``doc_id`` (long), ``text`` and ``language``; other columns
    are ignored.  Returns a row per row of ``docs``:

    * ``n_words`` parted by ASCII white space, ``word_chars`` (their letters),
      ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
      that equal an earlier line), ``n_repeat_words`` (words in runs of eight
      that the text has twice or more);
    * ``base_failed``: under 20 words, or over 30% of them in such runs;
    * ``perplexity`` per letter, null for empty texts;
    * ``kept``: not ``base_failed``, and the logarithm of the perplexity lies
      within ``fence`` interquartile ranges of its language's quartiles.

    Null texts are empty ones; rows without a language are one language of
    their own.  Texts that fail the base rules don't shape the bands.
    ``least_share`` bounds what a task holds of the letter model; the result is
    that of the whole model for any value.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.col(language) if isinstance(language, str) else language).cast("string").alias("language"), "text")
    tables = letter_probabilities(texts)
    model = docs.sparkSession.sparkContext.broadcast(hold_frequent(tables, least_share))
    schema = f"row long, doc_id long, language string, {', '.join(f'{m} long' for m in _MEASURES)}, letters long, held double, rare array<long>"
    measured = texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda b: _measure_batches(b, model.value), schema)
    measured = stage_table(_surprise(stage_table(measured, label="text-measures"), tables[-1]), label="text-surprise")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    quartiles = F.percentile_approx("surprise", [0.25, 0.75], 10_000)
    bands = measured.where(~failed).groupBy(F.col("language").alias("band_language")).agg(quartiles.alias("q"))
    spread = fence * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD))
    bands = bands.select("band_language", (F.col("q")[0] - spread).alias("low"), (F.col("q")[1] + spread).alias("high"))
    judged = measured.join(bands, F.col("language").eqNullSafe(F.col("band_language")), "left")
    usual = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.select("doc_id", *_MEASURES, failed.alias("base_failed"), (~failed & usual).alias("kept"), F.pow(F.lit(10.0), "surprise").alias("perplexity"))
