"""Words that are probably misspellings of more frequent ones.

Every word's possible one-letter edits are held against a filter of all words,
which goes to every task.  Only edits that the filter lets through are joined
with the vocabulary, which removes what the filter let through wrongly.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import mix
from revlens.sources.staging import stage_table

#: Letters of words: ASCII letters and U+00C0 to U+00FF; A-Z count as a-z.
LETTERS = "A-Za-zÀ-ÿ"
_ALPHABET = np.array([*range(97, 123), *range(0xC0, 0x100)], np.uint64)
LEAST_LETTERS = 6
LEAST_TIMES = 5
#: How many times as frequent a word's correct form must be.
LEAST_RATIO = 5

#: The filter has 64-bit blocks: one for two words, but in all hardly more than 4 million (32 MB).
_MOST_BLOCKS = 1 << 22
_FEWEST_BLOCKS = 64
_MARKS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: Letters that are worked on at once.
_MOST_LETTERS = 1 << 18


def words_of(text: Column) -> Column:
    """All runs of letters in a text, with A-Z lower-cased."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[{LETTERS}]+"), F.lit(0))


def count_words(words: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """The vocabulary of ``words``, which has a row with ``word`` for each time that one occurs.

    Returns ``word`` and ``n``.  Nulls, words under ``least_letters`` and those
    that occur less than ``least_times`` are left out.
    """
    return words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_times)


@dataclass
class WordFilter:
    """A blocked Bloom filter in shards, one for each length of words."""

    shards: dict[int, tuple[int, int]]  # length: first block, number of blocks (a power of two)
    blocks: np.ndarray

    def slots(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each hash's block, and the bits that it marks there."""
        first, count = self.shards[length]
        marks = np.zeros(len(hashes), np.uint64)
        for k in range(_MARKS):
            marks |= np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63))
        return first + ((hashes >> np.uint64(32)) & np.uint64(count - 1)).astype(np.int64), marks

    def may_have(self, length: int, hashes: np.ndarray) -> np.ndarray:
        hashes = mix(hashes)
        block, marks = self.slots(length, hashes)
        return self.blocks[block] & marks == marks


def _same_length(words: list[str]):
    """Letters of equally long words as matrices of bounded size, with the words."""
    by_length = {}
    for w in words:
        by_length.setdefault(len(w), []).append(w)
    for length, group in by_length.items():
        step = max(1, _MOST_LETTERS // length)
        for k in range(0, len(group), step):
            some = group[k : k + step]
            yield length, some, np.frombuffer("".join(some).encode("utf-32-le"), np.uint32).astype(np.uint64).reshape(len(some), length)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _mark_batches(batches, shards: WordFilter):
    for batch in batches:
        for length, _, letters in _same_length(batch.column("word").to_pylist()):
            block, marks = shards.slots(length, mix((letters * _powers(length)).sum(axis=1, dtype=np.uint64)))
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(marks.view(np.int64))], ["block", "marks"])


def _filter_words(vocabulary: DataFrame) -> WordFilter:
    sizes = vocabulary.groupBy(F.char_length("word").alias("letters")).agg(F.count("*").alias("n")).orderBy("letters").collect()
    every = max(1, sum(n for _, n in sizes))
    shards, first = {}, 0
    for letters, n in sizes:
        share = min(n / 2, _MOST_BLOCKS * n / every / 2)
        shards[letters] = (first, max(_FEWEST_BLOCKS, 1 << int(np.ceil(np.log2(max(share, 1))))))
        first += shards[letters][1]
    found = WordFilter(shards, np.zeros(first, np.uint64))
    marks = vocabulary.select("word").mapInArrow(lambda b: _mark_batches(b, WordFilter(shards, None)), "block long, marks long")
    rows = marks.groupBy("block").agg(F.bit_or("marks").alias("marks")).toArrow()
    found.blocks[rows.column("block").to_numpy()] = rows.column("marks").to_numpy().view(np.uint64)
    return found


def _edits(length: int, words: list[str], letters: np.ndarray, known: WordFilter):
    """Edits that may be words: each letter left out, and each replaced by a letter further on in the alphabet.

    Of two words of one length, that with the smaller letter finds the other;
    of two lengths, the longer finds the shorter.
    """
    powers = _powers(length)
    terms = letters * powers
    whole = terms.sum(axis=1, dtype=np.uint64)
    if length - 1 in known.shards:
        before = np.cumsum(terms, axis=1, dtype=np.uint64)
        shorter = before - terms + (whole[:, None] - before) * _INVERSE
        new = np.ones(letters.shape, bool)
        new[:, 1:] = letters[:, 1:] != letters[:, :-1]  # of equal letters in a row, leave out the first alone
        row, place = np.nonzero(new)
        maybe = known.may_have(length - 1, shorter[row, place])
        for r, p in zip(row[maybe].tolist(), place[maybe].tolist()):
            yield words[r], words[r][:p] + words[r][p + 1 :]
    for letter in _ALPHABET:
        row, place = np.nonzero(letters < letter)
        maybe = known.may_have(length, whole[row] + (letter - letters[row, place]) * powers[place])
        for r, p in zip(row[maybe].tolist(), place[maybe].tolist()):
            yield words[r], words[r][:p] + chr(int(letter)) + words[r][p + 1 :]


def _edit_batches(batches, known: WordFilter):
    for batch in batches:
        for length, words, letters in _same_length(batch.column("word").to_pylist()):
            pairs = list(_edits(length, words, letters, known))
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in zip(*pairs)], ["word", "near"])


def spelling_variants(vocabulary: DataFrame, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Each word's probable correct form.

    ``vocabulary`` has ``word`` (distinct, of letters as in ``LETTERS`` with
    A-Z lower-cased) and ``n``, how often it occurs; other columns are ignored,
    and rows with a null in either are left out.  Two words are near if one
    letter more, less or replaced turns one into the other.  Returns a row per
    word: ``word``, ``form`` (its near word of largest n, ties to the first in
    code-point order, if that has ``least_ratio`` times the word's n, else
    null), ``root`` (where the forms of forms end), ``n``, ``n_near`` (number of
    near words) and ``form_n`` (the form's n).

    The filter that goes to every task has at most 4 million blocks, plus 64 per
    length of words.  With more words it lets more edits through to the
    join; the result is the same.
    """
    vocabulary = stage_table(vocabulary.where("word IS NOT NULL AND n IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), label="vocabulary")
    known = vocabulary.sparkSession.sparkContext.broadcast(_filter_words(vocabulary))
    edits = vocabulary.select("word").repartition("word").mapInArrow(lambda b: _edit_batches(b, known.value), "word string, near string")
    pairs = edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").join(vocabulary, "word")
    both = F.array(F.struct("word", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    links = pairs.select(F.explode(both).alias("link")).select("link.*")
    best = links.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    joined = vocabulary.join(best, "word", "left")
    clear = -F.col("best.order") >= least_ratio * F.col("n")
    words = stage_table(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, F.col("best.near")).alias("form"), F.when(clear, -F.col("best.order")).alias("form_n")), label="word-forms")
    roots = _follow(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _follow(steps: DataFrame) -> DataFrame:
    """Where each word's forms end.  Every step leads to a more frequent word, and every round doubles its length."""
    steps = stage_table(steps, label="word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(onward, "root", "left_semi").isEmpty():
            return steps
        steps = stage_table(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), label="word-roots")
