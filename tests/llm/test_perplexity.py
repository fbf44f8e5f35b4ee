"""Text counts against plain versions, and a letter model whose probabilities add up."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from revlens.llm import perplexity

SPACE = "[^ \t-\r]+"


def counts(text):
    """The rules, word by word."""
    text = text or ""
    words = re.findall(SPACE, text)
    lines = [line for line in text.split("\n") if re.search(SPACE, line)]
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(runs)
    inside = {i + k for i, run in enumerate(runs) if times[run] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def kneser_ney(texts):
    """The mean of -log10 of each text's letter probabilities, n-gram by n-gram."""
    runs = [["\0\0\0" + t, [("\0\0\0" + t)[i : i + 4] for i in range(len(t))]] for t in texts]
    counts = {4: Counter(g for _, grams in runs for g in grams)}
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    less = {k: perplexity._discounts(*[sum(n == i for n in c.values()) for i in (1, 2, 3, 4)]) for k, c in counts.items()}
    follow = {k: {} for k in counts}
    for k, c in counts.items():
        for g, n in c.items():
            every, left = follow[k].get(g[:-1], (0, 0))
            follow[k][g[:-1]] = every + n, left + less[k][min(n, 3) - 1]

    def prob(g):
        if not g:
            return 2**-16
        n, (every, left) = counts[len(g)][g], follow[len(g)][g[:-1]]
        return (n - less[len(g)][min(n, 3) - 1] + left * prob(g[1:])) / every

    return [-sum(np.log10(prob(g)) for g in grams) / len(grams) for _, grams in runs]


def test_letter_runs_begin_anew_with_each_text():
    keys, bounds = perplexity._grams(pa.array(["ab", None, "", "c"]))
    assert bounds.tolist() == [0, 2, 2, 2, 3]
    assert keys.tolist() == [97, 97 << 16 | 98, 99]
