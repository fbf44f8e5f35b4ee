"""Spelling variants against comparing all words."""

import random

from revlens.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants(n):
    form, out = {}, {}
    for word in n:
        near = [w for w in n if w != word and abs(len(w) - len(word)) < 2 and one_edit(w, word)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        form[word] = best if best and n[best] >= 5 * n[word] else None
        out[word] = len(near)
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n[word], out[word], n.get(form[word])


def test_variants_match_all_pairs(spark):
    """Letters doubled, lost, added and replaced, chains of forms, ties, and one very long word."""
    rng, n = random.Random(3), {"a" * 5000: 9, "a" * 4999: 700, "aaaaaaa": 5, "aaaaaa": 50, "ßßßßßßß": 3}
    for _ in range(40):
        word = "".join(rng.choice("abcdeéz÷") for _ in range(rng.randint(6, 9)))
        for _ in range(6):
            n[word] = rng.choice([5, 5, 30, 200, 1500])
            p = rng.randrange(len(word))
            word = rng.choice([word[:p] + word[p + 1 :], word[:p] + rng.choice("abzé") + word[p:], word[:p] + rng.choice("abzé") + word[p + 1 :]])
    table = spark.createDataFrame([(w, k, "x") for w, k in n.items()] + [(None, 7, "x"), ("nothing", None, "x")], "word string, n int, root string")
    assert sorted(map(tuple, spelling.spelling_variants(table).collect())) == sorted(variants(n))
    assert spelling.spelling_variants(table.limit(0)).count() == 0
