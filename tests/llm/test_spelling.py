"""Spelling variants against all pairs of small made-up vocabularies."""

import collections
import random

import numpy as np
import pytest

from fleetlens.llm import spelling


def near(a, b):
    """Whether a and b differ by one inserted, deleted or replaced character."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(words, min_length, min_count, ratio):
    n = {w: k for w, k in collections.Counter(words).items() if w and len(w) >= min_length and k >= min_count}
    links = {w: sorted((x for x in n if near(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: x[0] for w, x in links.items() if x and n[x[0]] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(links[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("letters, seed", [("ab", 1), ("abcdé", 2)])
def test_variants_equal_all_pairs(spark, letters, seed):
    # Words made up from few letters, so that bigrams repeat, tie and are common.
    rng = random.Random(seed)
    words = []
    for _ in range(150):
        word = "".join(rng.choice(letters) for _ in range(rng.randint(3, 9)))
        words += [word] * rng.choice([1, 2, 3, 5, 30, 200])
    words += ["stationary"] * 300 + ["stationery"] * 40 + ["stationry"] * 5 + [None, "", "x" * 5000, "x" * 5001]
    frame = spark.createDataFrame([(w, "extra") for w in words], "word string, n string")
    rows = [tuple(r) for r in spelling.group_variants(frame, min_length=4, min_count=1, ratio=3).collect()]
    want = brute(words, 4, 1, 3)
    assert len(rows) == len(want) and set(rows) == want


def test_chain_of_forms_ends_at_its_root(spark):
    chain = [("aaaaaa", 1), ("aaaaab", 2), ("aaaabb", 4), ("aaabbb", 8), ("aabbbb", 16), ("abbbbb", 32)]
    words = spark.createDataFrame([(w,) for w, n in chain for _ in range(n)], "word string")
    roots = {r.word: r.root for r in spelling.group_variants(words, min_count=1, ratio=2).collect()}
    assert set(roots.values()) == {"abbbbb"}


def test_pivots_are_disjoint_and_cheapest():
    grams = ["ab", "bc", "cd", "de", "ef"]
    prefix, pivots = spelling.rarest_grams(grams, np.array([5, 1, 1, 2, 9]))
    assert prefix == [1, 2, 3] and pivots == [1, 3]


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Él DIJO: no-way 2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling.letter_runs(docs).collect()] == ["Él", "dijo", "no", "way", "x"]


def test_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "word string")).count() == 0
