"""Grouped spellings against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from screenlens.llm import spelling


def is_near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("group", [1, 4, 1_000])
def test_near_words_and_roots_equal_a_comparison_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "GROUP", group)
    rnd = random.Random(6)
    # Made-up words of few letters, so that many are near each other.
    words = ["".join(rnd.choice("abÉ") for _ in range(rnd.choice([4, 5, 6, 7]))) for _ in range(150)] + ["aaaaa", "aaaaaa", "a" * 400, "a" * 401]
    texts = ["-".join(rnd.choices(words, weights=[1 + i % 9 for i in range(len(words))], k=60)) for _ in range(40)] + [None, "", "一aaaaa1ÿÿÿÿÿ×× ĀÿÿÿÿÿB"] * 3
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").translate({i: i + 32 for i in range(65, 91)})))
    known = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [o for o in known if is_near(w, o)] for w in known}
    best = {w: min(o, key=lambda x: (-known[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if known[b] >= 2 * known[w]}
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string").repartition(3)
    found = spelling.group_spellings(docs).collect()
    assert len(found) == len(known) > 50
    for r in found:
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.n_near, r.form_n) == (form.get(r.word), root, known[r.word], len(near[r.word]), known.get(form.get(r.word)))


def test_tables_without_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_spellings(spark.createDataFrame([(None,), ("a b c",)], "text string")).count() == 0
