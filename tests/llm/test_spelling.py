"""Spelling variants against a comparison of all pairs."""

import collections
import random
import re

import pytest

from tessera.llm import spelling
from tessera.llm.spelling import spelling_variants


def by_brute_force(texts):
    lower = str.maketrans(spelling.UPPER, spelling.LOWER)
    counts = collections.Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}

    def near(a, b):
        a, b = sorted((a, b), key=len)
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    others = {w: [o for o in words if near(w, o)] for w in words}
    best = {w: min(others[w], key=lambda o: (-words[o], o), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), words[w], len(others[w]), words.get(form[w])) for w in words}


def made_up_texts():
    """Chains of spellings, each about twice as common as the next, ties, capitals and letters outside ASCII."""
    draw = random.Random(4)
    texts = []
    for base in ("house", "aabbaabb", "Éclairs", "garçon", "x" * 6, "ÿÀÿÀÿ", "letter" * 12):
        word, n = base, 400
        while n > 2:
            texts += [draw.choice([word, word.upper() if word.isascii() else word])] * n
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", "e", "é", word[at] * 2]) + word[at + 1 :]
            n //= draw.choice([1, 2, 2, 3])
    draw.shuffle(texts)
    return [" ".join(texts[k : k + 50]) for k in range(0, len(texts), 50)] + [None, "", "1234 ,.", "ab cd ef " * 5]


@pytest.mark.parametrize("blocks", [spelling.BLOCKS_AT_ONCE, 3], ids=["one pass", "many passes"])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(spelling, "BLOCKS_AT_ONCE", blocks)
    texts = made_up_texts()
    rows = spark.createDataFrame([(t, 1, "n") for t in texts], "text string, n int, word string")
    found = spelling_variants(rows).collect()
    assert set(map(tuple, found)) == by_brute_force(texts) and len(found) == len(by_brute_force(texts))


def test_very_long_words_and_empty_tables(spark):
    long = "ab" * 10_000
    texts = [long + "c", long, "small words"] * 3 + [long] * 5
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.word: r.form for r in spelling_variants(rows).collect()} == {long: None, long + "c": long, "small": None, "words": None}
    assert spelling_variants(rows.limit(0)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(rows, min_ratio=1)
