"""Near copies by sketches against a comparison of all pairs.  Texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from stowage.llm import sketch_duplicates

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def components(texts, n, percent):
    sets = []
    for t in texts:
        w = WORDS.findall("".join(c.lower() if c.isascii() else c for c in t or ""))
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [len(s) for s in sets], root


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)

    def some(n):
        return [draw.choice("the of River stone cold light übung été walks over".split()) + str(draw.randrange(90)) for _ in range(n)]

    passage, out = some(120), []
    for n in (3, 12, 60, 400):
        for _ in range(4):  # groups of copies that change more and more, so that some links lead on to others
            text = some(n)
            for _ in range(7):
                out.append(" ".join(text))
                text = text.copy()
                for _ in range(max(1, n // 50)):
                    text[draw.randrange(n)] = "changed"
    out += [" ".join(passage + some(draw.randrange(20, 60))) for _ in range(40)]  # a passage in common, little else
    return [*out, out[0], out[30], out[30].upper(), None, "", " \n ", "one", "One", "two words", "word " * 200_000, "word " * 5]


@pytest.mark.parametrize(("part", "n", "percent"), [(sketch_duplicates.PART, 4, 80), (400, 4, 80), (300, 3, 60), (150, 1, 90)])
def test_near_copies_equal_all_pairs(spark, texts, part, n, percent, monkeypatch):
    monkeypatch.setattr(sketch_duplicates, "PART", part)  # small parts leave documents open that meet the other parts
    docs = spark.createDataFrame([(i, t, i, "clash") for i, t in enumerate(texts)], "doc_id long, text string, size long, name string").repartition(3)
    found = sketch_duplicates.near_copies(docs, shingle_words=n, percent=percent).collect()
    sizes, root = components(texts, n, percent)
    assert sorted(map(tuple, found)) == [(i, s, r, i == r) for i, (s, r) in enumerate(zip(sizes, root))]


def test_similar_sets_have_enough_values_in_common():
    assert sketch_duplicates.least_common(80, 64) < 0.8 * 64 and sketch_duplicates.least_common(100, 64) == 64


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "other words stand in here"), (None, None)]
    found = sketch_duplicates.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [(1, 3, 1, True), (1, 3, 1, True), (2, 3, 1, False), (None, 2, None, True), (None, 0, None, True)]))
    assert sketch_duplicates.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
