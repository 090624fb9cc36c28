"""Divergence of sources against plain Python sums over all words.  Texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stowage.llm import source_divergence

LETTERS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    docs = [(lang or "", source or "", ["".join(c.lower() if c.isascii() else c for c in w) for w in LETTERS.findall(text or "")]) for text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        held = Counter(w for at, _, ws in docs if at == lang for w in set(ws))
        kept = [w for w, n in held.items() if n >= least]
        counts = defaultdict(Counter)
        for at, source, ws in docs:
            if at == lang:
                counts[source].update(w for w in ws if held[w] >= least)
        everything = sum(counts.values(), Counter())

        def shares(count):
            total = count.total() + len(kept)
            return {w: 1 + 10**9 * (count[w] + 1) // total for w in kept}

        q = shares(everything)
        p = {s: shares(c) for s, c in counts.items()}
        for s in counts:
            pairs = [(sum((p[s][w] - p[o][w]) ** 2 // p[o][w] for w in kept), o) for o in counts if o != s]
            terms = [((p[s][w] - q[w]) ** 2 // q[w], w) for w in kept if counts[s][w] and p[s][w] > q[w]]
            for part, values, most in (("pair", pairs, None), ("term", terms, top)):
                order = sorted(values, key=lambda v: (-v[0], v[1].encode()))[:most]
                out += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(order, 1)]
    return sorted(out)


@pytest.mark.parametrize(("block", "least", "top"), [(source_divergence.BLOCK, 3, 200), (30, 1, 2)])
def test_divergence_equals_sums_over_all_words(spark, block, least, top, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    draw = random.Random(3)
    vocabulary = "the River stone Übung übung été wörd cold don't x2y walks 漢字 a".split()
    rows = [(" ".join(draw.choices(vocabulary, k=draw.randrange(30))), draw.choice(["en", "de"]), f"s{min(draw.randrange(9), 5)}") for _ in range(90)]
    rows += [(None, "en", "silent"), ("", None, None), ("12 34 %", "xx", "a"), ("...", "xx", "b"), ("only here", "yy", "a"), rows[0], rows[0], ("word " * 300_000, "en", None)]
    table = spark.createDataFrame([(*r, i, "clash") for i, r in enumerate(rows)], "text string, lang string, source string, value long, term string")
    found = source_divergence.source_divergence(table.repartition(3), least=least, top=top)
    assert sorted(map(tuple, found.collect())) == expected(rows, least, top)


def test_no_documents_have_no_sources(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
