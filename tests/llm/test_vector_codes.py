"""Vector codes against Lloyd's method in plain Python.  Vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from stowage.llm import vector_codes


def far(a, b):
    return sum((u - v) ** 2 for u, v in zip(a, b))


def nearest(x, book):
    return min(range(len(book)), key=lambda e: (far(x, book[e]), e))


def lloyd(rows, parts, entries, rounds, scale):
    """(codes by place in `rows`, errors, books) by comparing everything with everything."""
    whole = [[math.floor(v * scale) for v in x] for _, x in rows]
    first = [x for _, x in sorted(zip([i for i, _ in rows], whole))][:entries]
    width = len(whole[0]) // parts
    codes, errors, books = [[] for _ in rows], [0] * len(rows), []
    for p in range(0, parts * width, width):
        vectors, book = [x[p : p + width] for x in whole], [x[p : p + width] for x in first]
        for _ in range(rounds):
            groups = [[] for _ in book]
            for x in vectors:
                groups[nearest(x, book)].append(x)
            book = [[sum(c) // len(g) for c in zip(*g)] if g else b for g, b in zip(groups, book)]
        for i, x in enumerate(vectors):
            codes[i].append(nearest(x, book))
            errors[i] += far(x, book[codes[i][-1]])
        books.append(book)
    return codes, errors, books


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    spread = [(i, [c + draw.gauss(0, 0.1) for c in centres[i % 6]]) for i in range(300)]
    return [*spread, *[(300 + i, spread[0][1]) for i in range(60)], (7, spread[7][1]), (400, [0.0] * 8), (401, [-100.0] * 8)]


@pytest.mark.parametrize(("parts", "entries", "partitions"), [(4, 9, 3), (2, 64, 1), (8, 200, 2), (1, 1, 1)])
def test_codes_equal_plain_lloyd(spark, rows, parts, entries, partitions, monkeypatch):
    monkeypatch.setattr(vector_codes, "CHUNK_BYTES", 64 * 100)  # several chunks a task
    odd = [(500, None, "a"), (501, [1.0, None] * 4, "a"), (502, [math.nan] * 8, None), (503, [math.inf] * 8, "b"), (504, [], "b")]
    given = [(i, x, "ab"[i % 2] if i % 3 else None) for i, x in rows]
    table = spark.createDataFrame([*given, *odd], "vec_id long, embedding array<float>, code string").repartition(partitions)
    single = [(i, np.float32(x).astype(float).tolist()) for i, x in rows]
    codes, errors, books = lloyd(single, parts, entries, 2, 256)
    found, found_books = vector_codes.compress_vectors(table.withColumnRenamed("code", "label"), keep=("label",), parts=parts, entries=entries)
    want = sorted((i, label or "", bytes(c), e) for (i, _, label), c, e in zip(given, codes, errors))
    assert found_books.tolist() == books
    assert sorted((r["vec_id"], r["label"] or "", bytes(r["code"]), r["error"]) for r in found.collect()) == want


def test_sure_subtrees_spare_comparisons(rows):
    x = np.array([[math.floor(v * 256) for v in v] for _, v in rows])
    tree = vector_codes.cover_tree(x)
    start, stop, entry = vector_codes.assign(tree, x, x[:6])
    assert sorted(tree.order) == list(range(len(x))) and (stop - start).sum() == len(x) > 2 * len(start)
    for a, b, e in zip(start, stop, entry):
        assert (vector_codes.squares(x[tree.order[a:b]], x[:6]).argmin(1) == e).all()


def test_query_sums_errors_by_label_and_names_the_codebooks(spark, tmp_path):
    draw = random.Random(2)
    rows = [(i, [draw.gauss(0, 1) for _ in range(32)], i % 3 or None) for i in range(90)]
    spark.createDataFrame([*rows, (90, None, 1)], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    codes, errors, books = lloyd([r[:2] for r in rows], 16, 64, 2, 256)
    digest = hashlib.sha256(",".join(str(v) for book in books for entry in book for v in entry).encode()).hexdigest()
    by_label = {label: sum(e for (_, _, of), e in zip(rows, errors) if of == label) for label in (None, 1, 2)}
    want = [(i, bytes(c).hex(), e, by_label[label], digest) for (i, _, label), c, e in zip(rows, codes, errors)]
    assert sorted(map(tuple, vector_codes.embeddings_codes(spark, str(tmp_path)).collect())) == want


def test_no_vectors_give_no_codes(spark):
    for table in (spark.createDataFrame([], "vec_id long, embedding array<float>"), spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")):
        found, books = vector_codes.compress_vectors(table)
        assert found.count() == 0 and books.size == 0
