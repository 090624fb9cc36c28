"""Compressing vectors to short codes: one codebook per part of a vector, by Lloyd's method.

Each task keeps its vectors in cover trees, one per part and chunk.  A node holds
vectors within a radius of its centre, and its children halve that radius.  Where
the codebook entry nearest to the centre stays nearest for everything within the
radius, the whole subtree goes to it, its sum read off cumulative sums; only the
other nodes are opened, and their last vectors compared one by one.  All sums and
comparisons are in whole numbers, so results don't depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stowage.llm.mapped import written

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become whole multiples of one over this.
SCALE = 256
#: Bytes of vectors in a chunk, and vectors that a node holds without children.
CHUNK_BYTES, LEAF = 2 << 20, 24


class Tree(NamedTuple):
    order: np.ndarray  # rows, so that each subtree's stand together
    nodes: np.ndarray  # columns: start, stop, centre's row, squared radius, first child, end of children


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distance of each row of x to each row of y."""
    total = np.zeros((len(x), len(y)), np.int64)
    for a, b in zip(x.T, y.T, strict=True):
        total += (a[:, None] - b) ** 2
    return total


def cover_tree(x: np.ndarray) -> Tree:
    """Children lie within half their parent's radius of their centres, and their
    centres further than that from each other."""
    order = np.arange(len(x))
    nodes = [[0, len(x), 0, int(squares(x, x[:1]).max()), 0, 0]]
    for node in nodes:  # grows while it runs
        start, stop, centre, radius, _, _ = node
        if stop - start <= LEAF or radius == 0:
            continue
        node[4], left, at = len(nodes), order[start:stop].copy(), start
        while len(left):
            far = ((x[left] - x[centre]) ** 2).sum(1)
            near = 4 * far <= radius
            own = left[near]
            order[at : at + len(own)] = own
            nodes.append([at, at + len(own), centre, int(far[near].max()), 0, 0])
            at, left = at + len(own), left[~near]
            centre = left[0] if len(left) else centre
        node[5] = len(nodes)
    return Tree(order, np.array(nodes, np.int64))


def assign(tree: Tree, x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry (the first of equals) for runs of the tree's order: starts, stops, entries."""
    found, open_ = [], np.zeros(1, np.int64)
    while len(open_):
        start, stop, centre, radius, first, last = tree.nodes[open_].T
        far = np.sqrt(squares(x[centre], book))
        entry = far.argmin(1)
        least = far.min(1)
        far[np.arange(len(far)), entry] = np.inf
        # any vector of the node is at most the radius nearer to the second entry
        sure = least + 2 * np.sqrt(radius) < far.min(1) * (1 - 1e-9)
        found.append((start[sure], stop[sure], entry[sure]))
        parents, leaves = ~sure & (last > 0), ~sure & (last == 0)
        at = _ranges(start[leaves], stop[leaves])
        found.append((at, at + 1, squares(x[tree.order[at]], book).argmin(1)))
        open_ = _ranges(first[parents], last[parents])
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of some ranges, one range after the other."""
    size = stops - starts
    return np.arange(size.sum()) + np.repeat(starts - np.cumsum(size) + size, size)


def _chunked(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Rows of (row, vector) as chunks with their trees."""
    for batch in batches:
        vectors = batch.column(1)
        width = len(vectors[0])
        most = max(1, CHUNK_BYTES // (8 * width))
        if width % parts or len(vectors.flatten()) != width * len(vectors):
            raise ValueError(f"vectors need one length, a multiple of {parts}")
        for at in range(0, len(batch), most):
            x = vectors.slice(at, most).flatten().to_numpy().reshape(-1, width)
            trees = [cover_tree(part) for part in np.split(x, parts, 1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), batch.column(0).slice(at, most)),
                    pa.array([x.tobytes()], pa.binary()),
                    pa.array([[tree.order.astype(np.int32).tobytes() for tree in trees]], pa.list_(pa.binary())),
                    pa.array([[tree.nodes.tobytes() for tree in trees]], pa.list_(pa.binary())),
                ],
                names=["rows", "vectors", "orders", "nodes"],
            )


def _parts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.Array, list[tuple[Tree, np.ndarray]]]]:
    """Of each chunk its rows and, per part, the tree and the vectors' parts."""
    for batch in batches:
        for i in range(len(batch)):
            rows = batch.column(0)[i].values
            x = np.split(np.frombuffer(batch.column(1)[i].as_py(), np.int64).reshape(len(rows), -1), parts, 1)
            trees = zip(batch.column(2)[i].as_py(), batch.column(3)[i].as_py(), strict=True)
            yield rows, [(Tree(np.frombuffer(o, np.int32), np.frombuffer(n, np.int64).reshape(-1, 6)), p) for (o, n), p in zip(trees, x, strict=True)]


def _sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sum and number of the parts that go to each entry, as (place, total)."""
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for _, chunk in _parts(batches, len(books)):
        for sums, book, (tree, x) in zip(total, books, chunk, strict=True):
            start, stop, entry = assign(tree, x, book)
            ahead = np.zeros((len(x) + 1, x.shape[1] + 1), np.int64)
            np.cumsum(np.insert(x[tree.order], x.shape[1], 1, axis=1), axis=0, out=ahead[1:])
            np.add.at(sums, entry, ahead[stop] - ahead[start])
    place = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    for rows, chunk in _parts(batches, len(books)):
        codes, error = np.zeros((len(rows), len(books)), np.uint8), np.zeros(len(rows), np.int64)
        for i, (tree, x) in enumerate(chunk):
            start, stop, entry = assign(tree, x, books[i])
            codes[tree.order[_ranges(start, stop)], i] = np.repeat(entry, stop - start)
            error += ((x - books[i][codes[:, i]]) ** 2).sum(1)
        coded = pa.array([code.tobytes() for code in codes], pa.binary())
        yield pa.RecordBatch.from_arrays([*rows.flatten(), coded, pa.array(error)], names=names)


def compress_vectors(
    vectors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    keep: tuple[str, ...] = (),
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """(id, `keep` columns, code, error) of every vector, and the codebooks, an
    array of parts x entries x components.

    A code has one byte per part: its entry's number, so at most 256 entries.
    Error is the squared distance between vector and code in units of 1 / scale.
    The codebooks start as the vectors of smallest ids (repeated ids: of smallest
    components); an entry that nothing is nearest to stays as it is.

    Rows whose vector is null, empty or holds a null or non-finite component are
    left out; repeated rows each count and get equal codes; fewer vectors than
    entries make smaller codebooks; an empty table gives an empty one and no
    entries.  Vectors need one length, a multiple of `parts`, and components below
    2**26 / scale.
    """
    if not 1 <= entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    x = F.col(f"`{vector}`").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.filter(x.isNotNull() & (F.size(x) > 0) & finite)
    # kept columns go by position, so that their names can't clash
    row = F.struct(F.col(f"`{id}`").alias("k0"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep, 1)])
    whole = usable.select(row.alias("row"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))
    kind = whole.schema["row"].dataType.simpleString()
    chunks = written(whole.mapInArrow(partial(_chunked, parts=parts), f"rows array<{kind}>, vectors binary, orders array<binary>, nodes array<binary>"))

    first = [r["vector"] for r in whole.orderBy("row.k0", "vector").limit(entries).select("vector").collect()]
    width = len(first[0]) // parts if first else 0
    books = np.array(first, np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = chunks.mapInArrow(partial(_sums, books=books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        total = np.zeros((parts, len(first), width + 1), np.int64)
        for r in sums.collect():  # at most one row per number in the codebooks and per entry
            total.flat[r["place"]] = r["total"]
        used = total[:, :, -1:]
        books = np.where(used > 0, total[:, :, :-1] // np.maximum(used, 1), books)

    fields = [T.StructField(c, vectors.schema[c].dataType) for c in (id, *keep)]
    schema = T.StructType([*fields, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return chunks.mapInArrow(partial(_codes, books=books, names=schema.names), schema), books


def embeddings_codes(spark, tables_dir: str) -> DataFrame:
    """Code and error of every embedding, the error of all with its label, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), keep=("label",))
    codes = written(codes)
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
