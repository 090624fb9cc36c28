"""Exact search for the vectors of highest inner product, by length buckets.

|q| |x| bounds the inner product of q and x.  A first look at the longest vectors
gives each query a score to beat, and so the least length that can beat it.
Buckets of vectors of like length then meet only the queries that they are long
enough for.  Within a bucket that score becomes a least cosine.  Where it is low,
the vectors long enough are multiplied out; where it is high, it limits how far
the largest coordinate of the query may differ in a vector's direction, and few
vectors are left to multiply.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.mapped import kept

#: Vectors of a bucket and queries of a block, on average at most.
BUCKET, QUERIES = 16_384, 4_096
#: Vectors of the first look.
LONGEST = 4_096
#: Least cosine from which the test of one coordinate pays.
STEEP = 0.6
#: Steps of length per doubling, and the step of vectors without length.
STEPS, NO_LENGTH = 8, -100_000


def matrices(*columns: pa.Array) -> list[np.ndarray]:
    """One matrix per column of vectors, shorter vectors filled up with zeros."""
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
    sizes = [c.value_lengths().to_numpy(zero_copy_only=False) for c in columns]
    width = max((int(n.max(initial=0)) for n in sizes), default=0)
    out = []
    for column, n in zip(columns, sizes, strict=True):
        made = np.zeros((len(column), width))
        made[np.arange(width) < n[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
        out.append(made)
    return out


def _best(score: np.ndarray, ids: np.ndarray, own: int, floor: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best scores from `floor` on and their ids, without the id `own`."""
    if len(score) > k + 1:
        floor = max(floor, np.partition(score, -k - 1)[-k - 1])
    able = np.flatnonzero((score >= floor) & (ids != own))
    able = able[np.lexsort((ids[able], -score[able]))[:k]]
    return ids[able], score[able]


def best_products(q_ids, q, floor, ids, x, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query (its row, ids, products) of up to k best products from its `floor` on."""
    q_length, length = np.sqrt((q * q).sum(1)), np.sqrt((x * x).sum(1))
    order = np.argsort(-length)
    ids, x, length = ids[order], x[order], length[order]
    needed = least_length(floor, q_length)
    able = np.searchsorted(-length, -needed, side="right")  # so many are long enough
    cosine = needed / max(length.max(initial=0), 1e-300)
    flat = np.flatnonzero((able > 0) & (cosine < STEEP))
    for at in range(0, len(flat), 256):
        some = flat[at : at + 256]
        scores = q[some] @ x[: able[some].max()].T
        for i, score in zip(some, scores, strict=True):
            yield i, *_best(score[: able[i]], ids[: able[i]], q_ids[i], floor[i], k)
    steep = np.flatnonzero((able > 0) & (cosine >= STEEP))
    focus = np.abs(q[steep]).argmax(1) if len(steep) else steep
    for c in np.unique(focus):
        b = x[:, c] / np.maximum(length, 1e-300)
        across = np.sqrt(np.maximum(0, 1 - b * b))
        for i in steep[focus == c]:
            a, n = q[i, c] / q_length[i], able[i]
            most = (a * b[:n] + np.sqrt(max(0.0, 1 - a * a)) * across[:n]) * length[:n]  # greatest product with q / |q|
            near = np.flatnonzero(most >= needed[i] - 1e-6 * length[0])
            yield i, *_best(x[near] @ q[i], ids[near], q_ids[i], floor[i], k)


def least_length(floor: np.ndarray, q_length: np.ndarray) -> np.ndarray:
    """Length below which no vector reaches `floor`; below 0 where any may."""
    return np.where(floor > 0, floor / np.maximum(q_length, 1e-300) * (1 - 1e-9), -1.0)


def _dealt(rows: DataFrame, step: str, part: str, size: int) -> DataFrame:
    """Deal the rows of each step of length to parts of about `size` rows."""
    parts = rows.groupBy(step).agg(F.ceil(F.count("*") / size).alias("parts"))  # one row per step: some thousands at most
    return rows.join(F.broadcast(parts), step).withColumn(part, F.pmod(F.xxhash64("id"), "parts")).drop("parts")


def meetings(blocks: DataFrame, buckets: DataFrame) -> DataFrame:
    """(q_step, q_part, step, part) for every block of queries and every bucket
    long enough to hold a better product for one of them."""
    asked, there = blocks.select("q_step", "q_part").distinct(), buckets.select("step", "part").distinct()
    return asked.join(there, F.col("step") >= F.col("q_step"))


def with_steps(vectors: DataFrame, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """The queries with the score to beat, in blocks by the length they need, and
    the vectors in buckets by their length."""
    squared = F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda a, x: a + x * x)
    step = F.when(squared > 0, F.floor(F.log2(squared) * (STEPS / 2))).otherwise(NO_LENGTH).cast("int")
    # as a column, so that sorting doesn't compute it again for every comparison
    longest = vectors.select("id", "vector", squared.alias("squared")).orderBy(F.desc("squared"), "id").limit(LONGEST).toArrow()

    def first_look(batches):
        for batch in batches:
            q, x = matrices(batch["vector"], longest["vector"])
            floor = np.full(len(q), -np.inf)
            for i, _, score in best_products(batch["id"].to_numpy(), q, floor.copy(), longest["id"].to_numpy(), x, k):
                if len(score) == k:
                    floor[i] = score[-1]
            needed = least_length(floor, np.sqrt((q * q).sum(1)))
            steps = np.where(needed > 0, np.floor(np.log2(np.maximum(needed, 1e-300)) * STEPS), NO_LENGTH)
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], pa.array(floor), pa.array(steps.astype(np.int32))], names=["id", "vector", "floor", "q_step"])

    asked = kept(queries.select("id", "vector").mapInArrow(first_look, "id long, vector array<long>, floor double, q_step int"))
    return _dealt(asked, "q_step", "q_part", QUERIES), _dealt(vectors.select("id", "vector", step.alias("step")), "step", "part", BUCKET)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, id, score): for each query the k vectors of highest
    inner product, ties to the smaller id, never the query's own id.

    Both tables have `id` long and `vector` array<long>, and unique ids; products
    have to stay below 2**53.  Fewer than k others give all of them.  Rows
    without id or vector or with a null component take no part; a shorter vector
    counts as ending in zeros.  Without vectors or queries the result is empty.
    """
    whole = F.col("id").isNotNull() & F.col("vector").isNotNull() & F.forall("vector", lambda v: v.isNotNull())
    blocks, buckets = with_steps(vectors.filter(whole), queries.filter(whole), k)
    met = kept(meetings(blocks, buckets))
    keys = ("q_step", "q_part", "step", "part")

    def products(block: pa.Table, bucket: pa.Table) -> pa.Table:
        q, x = matrices(block["vector"], bucket["vector"])
        q_ids = block["id"].to_numpy()
        found = list(best_products(q_ids, q, block["floor"].to_numpy(), bucket["id"].to_numpy(), x, k))
        none = np.zeros(0, np.int64)
        owners = np.concatenate([none, *[np.full(len(a), q_ids[i]) for i, a, _ in found]])
        ids, scores = np.concatenate([none, *[a for _, a, _ in found]]), np.concatenate([none, *[s for _, _, s in found]])
        return pa.table({"query_id": owners, "id": ids, "score": scores.astype(np.int64)})

    # each vector reaches a task once per block of queries, not once per query
    sent = blocks.join(met, ["q_step", "q_part"]).groupBy(*keys)
    found = sent.cogroup(buckets.join(met, ["step", "part"]).groupBy(*keys)).applyInArrow(products, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embeddings_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 best partners of every twentieth vector, with components in 64ths."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.filter(F.col("x").isNotNull() & finite)
    vectors = kept(usable.select("id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector")))
    return top_products(vectors, vectors.filter("id % 20 = 0")).withColumnRenamed("id", "vec_id")
