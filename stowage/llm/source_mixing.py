"""Mixing sources to target weights by balanced sampling.

Every document gets the same expected number of copies within its source: the
source's target over its size.  Whole copies are taken outright.  The cube
method decides the fractions: it moves the fractional shares of a few documents
along directions that change neither their expected words nor their number,
until a share reaches 0 or 1.  Documents are dealt to bounded groups first; the
few shares that a group leaves open meet again in the next round, so that only a
small landing problem per source remains.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.mapped import ROW_KEY, kept, map_texts, take_copies, with_row_key
from stowage.llm.text_arrays import IS_SPACE, sums, text_bytes

WEIGHTS = (5.0, 2.0, 1.0)
#: A document is taken at most so many times.
MOST_COPIES = 3
#: Documents that one task balances together, on average.
GROUP = 20_000


def count_words(texts: pa.Array) -> list:
    data, offsets = text_bytes(texts)
    inside = ~IS_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begin = offsets[:-1][offsets[:-1] < len(data)]
    first[begin] = inside[begin]
    return [sums(first, offsets)]


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add `target` to (source, source_size), one row per source.

    The weights repeat over the sources in code-point order, null last, and
    share the total size.  A target stops at `most` times its source's size;
    what is over goes to the others by weight.  So target = min(most * size,
    level * weight) with one level for all: the highest one that a source, taken
    in the order in which they stop, leaves to itself and those after it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_stop = Window.orderBy("stop", F.col("source").asc_nulls_last())
    before, after = by_stop.rowsBetween(Window.unboundedPreceding, -1), by_stop.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("stop", most * F.col("source_size") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("stop"), F.col("level"))).over(everything))
        .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target", "n_documents")
    )


def flight(share: np.ndarray, size: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Move shares to 0 or 1, three documents at a time, keeping the sum of the
    shares and the sum of share * size.  At most two stay open."""
    p, s, u = share.tolist(), size.tolist(), draw.tolist()
    held: list[int] = []
    for i in range(len(p)):
        if not 0 < p[i] < 1:
            continue
        held.append(i)
        while len(held) == 3:
            a, b, c = held
            move = (s[b] - s[c], s[c] - s[a], s[a] - s[b])  # the null space of both sums
            if not any(move):
                move = (1.0, -1.0, 0.0)
            steps = [(k, x) for k, x in zip(held, move, strict=True) if x]
            up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in steps)
            down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in steps)
            step = up if u[i] * (up + down) < down else -down  # keeps the expected shares
            for k, x in steps:
                p[k] += step * x
                if p[k] < 1e-9 or p[k] > 1 - 1e-9:
                    p[k] = float(round(p[k]))
            held = [k for k in held if 0 < p[k] < 1]
    return np.array(p, float)


def _balance(group: pd.DataFrame) -> pd.DataFrame:
    """One flight; a source that fits in one group also lands: its last open
    shares close so that the words taken miss the wanted number least, and one
    document more may change sides where that brings them closer."""
    group = group.sort_values(["draw", "size"])
    size = group["size"].to_numpy(float)
    share = flight(group["share"].to_numpy(float), size, (group["draw"].to_numpy() % (1 << 30) + 0.5) / (1 << 30))
    rest = np.flatnonzero((share > 0) & (share < 1))
    if group["n_groups"].iloc[0] == 1:
        choices = (np.arange(1 << len(rest))[:, None] >> np.arange(len(rest))) & 1
        over = choices @ size[rest] - share[rest] @ size[rest]
        best = np.argmin(np.abs(over))
        share[rest] = choices[best]
        after = np.abs(over[best] + np.where(share == 1, -size, size))
        if after.min() < abs(over[best]):
            share[after.argmin()] = 1 - share[after.argmin()]
    return group.assign(share=share)


def mix_sources(
    docs: DataFrame, text: str = "text", source: str = "source", keep: tuple[str, ...] = ("doc_id",), weights: tuple[float, ...] = WEIGHTS
) -> DataFrame:
    """The `keep` columns of every document with size (words), source_size,
    target and copies, 0 to MOST_COPIES.

    Null and empty texts have size 0 and no copies; documents without a source
    form one of their own; repeated rows count as documents of their own; an
    empty table gives an empty one.  Draws come from the kept columns, so
    reruns take the same documents, however the table is partitioned.
    """
    held = [f"k{i}" for i in range(len(keep))]
    rows = docs.select(
        F.col(text).alias("text"), F.col(source).cast("string").alias("source"), *[F.col(k).alias(c) for k, c in zip(keep, held, strict=True)]
    )
    # equal rows are counted and numbered, so that draws and groups follow from the
    # rows alone, whatever partitions they came in
    counted = map_texts(rows, "text", ["source", *held], "size long", count_words).groupBy("source", *held, "size").agg(F.count("*").alias("times"))
    sized = kept(counted).withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).withColumn("unit", F.monotonically_increasing_id())
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_documents"))
    targets = kept(source_targets(totals, weights)).withColumnRenamed("source", "of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("whole", F.floor(ratio + 1e-9))
        .withColumn("share", F.when(ratio - F.col("whole") > 1e-9, ratio - F.col("whole")).otherwise(0.0))
        .withColumn("draw", F.xxhash64(*held, "size", "nth"))
    )
    open_ = placed.filter("share > 0 AND size > 0").select(
        "unit", "source", "size", "share", "draw", F.ceil(F.col("n_documents") / GROUP).alias("n_groups")
    )
    largest = targets.agg(F.max("n_documents")).first()[0] or 0
    n_groups, closed = -(-largest // GROUP), []
    while True:
        dealt = open_.withColumn("group", F.pmod(F.xxhash64("draw", "n_groups"), "n_groups"))
        moved = dealt.groupBy("source", "group").applyInPandas(_balance, dealt.schema).drop("group")
        if n_groups <= 1:
            closed.append(moved)
            break
        moved = kept(moved)
        closed.append(moved.filter("share IN (0, 1)"))
        # each group leaves at most two shares open
        open_ = moved.filter("share > 0 AND share < 1").withColumn("n_groups", F.ceil(2 * F.col("n_groups") / GROUP))
        n_groups = -(-2 * n_groups // GROUP)
    taken = closed[0]
    for more in closed[1:]:
        taken = taken.union(more)
    taken = taken.select("unit", F.col("share").alias("extra"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.coalesce("extra", F.lit(0.0))).otherwise(0).cast("long")
    return placed.join(taken, "unit", "left").select(
        *[F.col(c).alias(k) for k, c in zip(keep, held, strict=True)], "size", "source_size", "target", copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """The documents themselves, each as often as the mix takes it.

    Null and empty texts have no words to give and may be left out; repeated
    rows share their copies as evenly as can be; an empty table stays empty.
    """
    keyed = with_row_key(docs)
    mix = mix_sources(keyed, text, source, (ROW_KEY,), weights)
    return take_copies(keyed, mix.groupBy(ROW_KEY).agg(F.sum("copies").alias("copies"), F.count("*").alias("rows")))


def documents_mix(spark, tables_dir: str) -> DataFrame:
    """Words that the mix of all sources takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
