"""Near-duplicate documents, found by bottom-k sketches and confirmed on whole sets.

A document's sketch is the k smallest hashes of its word shingles, all by one
hash function.  The k smallest of two sketches together are a fair sample of the
union of both sets, and the part of it that both hold estimates their Jaccard
similarity.  Similar documents so have a known least number of values in common,
and therefore one among their rarest: only those go into the inverted lists, and
a passage that many documents share brings none of them together.

Every list names one of its documents as hub.  Documents with the same hub are
compared in parts of bounded size that all hold the hub: whatever links to it, in
most groups of copies everything, is settled by that.  Only what is left meets the
other parts.  A pair is estimated first, and then confirmed or refused on its whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.components import components
from stowage.llm.mapped import written
from stowage.llm.text_arrays import distinct, mixed, ngrams, slices, words

SHINGLE_WORDS = 4
SIMILAR_PERCENT = 80
SKETCH = 64
#: Chance that the estimate refuses a pair at the threshold.
MISSED = 1e-12
#: Shingles that one side of a comparison holds, on average.
PART = 300_000


def least_common(percent: int, sketch: int) -> int:
    """Values that both of two similar sets have among the `sketch` smallest of
    their union, but for a chance of MISSED."""
    p, below = percent / 100, 0.0
    for n in range(sketch + 1):
        below += math.comb(sketch, n) * p**n * (1 - p) ** (sketch - n)
        if below > MISSED:
            return max(1, n)
    return sketch


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's different shingles by hash, smallest first."""
    for _, part in slices(texts):
        w = words(part)
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
            yield distinct(ngrams(w.hashes[a:b], min(n, b - a))) if b > a else w.hashes[:0]


def set_name(shingles: np.ndarray) -> bytes:
    """Equal sets have equal names, and only they."""
    return np.array([np.bitwise_xor.reduce(mixed(shingles)), np.add.reduce(shingles, dtype=np.uint64)], np.uint64).tobytes()


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def sketches(batches: Iterator[pa.RecordBatch], n: int, sketch: int) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, name, sketch) of (text, id)."""
    for batch in batches:
        sizes, names, smallest = [], [], []
        for s in shingle_sets(batch.column(0), n):
            sizes.append(len(s))
            names.append(set_name(s) if len(s) else None)
            smallest.append(s[:sketch].copy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), _lists(smallest)], names=["id", "n_shingles", "name", "sketch"]
        )


def whole_sets(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """(name, shingles) of (text), in batches of a few megabytes."""
    for batch in batches:
        for _, part in slices(batch.column(0)):
            sets = list(shingle_sets(part, n))
            yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.binary()), _lists(sets)], names=["name", "shingles"])


def likely(i: int, at: np.ndarray, place: np.ndarray, size: np.ndarray, percent: int, least: int) -> np.ndarray:
    """Sets that may be similar to set i, by the smallest values of each union.

    `at` numbers the values of each sketch in a row, smallest first; `place` is
    a scratch array of zeros, with one more place for the ends of short sketches.
    """
    k = at.shape[1]
    place[at[i, : size[i]]] = np.arange(1, size[i] + 1)
    mine = place[at]
    place[at[i]] = 0
    both = mine > 0
    before = np.cumsum(both, 1)
    common = (both & (mine + np.arange(1, k + 1) - before <= k)).sum(1)
    union = size[i] + size - before[:, -1]
    return np.where(union >= k, common >= least, 100 * common >= percent * union)


def link_sets(block: pa.Table, percent: int, sketch: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all similar sets of which at least one is `left`, and
    each row's group.  What links already connect isn't compared again."""
    lists = block["shingles"].combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
    values = lists.flatten().to_numpy().view(np.uint64)
    sets = [values[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    size = np.minimum(np.diff(ends), sketch)
    smallest = [s[:sketch] for s in sets]
    different, numbers = np.unique(np.concatenate(smallest), return_inverse=True)
    at = np.full((len(sets), sketch), len(different))
    at[np.arange(sketch) < size[:, None]] = numbers
    place = np.zeros(len(different) + 1, np.int64)
    group, links, least = np.arange(len(sets)), [], least_common(percent, sketch)
    left = block["left"].to_numpy()
    other = ~left if (~left).any() else left
    for i in np.flatnonzero(left):
        rest = np.flatnonzero(other & (group != group[i]))
        if not len(rest):
            continue
        for j in rest[likely(i, at, place, size, percent, least)[rest]]:
            if group[j] != group[i]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= percent * (len(sets[i]) + len(sets[j]) - common):
                    links.append((i, j))
                    group[group == group[j]] = group[i]
    return links, group


def settle(part: pa.Table, percent: int, sketch: int) -> pa.Table:
    """Links within one part of a hub's documents, and which of them don't lead to the hub."""
    part = part.append_column("left", pa.array([True] * len(part)))
    links, group = link_sets(part, percent, sketch)
    nodes, to = part["node"].to_numpy(), [[] for _ in group]
    for i, j in links:
        to[i].append(nodes[j])
    open_ = ~np.isin(group, group[nodes == part["hub"].to_numpy()])
    return pa.table({"hub": part["hub"], "node": part["node"], "size": part["size"], "links": pa.array(to, pa.list_(pa.int64())), "open": open_})


def near_copies(
    docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, sketch: int = SKETCH
) -> DataFrame:
    """Per document its id, n_shingles, component_id (the smallest id that links
    lead to) and kept (whether that is its own).  Documents link where their sets
    of word shingles have a Jaccard similarity of at least `percent` / 100.

    Null and empty texts and such without words have no shingles and no links; a
    text of fewer than `shingle_words` words is one shingle; equal texts always
    link; repeated rows each come back; an empty table gives an empty one.  A
    pair at the threshold is missed with a chance of MISSED at most.
    """
    rows = docs.select(F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"), F.col(f"`{id}`").alias("id"))
    kind = rows.schema["id"].dataType.simpleString()
    profiles = written(rows.mapInArrow(partial(sketches, n=shingle_words, sketch=sketch), f"id {kind}, n_shingles long, name binary, sketch array<long>"))
    # different sets by number, as numbers take little room in the lists
    sets = profiles.filter("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    sets = written(sets.withColumn("node", F.monotonically_increasing_id()))

    def with_shingles(members: DataFrame) -> DataFrame:
        """Add size and shingles, read again from one text of each set."""
        wanted = written(members.select("node").distinct().join(sets.select("node", "name", "id", "size"), "node"))
        texts = rows.join(wanted.select(F.col("id").alias("of")).distinct(), F.col("id").eqNullSafe(F.col("of")), "left_semi").select("text")
        shingles = texts.mapInArrow(partial(whole_sets, n=shingle_words), "name binary, shingles array<long>")
        return members.join(wanted.drop("id"), "node").join(shingles, "name").drop("name")

    # similar sets have at least `common` values of their sketches in common, so they have
    # one in common among all but common - 1 of them; the rarest ones serve best
    common = F.least(F.lit(least_common(percent, sketch)), F.ceil(F.size("sketch") * percent / 100).cast("int"))
    values = sets.select("node", common.alias("common"), F.explode("sketch").alias("value"))
    often = values.groupBy("value").agg(F.count("*").alias("times")).filter("times > 1")
    shared = values.join(often, "value").groupBy("node", "common").agg(F.sort_array(F.collect_list(F.struct("times", "value"))).alias("shared"))
    rare = F.slice("shared", F.lit(1), F.greatest(F.size("shared") - F.col("common") + 1, F.lit(0)))
    lists = written(shared.select("node", F.explode(rare["value"]).alias("value")))
    hubs = lists.groupBy("value").agg(F.min(F.struct(F.xxhash64("node").alias("draw"), "node"))["node"].alias("hub"), F.count("*").alias("times"))
    members = lists.join(hubs.filter("times > 1"), "value").select("hub", "node").distinct()
    members = written(members.join(sets.select("node", "size"), "node"))

    parts = members.groupBy("hub").agg(F.ceil(F.sum("size") / PART).cast("int").alias("parts"))
    everywhere, one = F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.pmod(F.xxhash64("node"), "parts").cast("int"))
    dealt = members.join(parts, "hub").select("hub", "node", F.explode(F.when(F.col("node") == F.col("hub"), everywhere).otherwise(one)).alias("part"))

    def within(part: pa.Table) -> pa.Table:
        return settle(part, percent, sketch)

    settled = with_shingles(dealt).groupBy("hub", "part")
    settled = written(settled.applyInArrow(within, "hub long, node long, size long, links array<long>, open boolean"))

    # where a hub has several parts, what it left open meets all of them
    open_ = settled.filter("open").join(parts.filter("parts > 1"), "hub").select("hub", "node", "size", "parts")
    lefts = open_.groupBy("hub").agg(F.ceil(F.sum("size") / PART).alias("lefts"))
    left = open_.join(lefts, "hub").select("hub", "node", F.pmod(F.xxhash64("node"), "lefts").alias("i"), F.explode(everywhere).alias("j"), F.lit(True).alias("left"))
    others = dealt.filter("node != hub").join(lefts, "hub")
    others = others.select("hub", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("lefts") - 1)).alias("i"), F.col("part").alias("j"), F.lit(False).alias("left"))

    def meet(block: pa.Table) -> pa.Table:
        links = np.array(link_sets(block, percent, sketch)[0], np.int64).reshape(-1, 2)
        return pa.table({"a": block["node"].take(pa.array(links[:, 0])), "b": block["node"].take(pa.array(links[:, 1]))})

    met = with_shingles(left.union(others)).groupBy("hub", "i", "j").applyInArrow(meet, "a long, b long")
    roots = components(settled.select(F.col("node").alias("a"), F.explode("links").alias("b")).union(met))

    found = sets.select("name", "id", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = found.groupBy("root").agg(F.min("id").alias("component_id"))
    found = profiles.select("id", "n_shingles", "name").join(found.join(least, "root").select("name", "component_id"), "name", "left")
    found = found.select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    return found.withColumn("kept", F.col(f"`{id}`").eqNullSafe(F.col("component_id")))


def documents_copies(spark, tables_dir: str) -> DataFrame:
    """Group of near copies of every document, and whether it is the one to keep."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
