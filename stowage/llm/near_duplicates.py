"""Near-duplicate documents: an exact join on the Jaccard distance of word shingles.

1 - Jaccard similarity is a metric, so a few documents can serve as pivots.
Documents meet only where they share a rare shingle: ordered from rare to
common, two similar sets have one in common among their first ones.  All that
meet around one document form a region.

Pivots divide a region into Voronoi cells.  Whatever is linked to the largest
group of pivots is settled: it need not look for others, as others look for it.
Every other document goes to each cell that the triangle inequality leaves open,
and each cell is divided again in the same way, until it has few documents or
they are all equally far from each other.  Regions that outgrow one task are
divided by Spark first, step by step; the others from the start within a task.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.components import components
from stowage.llm.corpus_counts import Totals, leading_bits, with_corpus_counts
from stowage.llm.mapped import ROW_KEY, take_copies, with_row_key, written
from stowage.llm.text_arrays import distinct, mixed, ngrams, slices, words

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
#: Pivots of a region that Spark divides, and of one within a task.
PIVOTS, FEW_PIVOTS = 16, 4
#: Shingles that one side of a block holds, on average.
BLOCK_SHINGLES = 400_000
#: Bytes of text whose shingles are counted together.
COUNT_BYTES = 6 << 20


def shingle_sets(block: pa.Table, n: int) -> list[np.ndarray]:
    """Ascending different shingles of each text; fewer than n words are one shingle."""
    out = []
    for _, part in slices(block["text"].combine_chunks()):
        w = words(part)
        for a, b in zip(w.bounds[:-1].tolist(), w.bounds[1:].tolist(), strict=True):
            out.append(distinct(ngrams(w.hashes[a:b], min(n, b - a))) if b > a else w.hashes[:0])
    return out


#: Bits that tell the shingles of one block apart where their frequency is
#: counted.  Two that fall together look more common, which loses no link.
COUNTED_BITS = 27


def shingle_counts(block: pa.Table, n_blocks: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate(shingle_sets(block, n)) & leading_bits(COUNTED_BITS, n_blocks), return_counts=True)


def profile_block(block: pa.Table, totals: Totals, n: int, percent: int) -> pa.Table:
    """Each document's set size and name, and for those that may have a similar
    one, the shingles found elsewhere too, from rare to common, and how many of
    these have to be looked up."""
    sets = shingle_sets(block, n)
    counted = leading_bits(COUNTED_BITS, totals.n_blocks)
    keys = distinct(np.concatenate(sets) & counted)
    names, shared, first, seen = [], [], [], set()
    for s in sets:
        name = np.array([len(s), np.add.reduce(s, dtype=np.uint64), np.add.reduce(mixed(s), dtype=np.uint64)], np.uint64).tobytes()
        names.append(name if len(s) else None)
        count = totals.counts[np.searchsorted(keys, s & counted)]
        # similar sets agree on all but `most` shingles, so on one of the first most + 1
        most = len(s) - -(-percent * len(s) // 100)
        rare = most + 1 - int((count == 1).sum())
        if len(s) and rare > 0 and name not in seen:
            seen.add(name)
            common = count > 1
            order = np.lexsort((s[common], count[common]))
            shared.append(s[common][order])
            first.append(min(rare, len(order)))
        else:
            shared.append(None)
            first.append(0)
    ends = np.cumsum([0, *[0 if s is None else len(s) for s in shared]])
    no_list = pa.array([s is None for s in shared])
    shared = np.concatenate([np.zeros(0, np.uint64), *[s for s in shared if s is not None]]).view(np.int64)
    return pa.table(
        {
            "id": block["id"],
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "name": pa.array(names, pa.binary()),
            "shared": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shared), mask=no_list),
            "n_rare": pa.array(first, pa.int32()),
        }
    )


class Sets:
    """Shingle sets side by side, with their distances and links."""

    def __init__(self, rows: pa.Table, percent: int):
        lists = rows["shared"].combine_chunks()
        self.size = rows["n_shingles"].to_numpy()
        self.length = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        self.start = np.cumsum(self.length) - self.length
        _, self.shingles = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        self.mark = np.zeros(len(self.shingles) + 1, bool)
        self.group, self.links, self.percent = np.arange(len(self.size)), [], percent

    def common(self, i: int, others: np.ndarray) -> np.ndarray:
        """Shingles that set i shares with each of the others."""
        own = self.shingles[self.start[i] : self.start[i] + self.length[i]]
        length = self.length[others]
        ends = np.cumsum(length)
        self.mark[own] = True
        hits = self.mark[self.shingles[np.arange(ends[-1]) + np.repeat(self.start[others] - ends + length, length)]]
        self.mark[own] = False
        total = np.concatenate([[0], np.cumsum(hits)])
        return total[ends] - total[ends - length]

    def far(self, i: int, others: np.ndarray) -> np.ndarray:
        """Distances, and links to all that are similar."""
        common = self.common(i, others)
        union = self.size[i] + self.size[others] - common
        for j in others[100 * common >= self.percent * union].tolist():
            if self.group[j] != self.group[i]:
                self.links.append((i, j))
                self.group[self.group == self.group[j]] = self.group[i]
        return 1 - common / union


def join_cells(sets: Sets, left: np.ndarray, right: np.ndarray, whole: bool) -> None:
    """Link all similar pairs of left and right, but for such that links already
    join.  In a whole region every document is on both sides."""
    reach, main, cells = 2 * (1 - sets.percent / 100) + 1e-9, None, [(left, right)]
    while cells:
        left, right = cells.pop()
        if main is not None:
            left = left[sets.group[left] != sets.group[main]]
        if not len(left) or not len(right):
            continue
        pivots = right[np.unique(np.linspace(0, len(right) - 1, FEW_PIVOTS).astype(int))]
        to_left = np.array([sets.far(p, left) for p in pivots.tolist()])
        to_right = np.array([sets.far(p, right) for p in pivots.tolist()])
        if whole and main is None:
            main = pivots[np.bincount(sets.group, minlength=len(sets.group))[sets.group[pivots]].argmax()]
        if len(right) <= len(pivots):
            continue
        cell, open_ = to_right.argmin(0), to_left <= to_left.min(0) + reach
        for k in range(len(pivots)):
            inner = left[open_[k]], right[cell == k]
            if len(inner[1]) < len(right):
                cells.append(inner)
                continue
            for i in inner[0].tolist():  # pivots don't tell these apart
                others = right[sets.group[right] != sets.group[i]]
                if len(others) and (main is None or sets.group[i] != sets.group[main]):
                    sets.far(i, others)


def place(part: pa.Table, percent: int) -> pa.Table:
    """For each document of a part of a region, with the region's pivots: links
    to pivots, its cell, and the cells where it has to look for others."""
    sets = Sets(part, percent)
    pivots, names = np.flatnonzero(part["pivot"].to_numpy()), part["name"].to_pylist()
    every = np.arange(len(names))
    common = np.array([sets.common(p, every) for p in pivots.tolist()])
    union = sets.size[pivots][:, None] + sets.size - common
    near, far = 100 * common >= percent * union, 1 - common / union
    linked = near[:, pivots]
    for _ in pivots:  # whatever links lead to
        linked = linked @ linked
    settled = near[linked[linked.sum(1).argmax()]].any(0)
    # only a region as a whole can settle: elsewhere what one leaves to the other may have been left before
    settled &= part["whole"].to_numpy()
    open_ = (far <= far.min(0) + 2 * (1 - percent / 100) + 1e-9) & ~settled & part["left"].to_numpy()
    right = part["right"].to_numpy()
    return pa.table(
        {
            "region": part["region"],
            "name": part["name"],
            "weight": part["weight"],
            "links": pa.array([[names[pivots[k]] for k in np.flatnonzero(near[:, i]) if pivots[k] != i] for i in every], pa.list_(pa.binary())),
            "cell": pa.array(far.argmin(0), mask=~right),
            "open": pa.array([np.flatnonzero(open_[:, i]).tolist() for i in every], pa.list_(pa.int64())),
        }
    )


def similar_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of (name, n_shingles, shared, n_rare)."""
    pair = "a binary, b binary"
    rare = F.slice("shared", F.lit(1), F.col("n_rare"))
    posts = nodes.select("name", F.size("shared").alias("weight"), F.explode(rare).alias("shingle"))
    middle = F.min(F.struct(F.xxhash64("name").alias("draw"), "name"))
    met = posts.groupBy("shingle").agg(middle["name"].alias("region"), F.count("*").alias("n")).filter("n > 1")
    members = posts.join(met, "shingle").select("region", "name", "weight").distinct()
    yes = F.lit(True)
    members = written(members.select(F.struct("region", F.lit("").alias("cells")).alias("region"), "name", "weight", yes.alias("left"), yes.alias("right"), yes.alias("whole")))
    # the shingles themselves travel once, when it is known who meets whom
    sets = nodes.select("name", "n_shingles", "shared")

    def join(block: pa.Table) -> pa.Table:
        found = Sets(block, percent)
        left, right = (np.flatnonzero(block[side].to_numpy()) for side in ("left", "right"))
        join_cells(found, left, right, block["whole"][0].as_py())
        links = np.array(found.links, np.int64).reshape(-1, 2)
        return pa.table({"a": block["name"].take(pa.array(links[:, 0])), "b": block["name"].take(pa.array(links[:, 1]))})

    def joined(members: DataFrame, *by: str) -> DataFrame:
        return members.join(sets, "name").select(*by, "name", "n_shingles", "shared", "left", "right", "whole").groupBy(*by).applyInArrow(join, pair)

    def placed(part: pa.Table) -> pa.Table:
        return place(part, percent)

    links, weight = [], F.sum("weight").alias("total")
    while True:
        totals = written(members.groupBy("region").agg(weight, F.sum(F.when(F.col("left"), F.col("weight"))).alias("lefts")))
        large = totals.filter(F.col("total") > 4 * BLOCK_SHINGLES)
        links.append(joined(members.join(large, "region", "left_anti"), "region"))
        if large.isEmpty():
            break
        # pivots go to every part of their region, all others to one
        rows = members.join(large.select("region", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("parts")), "region")
        nth = F.row_number().over(Window.partitionBy("region").orderBy(F.desc("right"), F.xxhash64("name"), "name"))
        pivots = rows.select("region", "name", nth.alias("nth")).filter(F.col("nth") <= PIVOTS).select("region", "name", yes.alias("pivot"))
        rows = written(rows.join(pivots, ["region", "name"], "left").fillna(False, ["pivot"]))
        everywhere, one = F.sequence(F.lit(0), F.col("parts") - 1), F.array(F.pmod(F.xxhash64("name"), "parts").cast("int"))
        dealt = rows.withColumn("part", F.explode(F.when(F.col("pivot"), everywhere).otherwise(one))).join(sets, "name")
        kind = members.schema["region"].dataType.simpleString()
        found = dealt.groupBy("region", "part").applyInArrow(placed, f"region {kind}, name binary, weight int, links array<binary>, cell long, open array<long>")
        found = written(found.dropDuplicates(["region", "name"]))  # pivots come back from every part
        links.append(found.select(F.col("name").alias("a"), F.explode("links").alias("b")))

        def inner(cell: Column) -> Column:
            region = F.struct("region.region", F.concat("region.cells", F.lit("/"), cell.cast("string")).alias("cells"))
            return region.alias("region")

        looking = found.select("region", "name", "weight", F.explode("open").alias("cell")).select(inner(F.col("cell")), "name", "weight", yes.alias("left"), (~yes).alias("right"))
        core = found.filter("cell IS NOT NULL").select(inner(F.col("cell")), "name", "weight", (~yes).alias("left"), yes.alias("right"))
        sides = looking.union(core).groupBy("region", "name", "weight").agg(F.bool_or("left").alias("left"), F.bool_or("right").alias("right"))
        cells = written(sides.withColumn("whole", ~yes))
        # cells where nobody looks are done; those that pivots hardly divide are joined in blocks
        before = totals.select(F.struct("region.region", "region.cells").alias("outer"), F.col("total").alias("was"))
        outer = F.struct("region.region", F.regexp_replace("region.cells", "/[0-9]+$", "").alias("cells"))
        now = cells.groupBy("region").agg(weight, F.sum(F.when(F.col("left"), F.col("weight"))).alias("lefts"), F.sum(F.when(F.col("right"), F.col("weight"))).alias("rights"))
        now = written(now.filter("lefts > 0 AND rights > 0").withColumn("outer", outer).join(before, "outer").withColumn("divided", F.col("total") < 0.8 * F.col("was")))
        links.append(joined(in_blocks(cells, now.filter("NOT divided")), "region", "i", "j"))
        members = cells.join(now.filter("divided"), "region", "left_semi")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def in_blocks(cells: DataFrame, sizes: DataFrame) -> DataFrame:
    """Every left part of a cell with every right part, each of bounded size."""
    parts = sizes.select("region", *[F.ceil(F.col(s) / BLOCK_SHINGLES).cast("int").alias(s) for s in ("lefts", "rights")])
    rows, sides = cells.join(parts, "region"), []
    for side, own, other, count, others in (("left", "i", "j", "lefts", "rights"), ("right", "j", "i", "rights", "lefts")):
        part = rows.filter(side).withColumn(own, F.pmod(F.xxhash64("name"), count).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.col(others) - 1)))
        sides.append(part.select("region", "i", "j", "name", F.lit(side == "left").alias("left"), F.lit(side == "right").alias("right"), "whole"))
    return sides[0].union(sides[1])


def near_duplicates(
    docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id that
    links lead to.  Documents link where their sets of word shingles have a
    Jaccard similarity of at least `percent` / 100.

    Null and empty texts and such without words have no shingles and no links;
    a text of fewer than `shingle_words` words is one shingle; equal texts are
    always linked; an empty table gives an empty one.
    """
    kind = docs.schema[id].dataType.simpleString()
    profiles = written(
        with_corpus_counts(
            docs,
            text,
            {"id": f"`{id}`"},
            partial(shingle_counts, n=shingle_words),
            partial(profile_block, n=shingle_words, percent=percent),
            f"id {kind}, n_shingles long, name binary, shared array<long>, n_rare int",
            COUNT_BYTES,
        )
    )
    nodes = written(profiles.filter("shared IS NOT NULL").drop("id").dropDuplicates(["name"]))
    roots = components(similar_links(nodes, percent))
    names = profiles.filter("name IS NOT NULL").groupBy("name").agg(F.min("id").alias("least"))
    names = names.join(roots.withColumnRenamed("node", "name"), "name", "left").withColumn("root", F.coalesce("root", "name"))
    least = names.groupBy("root").agg(F.min("least").alias("component_id"))
    found = profiles.select("id", "n_shingles", "name").join(names.join(least, "root").select("name", "component_id"), "name", "left")
    return found.select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def one_of_each(docs: DataFrame, text: str = "text") -> DataFrame:
    """One document of each group of near duplicates, and all others.

    Of repeated rows one stays, unless their text is null or has no words: such
    documents are like no other and all stay.  An empty table stays empty.
    """
    keyed = with_row_key(docs)
    groups = near_duplicates(keyed, text, ROW_KEY)
    stays = F.max((F.col(ROW_KEY) == F.col("component_id")).cast("long"))
    return take_copies(keyed, groups.groupBy(ROW_KEY).agg(stays.alias("copies"), F.count("*").alias("rows")))


def documents_groups(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
