"""Packing documents into as few sequences of fixed length as possible.

Which documents go together depends on their lengths only, so the plan is made
from the number of documents of each length, a table that never has more rows
than a sequence has tokens.  Large lengths follow the linear grouping scheme:
they are cut into groups of equally many documents and rounded up to the
largest of their group; a linear programme finds how often to use each
combination of these few sizes; actual documents take the places.  What remains
is put in by best fit, largest first.  Spark numbers the documents of each
length, and each looks up its place in the plan.
"""

from __future__ import annotations

import os
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.mapped import kept, map_texts
from stowage.llm.token_ids import word_ids

CAPACITY = 2048
GROUPS = 16
#: Lengths over this share of a sequence are large.  Each share gives a plan, and
#: the one with the fewest sequences wins: where small documents are too few to
#: fill what rounding up leaves open, fewer large ones (at 1, none) do better.
LARGE = (0.2, 0.3, 0.5, 1.0)


def best_combinations(sizes: list[int], wanted: list[int], capacity: int, rounds: int = 400) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of sizes so that every size is there
    as often as wanted, in the fewest bins: the linear programme, solved by
    adding the combination that the present prices favour."""
    n = len(sizes)
    basis = np.diag([capacity // s for s in sizes]).astype(float)
    demand = np.array(wanted, float)
    for _ in range(rounds):
        price = np.linalg.solve(basis.T, np.ones(n))
        value = np.zeros(capacity + 1)
        last = np.full(capacity + 1, -1)
        for room in range(min(sizes), capacity + 1):  # most valuable combination by room
            value[room], last[room] = value[room - 1], -1
            for i, s in enumerate(sizes):
                if s <= room and value[room - s] + price[i] > value[room] + 1e-12:
                    value[room], last[room] = value[room - s] + price[i], i
        if value[capacity] <= 1 + 1e-7:
            break
        new, room = np.zeros(n), capacity
        while room >= min(sizes):
            if last[room] < 0:
                room -= 1
            else:
                new[last[room]] += 1
                room -= sizes[last[room]]
        use, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, new)
        ratio = np.where(change > 1e-9, use / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = new
    return [(basis[:, i].astype(int), x) for i, x in enumerate(np.linalg.solve(basis, demand)) if x > 1e-9]


class Plan:
    """Runs of documents of one length in runs of bins: the i-th of them, from
    number `first` on, goes to bin `bin` + i at `offset`."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = counts.astype(np.int64).copy()  # by length
        self.next = np.zeros_like(self.left)
        self.capacity, self.bins = capacity, 0
        self.runs: list[tuple[int, int, int, int]] = []  # length, first, bin, offset
        self.open: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by room: bin, number

    def put(self, length: int, number: int, bin_: int, room: int) -> None:
        self.runs.append((length, int(self.next[length]), bin_, self.capacity - room))
        self.next[length] += number
        self.left[length] -= number

    def use(self, combination: list[tuple[int, int]], bins: int) -> None:
        """Fill new bins with documents of the given (low, high] lengths, longest first."""
        parts = [(self.bins, bins, self.capacity)]
        self.bins += bins
        for low, high in combination:
            length, new = high, []
            for bin_, number, room in parts:
                while number:
                    while length > low and not self.left[length]:
                        length -= 1
                    if length == low:
                        new.append((bin_, number, room))
                        break
                    n = min(number, int(self.left[length]))
                    self.put(length, n, bin_, room)
                    new.append((bin_, n, room - length))
                    bin_, number = bin_ + n, number - n
            parts = new
        for bin_, number, room in parts:
            self.open[room].append((bin_, number))

    def fit(self) -> None:
        """Put everything left where least room remains, longest first."""
        for length in range(self.capacity, 0, -1):
            room = length
            while self.left[length]:
                while room <= self.capacity and not self.open[room]:
                    room += 1
                if room > self.capacity:  # new bins, each filled with as many as fit
                    number = -(-int(self.left[length]) // (self.capacity // length))
                    self.open[self.capacity].append((self.bins, number))
                    self.bins += number
                    room = self.capacity
                bin_, number = self.open[room].pop()
                n = min(number, int(self.left[length]))
                self.put(length, n, bin_, room)
                if n < number:
                    self.open[room].append((bin_ + n, number - n))
                self.open[room - length].append((bin_, n))
                if room - length >= length:
                    room -= length


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS, large: tuple[float, ...] = LARGE) -> Plan:
    """Plan for counts[length] documents of each length, 0 to capacity."""
    return min((_plan(counts, capacity, groups, share) for share in large), key=lambda plan: plan.bins)


def _plan(counts: np.ndarray, capacity: int, groups: int, large: float) -> Plan:
    plan = Plan(counts, capacity)
    low = int(capacity * large)
    many = np.cumsum(counts[low + 1 :])
    if len(many) and many[-1]:
        cuts = np.searchsorted(many, many[-1] * np.arange(1, groups + 1) / groups) + low + 1
        edges = [low, *sorted({int(c) for c in cuts})]
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        wanted = [int(counts[a + 1 : b + 1].sum()) for a, b in spans]
        for combination, times in best_combinations([b for _, b in spans], wanted, capacity):
            places = [spans[i] for i in range(len(spans) - 1, -1, -1) for _ in range(combination[i])]
            plan.use(places, int(times))
    plan.fit()
    return plan


def cut_tokens(texts: pa.Array, path: str, capacity: int, end: int) -> list:
    ids, edges = word_ids(path).encode_texts(texts, end)
    out = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        out.append([{"start": s - a, "length": min(capacity, b - s), "ids_crc32": zlib.crc32(ids[s : min(s + capacity, b)])} for s in range(a, b, capacity)])
    return [pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])))]


def pack_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    capacity: int = CAPACITY,
    end: int = 0,
) -> DataFrame:
    """Per piece of every document: the `keep` columns, piece (from 0), start
    and length in the document's ids, ids_crc32, sequence_id and offset there.

    Every document ends with the id `end`, so null and empty texts have a piece
    of one id.  Only documents of over `capacity` ids are cut.  Repeated rows
    are packed as often as they occur; an empty table gives an empty one.
    `tokenizer` is a tokenizer file whose tokens never span white space, by
    default word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    cut = map_texts(
        docs, text, keep, "pieces array<struct<start: long, length: long, ids_crc32: long>>", partial(cut_tokens, path=path, capacity=capacity, end=end)
    )
    held = [f"k{i}" for i in range(len(keep))]
    pieces = cut.toDF(*held, "pieces").select(*held, F.posexplode("pieces").alias("piece", "p")).select(*held, "piece", "p.*")
    pieces = kept(pieces).withColumn("part", F.spark_partition_id())
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = by_part.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).select("length", "part", "before")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    plan = plan_packing(counts, capacity)
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 4)
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy(F.lit(0))) - 1
    numbered = pieces.withColumn("number", number).join(by_part, ["length", "part"])
    numbered = numbered.select(*held, "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number"))

    def place(batches):
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length << 44 | number, side="right") - 1]
            where = [pa.array(run[:, 2] + number - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *where], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = numbered.drop("number").withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema
    for field in schema:
        field.nullable = True
    return numbered.mapInArrow(place, schema).toDF(*keep, "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_packed(spark, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
