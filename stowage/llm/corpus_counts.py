"""Counts over a whole corpus, brought to the texts that need them.

Counts of n-grams outgrow any one machine, and a text needs few of them.  So
documents are dealt to blocks; each block sends its different keys, with its own
counts, to ranges of keys; each range adds up what the blocks sent and answers
each with the totals of just its keys.

No block sends to more than FAN ranges, and no range hears from more than FAN
blocks.  Where there are more blocks, those of FAN at a time first merge what they
send to a range; the merged runs are then dealt out further in the same way, and
the totals come back by the way the keys went.  So messages grow with the text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.text_arrays import packed, unpacked

#: Bytes of text in a block, on average.
BLOCK_BYTES = 12 << 20
#: Blocks that one range hears from, and ranges that one block sends to, at most; a power of two.
FAN = 256


def leading_bits(one_block: int, n_blocks: int) -> np.uint64:
    """Mask that keeps so many leading bits of a key for a single block, and one
    more each time the blocks double, so that different keys stay apart equally
    well at every size of the corpus."""
    return np.uint64((1 << 64) - (1 << max(1, 64 - one_block - (n_blocks - 1).bit_length())))


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending different keys as steps from one to the next.  Words go apart
    from the rest, so that the bits that the rest lacks can be left out."""
    word = (keys & np.uint64(1)) == 1
    rest = keys[~word]
    used = int(np.bitwise_or.reduce(rest, initial=0))
    lacking = max(0, (used & -used).bit_length() - 1)
    steps = [np.diff(k, prepend=np.uint64(0)) for k in (keys[word], rest >> np.uint64(lacking))]
    return packed(np.concatenate([np.array([len(steps[0]), lacking], np.uint64), *steps]))


def unpacked_keys(data: bytes) -> np.ndarray:
    """Inverse of `packed_keys`."""
    values = unpacked(data)
    n, lacking = int(values[0]), values[1]
    return np.sort(np.concatenate([np.cumsum(values[2 : n + 2], dtype=np.uint64), np.cumsum(values[n + 2 :], dtype=np.uint64) << lacking]))


class Totals:
    """Corpus totals of a block's keys, in their order, and over all words:
    how many there are, how many different ones, and how many occur once and twice."""

    def __init__(self, answers: pa.Table, n_blocks: int):
        rows = sorted(answers.select(["space", "totals", "words"]).to_pylist(), key=lambda r: r["space"])
        self.n_blocks = n_blocks
        self.counts = np.concatenate([unpacked(r["totals"]) for r in rows]).astype(np.int64)
        self.words = np.sum([r["words"] for r in rows], axis=0).tolist()
        self.n, self.different, self.once, self.twice = self.words


def _split_bits(n_runs: int) -> int:
    return (min(n_runs, FAN) - 1).bit_length()


def _dealt(owner: int, space: int, depth: int, bits: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """A run of ascending keys, which share their first `depth` bits, cut by the next `bits`."""
    first = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - depth - bits) if bits else np.zeros(0, np.uint64)
    first += np.uint64(space << (64 - depth) if depth else 0)
    cuts = [0, *np.searchsorted(keys, first).tolist(), len(keys)]
    parts = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.table(
        {
            "space": pa.array(range(space << bits, (space + 1) << bits), pa.int64()),
            "owner": pa.array([owner] * len(parts), pa.int64()),
            "keys": pa.array([packed_keys(keys[a:b]) for a, b in parts], pa.binary()),
            "counts": pa.array([packed(counts[a:b]) for a, b in parts], pa.binary()),
        }
    )


def _merged(runs: pa.Table) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The keys of each run, all different ones, and their counts added up."""
    each = [unpacked_keys(k.as_py()) for k in runs["keys"]]
    keys, at = np.unique(np.concatenate(each), return_inverse=True)
    total = np.bincount(at, np.concatenate([unpacked(c.as_py()) for c in runs["counts"]]), len(keys))
    return each, keys, total.astype(np.int64)


def _answers(runs: pa.Table, each: list[np.ndarray], keys: np.ndarray, total: np.ndarray, words: list[int]) -> pa.Table:
    return pa.table(
        {
            "space": runs["space"],
            "owner": runs["owner"],
            "totals": pa.array([packed(total[np.searchsorted(keys, k)]) for k in each], pa.binary()),
            "words": pa.array([words] * len(each), pa.list_(pa.int64())),
        }
    )


def added_up(sent: DataFrame, n_runs: int, depth: int) -> DataFrame:
    """(space, owner, totals, words) that answer what `n_runs` runs of keys sent:
    (space, owner, keys, counts), where a space is all keys with the same `depth` first bits."""
    answer = "space long, owner long, totals binary, words array<long>"
    if n_runs <= FAN:

        def add(runs: pa.Table) -> pa.Table:
            each, keys, total = _merged(runs)
            word = total[(keys & np.uint64(1)) == 1]
            return _answers(runs, each, keys, total, [int(word.sum()), *(int(x.sum()) for x in (word > 0, word == 1, word == 2))])

        return sent.groupBy("space").applyInArrow(add, answer)

    n_merged = -(-n_runs // FAN)
    bits = _split_bits(n_merged)

    def merge(runs: pa.Table) -> pa.Table:
        _, keys, total = _merged(runs)
        return _dealt(runs["owner"][0].as_py() // FAN, runs["space"][0].as_py(), depth, bits, keys, total)

    def hand_back(runs: pa.Table, answers: pa.Table) -> pa.Table:
        each, keys, _ = _merged(runs)
        totals = Totals(answers, n_runs)
        return _answers(runs, each, keys, totals.counts, totals.words)

    together = sent.groupBy("space", F.expr(f"owner div {FAN}"))
    answers = added_up(together.applyInArrow(merge, "space long, owner long, keys binary, counts binary"), n_merged, depth + bits)
    return together.cogroup(answers.groupBy(F.expr(f"space div {1 << bits}"), "owner")).applyInArrow(hand_back, answer)


def with_corpus_counts(
    docs: DataFrame,
    text: str,
    columns: dict[str, str],
    keys_of: Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]],
    finish: Callable[[pa.Table, Totals], pa.Table],
    schema: str,
    block_bytes: int | None = None,
) -> DataFrame:
    """What `finish` makes of each block of documents and its totals.

    A block is a table of `text` (no nulls) and `columns` (name: expression).
    `keys_of` gets it with the number of blocks and gives its ascending different
    keys and how often it counts each; odd keys stand for words.  `finish` has to find the same keys in the block.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(1, -(-size // (block_bytes or BLOCK_BYTES)))
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"), *[F.expr(e).alias(c) for c, e in columns.items()])
    blocks = rows.withColumn("block", F.pmod(F.xxhash64(*rows.columns), F.lit(n)))
    bits = _split_bits(n)

    def send(block: pa.Table) -> pa.Table:
        return _dealt(block["block"][0].as_py(), 0, 0, bits, *keys_of(block, n))

    sent = blocks.groupBy("block").applyInArrow(send, "space long, owner long, keys binary, counts binary")
    return (
        blocks.groupBy("block")
        .cogroup(added_up(sent, n, bits).groupBy("owner"))
        .applyInArrow(lambda block, answer: finish(block, Totals(answer, n)), schema)
    )
