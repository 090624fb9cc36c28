"""Scoring texts with a smoothed n-gram model, as a weighted backoff automaton.

States are the n-grams seen in training.  From a state, an arc for each word
seen after it leads on and bears the word's log-probability; any other word
takes the failure arc, which bears the weight of backing off, to the state with
the first word left out, and tries again there.  Probabilities are counts
smoothed by the shorter state's: (count + strength * shorter) / (state's count +
strength), which leaves exactly strength / (state's count + strength) to the
failure arc.

Below single words stand letters: every count gives up a little, and what is
given up goes to all words there could be, by how often their letters and their
end occur.  So the chances of all words, seen or not, add up to one, and a word
that was never seen is the less likely the longer and stranger it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.corpus_counts import Totals, leading_bits, with_corpus_counts
from stowage.llm.text_arrays import IS_SPACE, LOWER, distinct, find, mixed, ngrams, slices, words

ORDER = 3
STRENGTH = 60.0

END = mixed(np.array([0xE0D], np.uint64))[0]
#: Leading bits that tell the n-grams of one block apart, one more each time the
#: blocks double: about one n-gram in a million shares a count with another.
#: Words have all 64.
GRAM_BITS = 42
#: Bytes that a lower-cased word can hold.
IN_WORDS = ~IS_SPACE & (LOWER == np.arange(256))


class Tokens(NamedTuple):
    """Tokens of some texts, each of which ends with END."""

    grams: list[np.ndarray]  # by n: key of the n-gram that ends at each token, 0 where it would leave its text
    bounds: np.ndarray  # of the texts
    spelling: np.ndarray | None  # log10 chance of each token's letters


def tokens_of(texts: pa.Array, n_blocks: int, order: int, letters: np.ndarray | None = None) -> Tokens:
    w = words(texts)
    tokens = np.insert(w.hashes, w.bounds[1:], END)
    bounds = w.bounds + np.arange(len(w.bounds))
    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
    grams = [tokens | np.uint64(1)]
    for n in range(2, order + 1):
        gram = np.zeros(len(tokens), np.uint64)
        gram[n - 1 :] = ngrams(tokens, n) & leading_bits(GRAM_BITS, n_blocks)
        gram[place < n - 1] = 0
        grams.append(gram)
    if letters is None:
        return Tokens(grams, bounds, None)
    spelled = np.add.reduceat(letters[w.data], w.starts) if len(w.starts) else np.zeros(0)
    return Tokens(grams, bounds, np.insert(spelled, w.bounds[1:], 0.0) + letters[256])


def letter_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs in words, and (256) words and texts end."""
    total = np.zeros(257, np.int64)
    for batch in batches:
        for _, part in slices(batch.column(0)):
            w = words(part)
            total[:256] += np.bincount(LOWER[w.data], minlength=256)
            total[256] += len(w.hashes) + len(part)
    yield pa.RecordBatch.from_arrays([pa.array(range(257)), pa.array(total)], names=["letter", "n"])


def letter_chances(docs: DataFrame, text: str) -> np.ndarray:
    """log10 chance of each byte as the next one of a word, and of the word's end
    (256); 0 for bytes between words.  The end of a text is a word without letters."""
    texts = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")))
    counts = np.zeros(257)
    for r in texts.mapInArrow(letter_counts, "letter long, n long").groupBy("letter").agg(F.sum("n").alias("n")).collect():
        counts[r["letter"]] = r["n"]
    able = np.append(IN_WORDS, True)
    chances = np.where(able, (counts + 1) / (counts[able] + 1).sum(), 1.0)
    return np.log10(np.append(chances[:256][LOWER], chances[256]))


def gram_counts(block: pa.Table, n_blocks: int, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of a block and how often texts to learn from hold them."""
    keys, counts = [], []
    for at, part in slices(block["text"].combine_chunks()):
        tokens = tokens_of(part, n_blocks, order)
        learn = np.repeat(block["learn"].slice(at, len(part)).to_numpy(), np.diff(tokens.bounds))
        some, place = np.unique(np.concatenate(tokens.grams), return_inverse=True)
        keys.append(some)
        counts.append(np.bincount(place, np.tile(learn, order), len(some)).astype(np.int32))
    every = distinct(np.concatenate(keys))
    total = np.zeros(len(every), np.int64)
    for some, count in zip(keys, counts, strict=True):
        total[np.searchsorted(every, some)] += count
    return every, total


def traverse(known: np.ndarray, arcs: np.ndarray, fails: np.ndarray) -> list[float]:
    """Walk the automaton from left to right; gives the weight of each token's way.

    Rows stand for the length of the state before a token: `known` tells whether it
    has an arc for the token, `arcs` and `fails` the weights of that arc and of its
    failure arc.  At the start of a text no state has an arc, and failing is free.
    """
    longest, state, out = len(known) - 1, 0, []
    for has, arc, fail in zip(zip(*known.tolist()), zip(*arcs.tolist()), zip(*fails.tolist())):
        weight = 0.0
        while state and not has[state]:
            weight += fail[state]
            state -= 1
        out.append(weight + arc[state])
        if has[state]:
            state += state < longest
    return out


def score_block(block: pa.Table, totals: Totals, order: int, strength: float, letters: np.ndarray) -> pa.Table:
    texts = block["text"].combine_chunks()
    keys = distinct(np.concatenate([distinct(np.concatenate(tokens_of(part, totals.n_blocks, order).grams)) for _, part in slices(texts)]))
    n, different = totals.n, totals.different
    # each count gives up a share, as large as words seen once and twice suggest
    less = totals.once / (totals.once + 2 * totals.twice) if totals.once and totals.twice else 0.5
    given = less * different / n if n else 1.0
    out = []
    for _, part in slices(texts):
        tokens = tokens_of(part, totals.n_blocks, order, letters)
        begin = tokens.bounds[:-1]
        count = np.array([np.where(gram != 0, totals.counts[find(keys, gram)], 0) for gram in tokens.grams])
        chance = np.maximum(count[0] - less, 0) / max(n, 1) + given * 10**tokens.spelling
        # long unseen words have chances too small to be numbers, but not logarithms
        arcs, fails = np.zeros(count.shape), np.zeros(count.shape)
        arcs[0] = np.where(count[0] > 0, np.log10(np.maximum(chance, 1e-300)), np.log10(given) + tokens.spelling)
        for k in range(1, order):
            state = np.append(0, count[k - 1][:-1])
            state[begin] = 0
            chance = (count[k] + strength * chance) / (state + strength)
            arcs[k] = np.log10(np.maximum(chance, 1e-300))
            fails[k] = np.log10(strength / (state + strength))
        weights = traverse(count > 0, arcs, fails)
        base = np.log10((count[0] + 1) / (n + different + 1))
        out.append((np.diff(tokens.bounds), np.add.reduceat(count[0] > 0, begin, dtype=np.int64), np.add.reduceat(base, begin), np.add.reduceat(weights, begin)))
    n_tokens, n_known, base, score = (np.concatenate(column) for column in zip(*out, strict=True))
    return pa.table(
        {
            "id": block["id"],
            "learned": block["learn"],
            "n_tokens": n_tokens,
            "n_known": n_known,
            "train_tokens": np.full(len(block), n, np.int64),
            "base_score": base,
            "score": score,
        }
    )


def score_texts(docs: DataFrame, learn: str, text: str = "text", id: str = "doc_id", order: int = ORDER, strength: float = STRENGTH) -> DataFrame:
    """Score every document with a model learned from those where the SQL
    condition `learn` holds.

    Returns id, learned, n_tokens (words and one end), n_known (of them seen in
    training), train_tokens, base_score (add-one word model) and score, both
    log10 probabilities.  Null and empty texts have the end alone; repeated rows
    score alike and each counts in training; without training texts letters alone
    decide, all equally likely; an empty table gives an empty one.
    """
    letters = letter_chances(docs.filter(learn), text)
    kind = docs.schema[id].dataType.simpleString()
    return with_corpus_counts(
        docs,
        text,
        {"id": f"`{id}`", "learn": f"coalesce({learn}, false)"},
        partial(gram_counts, order=order),
        partial(score_block, order=order, strength=strength, letters=letters),
        f"id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    ).withColumnRenamed("id", id)


def documents_scores(spark, tables_dir: str) -> DataFrame:
    """Language-model score of every document; a seventh of them is held out of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = score_texts(docs, "crc32(cast(cast(doc_id AS string) AS binary)) % 7 != 2")
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
