"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

Only some toxic texts are ever confirmed, so the rest of a corpus is unlabelled
rather than clean.  The classifier minimises the non-negative
positive-unlabelled risk: the share `prior` of toxic texts corrects the loss of
treating unlabelled texts as clean, and that corrected part may not fall below
zero.  It is a logistic model on which words a text holds; a penalty leaves
weight only on words that tell.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.mapped import kept, map_texts
from stowage.llm.text_arrays import IS_MARK, words

#: Most texts that the driver fits the classifier on, by kind.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 3_000, 9_000
#: A word needs this many sampled texts to take part.
LEAST_TEXTS = 5


class Classifier(NamedTuple):
    words: np.ndarray  # ascending hashes
    weights: np.ndarray
    bias: float


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) pairs without repeats, by text."""
    w = words(texts, between=IS_MARK)
    text = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    order = np.lexsort((w.hashes, text))
    text, hashes = text[order], w.hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def word_lists(texts: pa.Array) -> list:
    text, hashes = distinct_words(texts)
    return [[hashes[text == i].tobytes() for i in range(len(texts))]]


def text_counts(batches):
    """How many texts hold each word, by batch of (copies, words)."""
    for batch in batches:
        copies, lists = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        names, at = np.unique(np.frombuffer(b"".join(lists), np.uint64), return_inverse=True)
        texts = np.bincount(at, np.repeat(copies, [len(x) // 8 for x in lists]), len(names)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(texts)], names=["word", "texts"])


def known_words(batches, vocabulary: np.ndarray):
    """The words of each text that are in the ascending vocabulary."""
    for batch in batches:
        lists = [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
        at = [np.searchsorted(vocabulary, x) for x in lists]
        ends = np.append(vocabulary, np.uint64(0))
        known = [x[(i < len(vocabulary)) & (ends[i] == x)].tobytes() for x, i in zip(lists, at, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, pa.binary())], names=["copies", "words"])


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, rounds: int = 300, penalty: float = 4e-4, speed: float = 0.8) -> Classifier:
    """Proximal gradient descent on the non-negative risk."""
    if not toxic or not unlabelled:
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), -5.0)
    lists = [*toxic, *unlabelled]
    text = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    names, at, count = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    frequent = count >= min(LEAST_TEXTS, len(toxic))
    place = np.cumsum(frequent) - 1
    text, at = text[frequent[at]], place[at[frequent[at]]]
    names = names[frequent]
    positive = np.arange(len(lists)) < len(toxic)
    weights, bias = np.zeros(len(names)), float(np.log(prior / (1 - prior)))
    seen, seen_bias = np.zeros(len(names)), 0.0
    for _ in range(rounds):
        score = bias + np.bincount(text, weights[at], len(lists))
        p = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        as_clean = -np.log1p(-np.minimum(p, 1 - 1e-12))
        rest = as_clean[~positive].mean() - prior * as_clean[positive].mean()
        slope = np.zeros(len(lists))
        if rest >= 0:  # the whole risk falls
            slope[positive] = prior * (p[positive] - 1) / len(toxic) - prior * p[positive] / len(toxic)
            slope[~positive] = p[~positive] / len(unlabelled)
        else:  # the corrected part went below zero: undo that part alone
            slope[positive] = prior * p[positive] / len(toxic)
            slope[~positive] = -p[~positive] / len(unlabelled)
        gradient = np.bincount(at, slope[text], len(names))
        seen += gradient**2
        seen_bias += slope.sum() ** 2
        rate = speed / (np.sqrt(seen) + 1e-8)
        weights -= rate * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        bias -= 0.1 * slope.sum() / (np.sqrt(seen_bias) + 1e-8)
    told = np.flatnonzero(weights)
    return Classifier(names[told], weights[told], bias)


def score_texts(texts: pa.Array, model: Classifier) -> list:
    total = np.full(len(texts), model.bias)
    if len(model.words):
        w = words(texts, between=IS_MARK)
        at = np.minimum(np.searchsorted(model.words, w.hashes), len(model.words) - 1)
        hit = np.flatnonzero(model.words[at] == w.hashes)
        text = np.searchsorted(w.bounds, hit, side="right") - 1
        once = np.unique(text * len(model.words) + at[hit])
        total += np.bincount(once // len(model.words), model.weights[once % len(model.words)], len(texts))
    return [1 / (1 + np.exp(-np.clip(total, -700, 700)))]


def learn_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text") -> Classifier:
    """Fit on the texts of smallest hash, at most TOXIC_SAMPLE and
    UNLABELLED_SAMPLE of them, so that reruns fit the same ones.  All words that
    enough of these texts hold take part."""

    def sample(docs: DataFrame, most: int) -> DataFrame:
        few = docs.select(F.col(text).alias("text")).withColumn("order", F.xxhash64("text"))
        n = few.count()
        if n > 2 * most:  # leave the rest out before sorting
            few = few.filter(F.pmod("order", F.lit(1 << 20)) < int((1 << 20) * 1.5 * most / n) + 1)
        taken = few.select("order").orderBy("order").limit(most).groupBy("order").agg(F.count("*").alias("copies"))
        texts = few.join(F.broadcast(taken), "order").dropDuplicates(["order"])
        return kept(map_texts(texts, "text", ["copies"], "words binary", word_lists))

    samples = [sample(toxic, TOXIC_SAMPLE), sample(unlabelled, UNLABELLED_SAMPLE)]
    least = min(LEAST_TEXTS, samples[0].agg(F.sum("copies")).first()[0] or 0)
    counts = samples[0].union(samples[1]).mapInArrow(text_counts, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    frequent = counts.filter(F.col("texts") >= least).select("word").toArrow()["word"].to_numpy()
    work = partial(known_words, vocabulary=np.sort(frequent.view(np.uint64)))
    lists = [[np.frombuffer(r["words"], np.uint64) for r in s.mapInArrow(work, s.schema).collect() for _ in range(r["copies"])] for s in samples]
    return fit(*lists, prior)


def score_toxicity(docs: DataFrame, model: Classifier, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns of every document and `score`, the probability (0 to
    1) that its text is toxic.  Null and empty texts get the score of a text
    without telling words; an empty table gives an empty one."""
    return map_texts(docs, text, keep, "score double", partial(score_texts, model=model))


def documents_toxicity(spark, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of the held-out
    third of the documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    known = labels.filter(~held_out & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.01
    # the fit takes no more toxic texts than this, so their ids can go to the texts
    confirmed = known.filter("toxic = 1").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TOXIC_SAMPLE)
    toxic = docs.join(F.broadcast(confirmed), "doc_id", "left_semi")
    model = learn_toxicity(toxic, docs.filter(~held_out), min(max(prior, 0.001), 0.9))
    return (
        score_toxicity(docs, model)
        .withColumn("held_out", F.coalesce(held_out, F.lit(False)))
        .withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
        .select("doc_id", "held_out", "score", "predicted")
    )
