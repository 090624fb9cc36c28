"""Quality rules combined by weak supervision.

Each rule votes good or bad on a document, or abstains.  How far each rule can
be trusted is not given: expectation-maximisation estimates every rule's
accuracy and the share of good documents from how the votes of all documents
agree.  A document is kept if it is probably good given its votes, so no single
rule has to pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowage.llm.mapped import map_texts
from stowage.llm.text_arrays import IS_SPACE, mixed, ngrams, sums, words

WINDOW = 5
SYMBOLS = b"#*$%&|<>"

FIELDS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, votes int"
)

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_IS_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first byte of a code point
_IS_CAPITAL = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_IS_SMALL = (np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)


@dataclass(frozen=True)
class Rule:
    """Votes bad where the measure is above `bad`, good where it is at most
    `good`, and abstains between them and on texts of under `least` words."""

    measure: str
    good: float
    bad: float
    least: int = 10


#: Measures are shares of the words, except capitals (share of the letters) and
#: length (distance of the mean word length from 6 characters).
RULES = (
    Rule("symbols", 0.02, 0.2),
    Rule("marked_words", 0.05, 0.2),
    Rule("repeats", 0.05, 0.2),
    Rule("dup_lines", 0.3, 0.6),
    Rule("capitals", 0.2, 0.5),
    Rule("length", 2.5, 6.0),
    Rule("same_neighbour", 0.03, 0.15),
    Rule("exclaims", 0.05, 0.3),
)


def repeated_words(hashes: np.ndarray, bounds: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Per text, the words covered by windows that occur twice or more in it."""
    grams = ngrams(hashes, window)
    if not len(grams):
        return np.zeros(len(bounds) - 1, np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    whole = np.flatnonzero(text[: len(grams)] == text[window - 1 :])
    _, at, count = np.unique(
        grams[whole] ^ mixed(text[whole].astype(np.uint64)), return_inverse=True, return_counts=True
    )
    found = whole[count[at] > 1]
    cover = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + window, -1)
    return sums(np.cumsum(cover[:-1]) > 0, bounds)


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def measure_texts(texts: pa.Array, rules: tuple[Rule, ...] = RULES) -> list:
    """The columns FIELDS of some texts; votes has one base-3 digit per rule:
    0 abstains, 1 good, 2 bad."""
    w = words(texts, lower=False)
    n = np.diff(w.bounds)
    chars = sums(_IS_CHARACTER[w.data] & ~IS_SPACE[w.data], w.offsets)
    symbols = sums(_IS_SYMBOL[w.data], w.offsets)
    marked = np.add.reduceat(_IS_SYMBOL[w.data].view(np.uint8), w.starts, dtype=np.int64) > 0 if len(w.starts) else w.starts
    lines = np.array([duplicate_lines(t) for t in texts.to_pylist()], np.int64)
    repeats = repeated_words(w.hashes, w.bounds)
    same = np.zeros(len(w.hashes), bool)
    same[1:] = w.hashes[1:] == w.hashes[:-1]
    capitals = sums(_IS_CAPITAL[w.data], w.offsets)
    small = sums(_IS_SMALL[w.data], w.offsets)
    of = np.maximum(n, 1)
    measures = {
        "symbols": symbols / of,
        "marked_words": sums(marked, w.bounds) / of,
        "repeats": repeats / of,
        "dup_lines": lines / np.maximum(sums(w.data == 0x0A, w.offsets) + 1, 1),
        "capitals": capitals / np.maximum(capitals + small, 1),
        "length": np.abs(chars / of - 6),
        "same_neighbour": sums(same, w.bounds) / of,
        "exclaims": sums(w.data == 0x21, w.offsets) / of,
    }
    votes = np.zeros(len(n), np.int32)
    for rule in reversed(rules):
        x = measures[rule.measure]
        vote = np.where(x > rule.bad, 2, np.where(x <= rule.good, 1, 0))
        votes = votes * 3 + np.where(n >= rule.least, vote, 0).astype(np.int32)
    failed = (n < 10) | (100 * repeats > 20 * n)
    return [n, chars, symbols, lines, repeats, failed, votes]


#: Expected share of abstentions, good and bad votes of a rule on good documents.
PRIOR_RATES = np.array([0.05, 0.945, 0.005])


def posteriors(votes: np.ndarray, counts: np.ndarray, n_rules: int, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is good.

    Rules are taken to err independently of each other.  Each has its own rates
    of voting good, bad or neither on good and on bad documents.  As a rule is
    written for one fault and should spare sound text, PRIOR_RATES weigh as much
    as all documents in its rates on good ones.
    """
    if not len(votes):
        return np.zeros(0)
    digits = votes[:, None] // 3 ** np.arange(n_rules) % 3
    up, down = (digits == 1).sum(1), (digits == 2).sum(1)
    good = np.where(down > 0, 0.2 * up / np.maximum(up + down, 1), 0.9)
    told = np.eye(3)[digits]
    for _ in range(rounds):
        logs = []
        for share, prior_rates in ((good, counts.sum() * PRIOR_RATES), (1 - good, 1.0)):
            weight = counts * share
            rates = np.einsum("p,prv->rv", weight, told) + prior_rates
            rates /= rates.sum(1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.log(prior) + np.einsum("prv,rv->p", told, np.log(rates)))
        new = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -700, 700)))
        if np.abs(new - good).max(initial=0) < 1e-9:
            break
        good = new
    return good


def judge_quality(
    docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), rules: tuple[Rule, ...] = RULES, least: float = 0.5
) -> DataFrame:
    """The `keep` columns of every document, its measures, `quality` (the
    probability that it is good) and `kept`.

    Null and empty texts have no words, fail the base rule and are not kept;
    repeated rows are judged alike; an empty table gives an empty one.  The
    driver holds only the counts of vote patterns, at most 3 ** len(rules).
    """
    made = map_texts(docs, text, keep, FIELDS, partial(measure_texts, rules=rules))
    only = map_texts(docs, text, (), FIELDS, partial(measure_texts, rules=rules))
    patterns = only.filter("NOT base_failed").groupBy("votes").count().orderBy("votes").collect()
    votes = np.array([r["votes"] for r in patterns], np.int64)
    quality = posteriors(votes, np.array([r["count"] for r in patterns], float), len(rules))
    table = np.zeros(3 ** len(rules))
    table[votes] = quality
    known = F.get(F.lit(table.tolist()), F.col("votes"))
    return made.withColumn("quality", F.when(F.col("base_failed"), 0.0).otherwise(known)).withColumn(
        "kept", F.col("quality") >= least
    )


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that `judge_quality` keeps, with their own columns.

    Null and empty texts go; repeated rows stay or go together; an empty table
    stays empty.
    """
    inner = [f"c{i}" for i in range(len(docs.columns))]
    renamed = docs.toDF(*inner)
    judged = judge_quality(renamed, inner[docs.columns.index(text)], tuple(inner))
    return judged.filter("kept").select(*inner).toDF(*docs.columns)


def documents_quality(spark, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document of the corpus."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return judge_quality(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
