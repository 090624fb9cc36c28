"""How far the sources of each language differ in their words.

Every source gives every word of its language a share: smoothed, so that words
that it lacks have one too.  Two sources are as far apart as their shares are:
the squared difference over the other's share, summed over all words.

Words that a source lacks all have its one smallest share.  So each pair starts
from what it would come to if neither source had any word, corrected for the
words of each from how often each share occurs.  Only words that both have need
their two shares together: a source at a time runs through its words, looks up
in an index by word who else has them, and adds up in an array with one place
per other source.  No pair of occurrences is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stowage.llm.mapped import written
from stowage.llm.text_arrays import LOWER, Words, mixed, slices, words

#: A word counts in a language from so many documents on.
LEAST_DOCUMENTS = 3
#: Words of its own that a source is reported with.
TOP_WORDS = 200
#: Shares are in parts of this.
WHOLE = 1_000_000_000
#: Words of sources that one task indexes, on average.
BLOCK = 1_000_000

_BYTE = np.arange(256)
#: Bytes between words of letters; characters beyond ASCII count as letters.
NO_LETTER = ~((LOWER >= 0x61) & (LOWER <= 0x7A) | (_BYTE >= 0x80))

_TERMS = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("documents", pa.int64())])


def term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each word by (lang, source), about a megabyte of text at a time."""
    for batch in batches:
        for at, texts in slices(batch.column(0)):
            w = words(texts, between=NO_LETTER)
            lang, source = (c.slice(at, len(texts)).dictionary_encode() for c in batch.columns[1:])
            group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy().astype(np.uint64)
            doc = np.repeat(np.arange(len(texts)), np.diff(w.bounds))
            key = w.hashes + mixed(group + np.uint64(1))[doc]
            order = np.argsort(key, kind="stable")  # keeps each word's documents in order
            key, doc = key[order], doc[order]
            new = np.ones(len(key), bool)
            new[1:] = key[1:] != key[:-1]
            new_doc = new.copy()
            new_doc[1:] |= doc[1:] != doc[:-1]
            first = np.flatnonzero(new)
            row = pa.array(doc[first])
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary_decode().take(row),
                    source.dictionary_decode().take(row),
                    spelled(w, order[first]),
                    pa.array(np.diff(np.append(first, len(key)))),
                    pa.array(np.add.reduceat(new_doc, first, dtype=np.int64) if len(first) else first),
                ],
                schema=_TERMS,
            )


def spelled(w: Words, which: np.ndarray) -> pa.Array:
    """Some of the words, lower-cased."""
    starts = w.starts[which]
    over = NO_LETTER[w.data]
    over[w.offsets[1:-1][w.offsets[1:-1] < len(over)]] = True  # a text may end in a letter, and the next start with one
    ends = np.append(np.flatnonzero(over), len(over))
    size = ends[np.searchsorted(ends, starts, side="right")] - starts
    offsets = np.concatenate([[0], np.cumsum(size)])
    letters = LOWER[w.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], size)]]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a word that occurs n times; null where there are no words at all."""
    of = F.nullif(total + terms, F.lit(0)).cast("decimal(20,0)")
    return 1 + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), of)


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def shared_words(block: pa.Table) -> pa.Table:
    """Per two sources, what the words of a block that both have add to the
    pair, beyond what each of the two adds alone."""
    lang = block["lang"][0].as_py()
    names = block["source"].combine_chunks().dictionary_encode()
    source, names = names.indices.to_numpy(), names.dictionary
    term = block["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    order = np.lexsort((source, term))
    source, term = source[order], term[order]
    p, absent = block["p"].to_numpy()[order], block["absent"].to_numpy()[order]
    ends = np.cumsum(np.bincount(term))
    begin = np.concatenate([[0], ends[:-1]])
    mine = np.argsort(source, kind="stable")
    bounds = np.searchsorted(source[mine], np.arange(len(names) + 1))

    def far(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a - b) ** 2 // b

    pairs = []
    for i in range(len(names)):
        own = mine[bounds[i] : bounds[i + 1]]
        size = ends[term[own]] - begin[term[own]]
        a = np.repeat(own, size)
        b = np.arange(len(a)) + np.repeat(begin[term[own]] - np.cumsum(size) + size, size)
        total = np.zeros(len(names), np.int64)
        np.add.at(total, source[b], far(p[a], p[b]) - far(p[a], absent[b]) - far(absent[a], p[b]) + far(absent[a], absent[b]))
        total[i] = 0
        others = np.flatnonzero(total)
        pairs.append((np.full(len(others), i), others, total[others]))
    a, b, value = (np.concatenate(c) for c in zip(*pairs, strict=True))
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(value, pa.int64())})


def source_divergence(
    docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least: int = LEAST_DOCUMENTS, top: int = TOP_WORDS
) -> DataFrame:
    """(lang, source, part, item, value, rank), from the largest value down, ties by item.

    Part `pair`: how far the source is from each other source of its language
    (item).  Part `term`: the `top` words that set it apart most from its
    language as a whole.  Words are runs of letters, A-Z lower-cased; those in
    fewer than `least` documents of the language are left out.

    Nulls count as empty texts, languages and sources; a source without words
    takes part in the pairs; a language without words has pairs of value 0;
    repeated rows each count; an empty table gives an empty one.
    """
    rows = docs.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(name) for c, name in ((text, "text"), (lang, "lang"), (source, "source"))])
    counts = rows.mapInArrow(term_counts, "lang string, source string, term string, n long, documents long")
    counts = counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    everywhere = Window.partitionBy("lang", "term")
    found = counts.withColumns({"lang_n": F.sum("n").over(everywhere), "documents": F.sum("documents").over(everywhere)})
    found = written(found.filter(F.col("documents") >= least).drop("documents"))

    # sources are few enough for all their pairs to be reported; written tables have a known
    # size, so that Spark broadcasts small ones and joins the others by key
    by_lang = found.groupBy("lang", "term").agg(F.first("lang_n").alias("n")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    by_source = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = rows.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").fillna(0)
    sources = written(sources.withColumn("absent", F.coalesce(share(F.lit(0), F.col("total"), F.col("terms")), F.lit(1))))

    shares = found.join(sources, ["lang", "source"]).select(
        "lang",
        "source",
        "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
        "absent",
    )
    shares = written(shares)

    n_blocks = max(1, -(-shares.count() // BLOCK))
    blocks = shares.select("lang", "source", "term", "p", "absent", F.pmod(F.xxhash64("term"), F.lit(n_blocks)).alias("block")).groupBy("lang", "block")
    together = blocks.applyInArrow(shared_words, "lang string, source string, item string, value long")

    # a source's own words against the others' smallest shares, both ways
    times = shares.groupBy("lang", "source", "p").agg(F.count("*").alias("times")).groupBy("lang", "source").agg(F.collect_list(F.struct("p", "times")).alias("own"))
    others = sources.groupBy("lang").agg(F.collect_list(F.struct("source", "absent")).alias("others"))
    alone = sources.join(times, ["lang", "source"], "left").join(others, "lang").select("*", F.explode("others").alias("other")).filter("source != other.source")
    p, q, own = F.col("absent"), F.col("other.absent"), F.coalesce("own", F.array().cast("array<struct<p:bigint,times:bigint>>"))

    def added(of) -> Column:
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, x: total + x["times"] * of(x["p"]))

    there = F.struct("source", F.col("other.source").alias("item"), (F.col("terms") * gap(p, q) + added(lambda x: gap(x, q) - gap(p, q))).alias("value"))
    back = F.struct(F.col("other.source").alias("source"), F.col("source").alias("item"), added(lambda x: gap(q, x) - gap(q, p)).alias("value"))
    alone = alone.select("lang", F.inline(F.array(there, back)))
    pairs = alone.union(together).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    own_words = shares.filter("p > q").select("lang", "source", F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order)).select(columns)
    return pairs.union(own_words.withColumn("part", F.lit("term")).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(columns))


def documents_sources(spark, tables_dir: str) -> DataFrame:
    """How far each language's sources lie apart, and the words that tell each one."""
    return source_divergence(spark.read.parquet(f"{tables_dir}/documents.parquet"))
