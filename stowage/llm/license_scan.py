"""License notices in texts, found by diagonal voting.

Every run of GRAM words of a text is joined by hash to the places where license
templates have it.  A notice that follows a template gives matches with one
difference between text place and template place: a diagonal.  Diagonals collect
votes, neighbouring ones are merged so that a few added or dropped words do no
harm, and a span counts when it holds enough of its template in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stowage.llm.mapped import kept

GRAM = 3
#: Diagonals this far apart still belong to one span.
SLACK = 3
#: Least share of a template's grams in a span.
LEAST = 0.6

#: Short phrases that always count: words and label.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))

#: Notices as they usually stand in texts: label and wording.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _following(words: Column, n: int) -> Column:
    """Each word with the next n - 1, which are null past the end."""
    return F.arrays_zip(*[F.slice(words, i + 1, F.size(words)).alias(f"w{i}") if i else words.alias("w0") for i in range(n)])


def template_grams(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """(gram, template, label, place, n_grams) of all templates."""
    rows = [(i, label, text.split()) for i, (label, text) in enumerate(templates)]
    words = spark.createDataFrame(rows, "template int, label string, words array<string>")
    grams = words.select("template", "label", (F.size("words") - GRAM + 1).alias("n_grams"), F.posexplode(_following(F.col("words"), GRAM)).alias("place", "w"))
    return grams.filter("place < n_grams").select(F.xxhash64(*[f"w.w{i}" for i in range(GRAM)]).alias("gram"), "template", "label", "place", "n_grams")


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    phrases: tuple[tuple[str, str], ...] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
) -> DataFrame:
    """The `keep` columns of every document, n_words, `phrases` (array of
    (place, label)) and `spans` (array of (label, first_word, last_word, score)).

    Case doesn't count.  Null and empty texts have no words and no finds;
    repeated rows have the same ones; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    grams = template_grams(spark, templates)
    known = [r[0] for r in grams.select("gram").distinct().collect()]  # as many as the templates have
    held = [f"k{i}" for i in range(len(keep))]

    def phrase_label(w: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in phrases:
            fits = [w[f"w{i}"] == word for i, word in enumerate(phrase.split())]
            label = F.when(_all(fits), name).otherwise(label)
        return label

    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), F.lit(_WORD), F.lit(0))
    rows = docs.select(*[F.col(k).alias(h) for k, h in zip(keep, held, strict=True)], words.alias("words"))
    places = F.transform(
        _following(F.col("words"), GRAM),
        lambda w, i: F.struct(i.alias("place"), phrase_label(w).alias("label"), F.xxhash64(*[w[f"w{n}"] for n in range(GRAM)]).alias("gram")),
    )
    hits = F.filter(places, lambda p: p["label"].isNotNull() | p["gram"].isin(known))
    found = kept(rows.select(*held, F.size("words").cast("long").alias("n_words"), hits.alias("hits"))).withColumn("row", F.monotonically_increasing_id())

    votes = (
        found.select("row", F.explode("hits").alias("hit"))
        .select("row", "hit.place", "hit.gram")
        .withColumnRenamed("place", "at")
        .join(F.broadcast(grams), "gram")
        .groupBy("row", "template", "label", "n_grams", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > SLACK, F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "n_grams", "span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"))
        .withColumn("score", F.col("votes") / F.col("n_grams"))
        # matches strewn over more text than the template has are no notice
        .filter((F.col("score") >= LEAST) & (F.col("last") - F.col("first") < 2 * F.col("n_grams") + SLACK))
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("label", F.col("first").alias("first_word"), (F.col("last") + GRAM - 1).alias("last_word"), "score"))).alias("spans"))
    )

    def is_best(s: Column) -> Column:
        """No other span at the same place has more of its template."""
        return ~F.exists("spans", lambda t: (t["score"] > s["score"]) & (t["first_word"] <= s["last_word"]) & (t["last_word"] >= s["first_word"]))

    spans = spans.withColumn("spans", F.filter("spans", is_best))
    own = F.transform(F.filter("hits", lambda h: h["label"].isNotNull()), lambda h: F.struct(h["place"].alias("place"), h["label"].alias("label")))
    out = found.withColumn("phrases", own).drop("hits").join(spans, "row", "left")
    return out.select(*[F.col(h).alias(k) for k, h in zip(keep, held, strict=True)], "n_words", "phrases", "spans")


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def documents_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    places, names = F.col("phrases")["place"].cast("array<long>"), F.array_distinct(F.col("phrases")["label"])
    noticed = F.coalesce(F.col("spans")["label"], F.array().cast("array<string>"))
    best = F.coalesce(F.array_max(F.col("spans")["score"]), F.lit(0.0))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(names), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(names, noticed)), ",").alias("labels"),
        F.least(F.lit(1.0), F.greatest(best, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0))).alias("score"),
    )
