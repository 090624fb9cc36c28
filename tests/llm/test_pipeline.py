"""The whole corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
from stowage.llm.near_duplicates import one_of_each

FIELDS = "doc_id long, text string, lang string, source string, n_chars long, row string"


def test_every_stage_takes_effect_and_spares_sound_documents(spark, tmp_path):
    """All texts and the credential are made up for the test."""
    draw = random.Random(3)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 9))) for _ in range(900)]

    def prose(n):
        return ". ".join(" ".join(draw.choices(words, k=10)).capitalize() for _ in range(n)) + "."

    secret = "".join(draw.choices("0123456789abcdef", k=40))
    sound = [prose(draw.randint(5, 30)) for _ in range(120)]
    sound[4] += f' The token = "{secret}" was here.'
    copies = [sound[0]] * 5 + [sound[1] + " More"]
    texts = [*sound, *copies, None, "", " \n", "too short", "again and again " * 60]
    rows = [(i, t, "en", None if i % 9 == 8 else f"s{i % 3}", len(t or ""), None if i % 2 else "x") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[7]], FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.schema.names == [f.split()[0] for f in FIELDS.split(", ")]
        left.append(sorted(r["doc_id"] for r in docs.collect()))
    good, different, redacted, mixed = left
    assert good == sorted([*range(len(sound) + len(copies)), 7])
    assert len(different) == len(sound) and {*range(2, len(sound))} <= {*different}
    assert redacted == different and {*mixed} <= {*different}
    assert all(secret not in r["text"] for r in docs.collect())
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r["doc_id"] for r in packed}) == sorted({*mixed})


def test_no_documents_give_no_sequences(spark, tmp_path):
    spark.createDataFrame([], FIELDS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_rows_that_differ_only_in_which_column_is_null_all_stay(spark):
    docs = spark.createDataFrame([("one text of six words here", "a", None), ("quite another text of seven words", None, "a"), (None, "a", None), (None, None, "a")], "text string, b string, c string")
    assert one_of_each(docs).count() == 4
