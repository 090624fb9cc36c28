"""Making a training corpus from raw documents, stage by stage.

Each stage takes the Spark session, the documents that the one before it left
and the folder of the tables, and returns what it leaves.  All but the last
return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stowage.llm.near_duplicates import one_of_each
from stowage.llm.packing import pack_documents
from stowage.llm.quality_rules import keep_good
from stowage.llm.secret_scan import redact_secrets
from stowage.llm.source_mixing import mixed_documents
from stowage.sources.workspace import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that are probably of no use."""
    return keep_good(docs)


def different_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return one_of_each(docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return redact_secrets(docs)


def documents_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixed_documents(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", different_documents),
    ("secrets", documents_without_secrets),
    ("source mix", documents_by_weight),
    ("packing", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared
    checkpoint folder and read again, so a lost executor costs one stage at most.

    Documents with null or empty texts go in the first stage and repeated rows in
    the second; without documents there are no sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    out = run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
