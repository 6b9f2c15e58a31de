"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with all their columns; the
last one returns the pieces of the packed sequences. ``run`` writes every stage's result as Parquet
and reads it again as the next one's input, so a stage never recomputes the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.language import with_known_language
from sluice.llm.near_copies import without_near_copies
from sluice.llm.packing import packed_documents
from sluice.llm.queries import tokenizer_file
from sluice.llm.toxicity import without_toxic
from sluice.session import RunFolder
from sluice.sources.tables import table_path


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop texts without letters and those in none of the corpus's languages."""
    return with_known_language(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop toxic texts, as learned from the folder's ``labels``."""
    return without_toxic(docs, spark.read.parquet(table_path(base, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packed_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_copies", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    folder = RunFolder(spark, "corpus")
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES:
        docs = folder.keep(stage(spark, docs, base))
    return docs
