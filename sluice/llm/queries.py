"""The operators of this package with production settings, each over a whole table of a folder.

Every function takes the session and a folder with ``<table>.parquet`` and returns one row per row of
the table, per piece or per result. Tokenizer files are in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sluice.llm.byte_pairs import encoding_digests
from sluice.llm.filter_audit import filter_audit
from sluice.llm.language import identify_languages
from sluice.llm.main_text import extracted_pages
from sluice.llm.near_copies import near_copies
from sluice.llm.near_vectors import near_vectors
from sluice.llm.neighbours import nearest_vectors
from sluice.llm.packing import packed_documents
from sluice.llm.phrases import phrases
from sluice.llm.recurrent import document_scores
from sluice.llm.sharding import shard_digests
from sluice.llm.toxicity import toxic_documents
from sluice.llm.warc import archived_pages
from sluice.sources.tables import table_path


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(base, table))


def vector_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of vectors linked by a cosine of 0.95 or more."""
    return near_vectors(_read(spark, base, "embeddings"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    return identify_languages(_read(spark, base, "documents"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """The article text of every web page."""
    return extracted_pages(_read(spark, base, "pages"))


def document_near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap in four fifths of their union."""
    return near_copies(_read(spark, base, "documents"), shingle_words=4)


def document_likelihoods(spark: SparkSession, base: str) -> DataFrame:
    """The log-probability of every whole document under a recurrent model and a unigram base."""
    return document_scores(_read(spark, base, "documents"))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes."""
    return shard_digests(_read(spark, base, "documents"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    return encoding_digests(_read(spark, base, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def document_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packed_documents(_read(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def vector_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest_vectors(_read(spark, base, "embeddings"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones."""
    return toxic_documents(_read(spark, base, "documents"), _read(spark, base, "labels"))


def archived_page_records(spark: SparkSession, base: str) -> DataFrame:
    """Every web page's record, read back from web archives written for it."""
    return archived_pages(_read(spark, base, "pages"))


def document_filter_audit(spark: SparkSession, base: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return filter_audit(_read(spark, base, "documents"), _read(spark, base, "labels"))


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return phrases(_read(spark, base, "documents"))
