"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read back by the next: documents that fail the quality
rules go, one document of each group of near duplicates stays, personal data is replaced by its
kind, sources are repeated to meet their target weights, and what is left is packed.

Every stage but the last returns the columns of ``documents``. Null and empty texts fail the
quality rules; repeated rows are near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import host_quality, mixing, near_duplicates, packing, personal_data
from tillwise.llm import queries as q
from tillwise.llm.tables import stored


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, from hosts that pass them."""
    return host_quality.judge(docs, docs.columns).where("kept").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs, q.SHINGLE_WORDS, q.MAX_DISTANCE)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return mixing.mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in training sequences."""
    return packing.pack(docs, q.word_tokenizer(), q.SEQUENCE_END_ID, q.SEQUENCE_TOKENS)


STAGES = [
    ("quality", quality),
    ("near_duplicates", one_of_each),
    ("personal_data", without_personal_data),
    ("source_mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
