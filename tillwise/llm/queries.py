"""The corpus operators applied to a folder of tables.

Each function takes (spark, folder) and returns one row per document, vector pair or piece of
the whole table. Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    clusters,
    hard_negatives,
    host_quality,
    languages,
    mixing,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    repeats,
    secret_scan,
    token_files,
)
from tillwise.llm.piece_counts import piece_count
from tillwise.llm.spans import joined

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
# Ids behind each document, in token tables and in training sequences.
TABLE_END_ID = 2
SEQUENCE_END_ID = 1
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NEIGHBOURS = 20
# Hard negatives score between these percentages of a positive.
NEGATIVE_WINDOW = 30, 90
ROUNDS_OF_LEARNING = 2


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def word_tokenizer() -> str:
    """The text of the tokenizer file for token tables and training sequences."""
    return _tokenizer(WORD_TOKENIZER).decode("utf-8")


def _count_of(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    return (_documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    piece_count(F.col("text"), _tokenizer(PIECE_MODEL)).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    return mixing.repetitions(_documents(spark, folder).select("doc_id", "text", "source")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.col("mix.times")).alias("taken"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token table, read it back, and give place and checksum of each."""
    path = token_files.new_token_folder(spark)
    token_files.documents_to_token_files(
        _documents(spark, folder), word_tokenizer(), TABLE_END_ID, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates.near_duplicates(_documents(spark, folder), SHINGLE_WORDS, MAX_DISTANCE)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it and its host pass."""
    judged = host_quality.judge(_documents(spark, folder), ["doc_id"])
    return judged.select("row.doc_id", "stats.n_words", "stats.word_chars", "stats.n_symbols",
                         "stats.n_dup_lines", "stats.n_repeat_words", "base_failed", "kept")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    packed = packing.pack(_documents(spark, folder), word_tokenizer(), SEQUENCE_END_ID, SEQUENCE_TOKENS)
    return packed.select("doc_id", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data in every document, counted by kind, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, folder).select("doc_id", "text"))
    base = F.filter("pii", lambda s: s["kind"].isin(*personal_data.ALWAYS))
    return found.select("doc_id", *[_count_of("pii", kind).alias(f"n_{kind}") for kind in personal_data.ALWAYS],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("pii")).alias("spans"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, counted by kind, and all spans."""
    found = secret_scan.find_secrets(_documents(spark, folder).select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", *[_count_of("secrets", kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
                        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with the largest inner product with every twentieth vector."""
    return nearest.top_k(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0, NEIGHBOURS)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and the checksum of the rest."""
    return repeats.remove_repeats(_documents(spark, folder)).drop("kept")


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and its five best rows of the same label, the ten best rows of
    other labels that are clearly less similar.

    Labels of every seventh vector are moved to the next, so that labels are not always those
    that the vectors suggest."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").withColumn("label", moved)
    return hard_negatives.hard_negatives(vectors, F.col("vec_id") % 100 == 0, 256, 5, 10, *NEGATIVE_WINDOW)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its squared distance, and a checksum of the centroid."""
    assigned, centres = clusters.cluster(
        spark.read.parquet(f"{folder}/embeddings.parquet"), dims=64, scale=1024, k=8, rounds=10, seed=3)
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return assigned.join(centres.withColumn("centroid_sha256", F.sha2(components, 256)).drop("centroid"), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by its text, learned from two thirds of the labelled ones;
    ``held_out`` marks the others, which tell how often it is right."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    documents = _documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = languages.learn(documents.where(~F.col("held_out")), languages.letter_pieces(_tokenizer(PIECE_MODEL)), ROUNDS_OF_LEARNING)
    return (documents.withColumn("found", languages.language_of(F.col("text"), model))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
