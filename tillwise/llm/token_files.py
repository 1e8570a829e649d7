"""Token files: the ids of every document in doc_id order, as Huffman-coded blocks.

A token table is a folder with two Parquet tables. ``codes`` has the length of each id's code,
from which the canonical codes follow. ``blocks`` has one row for each run of documents: their
ids and token counts, the place of the first id, the coded ids, and the bit at which every
256th id starts. Each block can be decoded by itself.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.huffman import Codebook, code_lengths
from tillwise.llm.tables import shared_folder, stored
from tillwise.llm.word_tokens import kept_encoder

# Ids in a block, beyond which it takes no further document.
BLOCK_IDS = 1 << 18
BLOCKS = ("shard int, start long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "payload binary, checkpoints binary")


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Encode whole texts in doc_id order, each with ``end_id`` behind it.

    Returns shard, start (ids before the document in its shard), doc_id, n_tokens and ids
    (little-endian unsigned 32-bit integers); shards follow each other in doc_id order, null
    first. Rows with equal doc_id and text may stand in either order, which is the same."""
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, shard, start = kept_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids = [i + end for i in words.encode(batch["text"])]
            counts = np.array([len(i) // 4 for i in ids], np.int64)
            yield pd.DataFrame({"shard": shard, "start": start + np.cumsum(counts) - counts,
                                "doc_id": batch["doc_id"].astype("Int64"), "n_tokens": counts, "ids": ids})
            start += int(counts.sum())

    order = ["doc_id", "hash"]
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("hash"))
            .repartitionByRange(*order).sortWithinPartitions(*order).drop("hash")
            .mapInPandas(encode, "shard int, start long, doc_id long, n_tokens long, ids binary"))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in batch["ids"]:
            found = np.bincount(np.frombuffer(ids, "<u4"), minlength=len(total))
            found[:len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"id": seen, "n": total[seen]})


def write_token_files(tokens: DataFrame, path: str) -> None:
    """Write ``tokenized`` documents, whose rows are read twice, as a new token table at ``path``.

    The codes follow the counts of ids over all documents. One row for each id of the
    vocabulary comes to the driver, whatever the number of documents."""
    counts = (tokens.select("ids").mapInPandas(_count, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).orderBy("id").toPandas())
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    codes = pd.DataFrame({"id": ids, "length": lengths.astype(np.int32)})
    tokens.sparkSession.createDataFrame(codes, "id long, length int").coalesce(1).write.parquet(f"{path}/codes")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(ids, lengths)
        for batch in batches:
            # A block ends with its shard, its batch, or enough ids.
            cut = (batch["n_tokens"].cumsum() - batch["n_tokens"]) // BLOCK_IDS
            for _, docs in batch.groupby([batch["shard"], cut], sort=False):
                all_ids = np.frombuffer(b"".join(docs["ids"]), "<u4")
                payload, checkpoints = book.encode(all_ids)
                yield pd.DataFrame({
                    "shard": docs["shard"].iloc[:1], "start": docs["start"].iloc[:1], "n_tokens": len(all_ids),
                    "doc_ids": [[None if pd.isna(d) else int(d) for d in docs["doc_id"]]],
                    "doc_tokens": [docs["n_tokens"].to_numpy()], "payload": [payload], "checkpoints": [checkpoints]})

    tokens.mapInPandas(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token table back: doc_id, start (ids of all documents before it), n_tokens and
    ids (little-endian unsigned 32-bit integers)."""
    codes = spark.read.parquet(f"{path}/codes").toPandas().sort_values("id")
    ids, lengths = codes["id"].to_numpy(np.int64), codes["length"].to_numpy(np.uint8)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        book = Codebook(ids, lengths)
        for batch in batches:
            for block in batch.itertuples():
                found = book.decode(block.payload, block.checkpoints, block.n_tokens).astype("<u4").tobytes()
                counts = np.asarray(block.doc_tokens, np.int64)
                ends = np.cumsum(counts)
                yield pd.DataFrame({
                    "shard": block.shard, "start": block.start + ends - counts,
                    "doc_id": pd.array(block.doc_ids, "Int64"), "n_tokens": counts,
                    "ids": [found[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), counts.tolist(), strict=True)]})

    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per shard, and so per partition that wrote the table, passes through the window.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored(blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
                    .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "shards")
    documents = blocks.mapInPandas(decode, "shard int, start long, doc_id long, n_tokens long, ids binary")
    return documents.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")


def new_token_folder(spark: SparkSession) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{shared_folder(spark)}/tillwise-llm/token-files-{uuid.uuid4().hex}"


def documents_to_token_files(documents: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode ``documents`` (doc_id, text) and write them as a token table at ``path``.

    ``tokenizer`` is the text of a tokenizer's JSON file. Null and empty texts have the end id
    alone; an empty table gives a token table without blocks."""
    write_token_files(stored(tokenized(documents, tokenizer, end_id), "tokens"), path)


ship_with_job(__name__)
