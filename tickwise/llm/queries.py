"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, folder)``, where the folder holds one Parquet
dataset per table, and returns one row per document (per piece for packing).
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    byte_pairs,
    exact_copies,
    languages,
    line_rules,
    mixing,
    packing,
    quality_model,
    repeated_passages,
    shards,
    similar_documents,
    token_files,
)
from tickwise.session import checkpoint_dir
from tickwise.sources.tables import read_table


def held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are exact copies, and which copy stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    model = languages.train_languages(docs.filter(~held_out()))
    return languages.identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents survive line-first cleaning, with the counts that decide."""
    return line_rules.clean_lines(read_table(spark, folder, "documents")).drop("clean_text", "clean_share")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes or more that occur elsewhere."""
    return repeated_passages.remove_repeated_passages(read_table(spark, folder, "documents"), with_text=False)


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word shingles overlap by 80 percent or more."""
    return similar_documents.similar_documents(read_table(spark, folder, "documents"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in byte-plane files, read back and digested."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    docs = read_table(spark, folder, "documents")
    token_files.write_token_files(docs, path, vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(spark, path, with_ids=False)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards of near equal bytes."""
    placed = shards.shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labels of four fifths of them."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    scored = quality_model.score_quality(docs, quality_model.train_quality(docs.filter(~held_out()), labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"), end_id=1)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2 and 1 takes."""
    return mixing.mix_sources(read_table(spark, folder, "documents")).drop("source")


def byte_pair_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as byte-level BPE ids and back, digested."""
    pairs = byte_pairs.BytePairs.read(vocabulary("byte_bpe_multi_50k.tiktoken"))
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(read_table(spark, folder, "documents"), pairs), pairs)
    return found.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
