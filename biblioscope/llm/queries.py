"""Queries of the training-data operators over a folder of tables.

Each takes a session and the folder, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from biblioscope.llm import backtracking, bpe, imatch, importance, manifest, language, line_runs, mixing, nearest, sharding, similar, toxicity

SHARDS = 24
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def vocabulary(spark: SparkSession, folder: str | None = None) -> dict[bytes, int]:
    """Ranks of the multilingual byte-level vocabulary in `folder`, by default the one that TOKENIZER_DIR names."""
    return bpe.read_ranks(spark, tokenizer_path(folder, RANK_FILE))


def tokenizer_path(folder: str | None, name: str) -> str:
    """A tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return f"file://{os.path.join(folder or os.environ['TOKENIZER_DIR'], name)}"


def fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents, and how they bear an edit."""
    return imatch.edited_likeness(documents(spark, tables))


def without_line_copies(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without later copies of passages, and the numbers of the lines removed."""
    return line_runs.remove_line_copies(documents(spark, tables)).select("doc_id", "text", "removed_lines")


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document."""
    return language.predict_languages(documents(spark, tables))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies that each document is in."""
    return similar.join_similar(documents(spark, tables))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal size."""
    return sharding.assign_shards(documents(spark, tables), SHARDS)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.predict_toxicity(documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    vectors = nearest.quantize(spark.read.parquet(f"{tables}/embeddings.parquet"), "embedding", 256)
    return nearest.top_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix with weighted sources takes."""
    return mixing.mixed_sizes(documents(spark, tables), SHARDS)


def tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe.token_digests(documents(spark, tables), vocabulary(spark))


def tokenizer_tokens(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Digests of every document's token ids under a tokenizer with special tokens, and of the text that they decode to."""
    return backtracking.token_digests(documents(spark, tables), backtracking.read_vocabulary(spark, tokenizer_path(folder, TOKENIZER_FILE)))


def resembling_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    return importance.resample(documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), 10)


def document_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in the manifest's hash tree, checked against texts with lower-cased letters in a fifth of them."""
    return manifest.verify_changed(documents(spark, tables))
