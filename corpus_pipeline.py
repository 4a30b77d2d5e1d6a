"""From raw documents to token ids, in five stages.

Every stage takes the documents that the one before it kept and, but for the
last, returns documents with the same columns.  `run` writes each stage's result
to the shared checkpoint folder, so a lost executor repeats part of one stage at
most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioscope.llm import bpe, language, line_runs, mixing, queries, similar
from biblioscope.sources.tables import materialize


def known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the labelled languages; null texts and texts without a letter go."""
    models = language.train(docs.select("doc_id", "text", "lang"))
    # The model's columns mustn't replace any that the documents have.
    aside = {name: f"_{name}_of_document" for name in ("lang_pred", "score", "rejected") if name in docs.columns}
    marked = language.identify(docs.withColumnsRenamed(aside), models).filter(~F.col("rejected")).drop("lang_pred", "score", "rejected")
    return marked.withColumnsRenamed({held: name for name, held in aside.items()}).select(docs.columns)


def without_copied_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without later copies of passages; one that had nothing else goes."""
    cleaned = line_runs.remove_line_copies(docs)
    return cleaned.filter((F.size("removed_lines") == 0) | F.col("text").rlike(line_runs.WORD)).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Words of each source in the proportions of the mix; texts without words go."""
    return mixing.mix_documents(docs, queries.SHARDS)


def encoded(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of each text of the mix."""
    ids = bpe.encode_documents(docs.select("doc_id", "source", "text"), queries.vocabulary(spark)).drop("text")
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_copied_passages),
    ("near-copy removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of the folder `tables`."""
    docs = queries.documents(spark, tables)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
