import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from biblioscope.llm import queries


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_narrow_the_documents_down(spark, tables):
    docs = queries.documents(spark, tables)
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        result = corpus_pipeline.materialize(stage(spark, docs, tables), "test-stage")
        kept = {r.doc_id for r in result.select("doc_id").collect()}
        assert kept and kept <= ids, name
        if stage is not corpus_pipeline.encoded:
            assert result.columns == docs.columns
        docs, ids = result, kept
    assert docs.filter("n_tokens = 0").count() == 0


@pytest.mark.parametrize("query", [
    queries.fingerprints, queries.without_line_copies, queries.languages, queries.similar_documents,
    queries.shards, queries.toxicity_scores, queries.mixture, queries.tokens,
    queries.tokenizer_tokens, queries.resembling_documents, queries.document_manifest,
])
def test_one_row_for_every_document(spark, tables, query):
    got = [r.doc_id for r in query(spark, tables).select("doc_id").collect()]
    assert sorted(got) == sorted(r.doc_id for r in queries.documents(spark, tables).select("doc_id").collect())


def test_every_query_vector_has_five_matches(spark, tables):
    got = queries.nearest_vectors(spark, tables).groupBy("query_id").count().collect()
    assert got and all(r["count"] == 5 for r in got)


def test_clashing_columns_and_a_shared_id_pass_every_stage(spark, tables):
    names = ["lang_pred", "score", "rejected", "row_key", "pieces", "copy", "_words", "component_id"]
    docs = queries.documents(spark, tables).filter("lang = 'en'")
    # Two made-up texts under one doc_id.
    more = spark.createDataFrame([(9_000_001, f"The {a} of the {b} was read by all the people in the town.", "en", "extra") for a, b in (("letter", "king"), ("story", "river"))],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.unionByName(more, allowMissingColumns=True)
    for i, name in enumerate(names):
        docs = docs.withColumn(name, F.concat(F.lit(f"{i}:"), "doc_id"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables), "test-stage")
        kept = docs.collect()
        assert all(row[column] == f"{i}:{row.doc_id}" for row in kept for i, column in enumerate(names)), name
        assert len({row.text for row in kept if row.doc_id == 9_000_001}) >= (2 if stage is not corpus_pipeline.mixed_sources else 1), name
