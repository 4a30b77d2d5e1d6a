"""Each query against its reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from biblioscope.operators import coauthors, enrich, ingest, quality, reports, warehouse
from biblioscope.plans import catalog
from compare import assert_same, duck

ORDERED = {"publications_by_year", "publications_by_country", "publications_by_keyword",
           "publications_by_city", "top_keywords", "country_keyword_matrix", "temporal_evolution",
           "quartiles_distribution", "top_authors", "top_laboratories", "star_summary", "top_coauthors", "rejects_by_reason"}

CASES = {
    "analysis_base": reports.ANALYSIS_BASE_SQL,
    "global_stats": reports.GLOBAL_STATS_SQL,
    "publications_by_year": reports.PUBLICATIONS_BY_YEAR_SQL,
    "publications_by_country": reports.PUBLICATIONS_BY_COUNTRY_SQL,
    "publications_by_keyword": reports.PUBLICATIONS_BY_KEYWORD_SQL,
    "publications_by_city": reports.PUBLICATIONS_BY_CITY_SQL,
    "top_keywords": reports.TOP_KEYWORDS_SQL,
    "country_keyword_matrix": reports.COUNTRY_KEYWORD_MATRIX_SQL,
    "temporal_evolution": reports.TEMPORAL_EVOLUTION_SQL,
    "quartiles_distribution": reports.QUARTILES_DISTRIBUTION_SQL,
    "top_authors": reports.TOP_AUTHORS_SQL,
    "top_laboratories": reports.TOP_LABORATORIES_SQL,
    "row_counts": reports.ROW_COUNTS_SQL,
    "inspect_store": reports.INSPECT_STORE_SQL,
    "global_export": reports.GLOBAL_EXPORT_SQL,
    "export_slim": reports.EXPORT_SLIM_SQL,
    "validate_items": quality.VALIDATE_ITEMS_SQL,
    "validate_items_strict": quality.VALIDATE_ITEMS_STRICT_SQL,
    "quality_flags": quality.QUALITY_FLAGS_SQL,
    "clean_items": quality.CLEAN_ITEMS_SQL,
    "clean_items_light": quality.CLEAN_ITEMS_LIGHT_SQL,
    "stamp_provenance": quality.STAMP_PROVENANCE_SQL,
    "fill_local_doi": quality.FILL_LOCAL_DOI_SQL,
    "drop_known_doi": ingest.DROP_KNOWN_DOI_SQL,
    "drop_known_title": ingest.DROP_KNOWN_TITLE_SQL,
    "enrich_location": enrich.ENRICH_LOCATION_SQL,
    "assign_weighted_quartile": enrich.ASSIGN_WEIGHTED_QUARTILE_SQL,
    "impute_by_tier": enrich.IMPUTE_BY_TIER_SQL,
    "warehouse_defaults": warehouse.WAREHOUSE_DEFAULTS_SQL,
    "dim_time": warehouse.DIM_TIME_SQL,
    "dim_geography": warehouse.DIM_GEOGRAPHY_SQL,
    "dim_subject": warehouse.DIM_SUBJECT_SQL,
    "dim_source": warehouse.DIM_SOURCE_SQL,
    "dim_author": warehouse.DIM_AUTHOR_SQL,
    "fact_publications": warehouse.FACT_PUBLICATIONS_SQL,
    "fact_publications_quality": warehouse.FACT_PUBLICATIONS_QUALITY_SQL,
    "bridge_publication_author": warehouse.BRIDGE_PUBLICATION_AUTHOR_SQL,
    "star_summary": warehouse.STAR_SUMMARY_SQL,
    "top_coauthors": coauthors.TOP_COAUTHORS_SQL,
    "author_profiles": coauthors.AUTHOR_PROFILES_SQL,
    "trending_title_words": reports.TRENDING_TITLE_WORDS_SQL,
    "rejects_by_reason": quality.REJECTS_BY_REASON_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    if not os.path.isdir(root):
        pytest.skip("no table folder")
    df = getattr(catalog, name)(spark, root)
    assert_same(df, duck(root), CASES[name], ordered=name in ORDERED)
