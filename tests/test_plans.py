"""Physical plan checks: pushdown, pruning, no nested loops, Python only for HTML."""

import pytest

from biblioscope.plans import catalog

HTML_QUERIES = {"split_listing", "extract_title", "extract_year", "extract_authors", "extract_abstract",
                "extract_identifier", "discover_links", "first_link", "extract_detail"}
PLAIN_QUERIES = ["publications_by_year", "top_keywords", "top_authors", "publications_by_city", "validate_items",
                 "clean_items", "fill_local_doi", "drop_known_doi", "drop_known_title", "enrich_location",
                 "impute_by_tier", "global_export", "read_item_exports", "row_counts", "country_keyword_matrix"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES + sorted(HTML_QUERIES))
def test_no_nested_loops_and_python_only_for_html(spark, sf001, name):
    p = plan(getattr(catalog, name)(spark, sf001))
    assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
    has_python = "ArrowEvalPython" in p or "BatchEvalPython" in p
    assert has_python == (name in HTML_QUERIES)


def test_report_scan_is_pruned_and_filtered(spark, sf001):
    p = plan(catalog.publications_by_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(country)]" in p
    assert "ReadSchema: struct<year:int,citations:int,country:string>" in p


def test_top_k_without_full_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan(catalog.top_authors(spark, sf001))


def test_html_step_reads_only_what_it_needs(spark, sf001):
    p = plan(catalog.discover_links(spark, sf001))
    assert "ReadSchema: struct<page_id:bigint,html:string>" in p
