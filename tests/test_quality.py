"""Boundary cases of validation and cleaning, on made-up raw items."""

from biblioscope import schema
from biblioscope.operators import quality as Q


def raw_df(spark, rows):
    cols = ["seq", "title", "source", "year", "citations", "quartile", "latitude", "authors", "abstract",
            "country", "city"]
    data = [dict(zip(cols, r)) for r in rows]
    full = [{f.name: d.get(f.name) for f in schema.RAW_ITEM.fields} for d in data]
    return spark.createDataFrame(full, schema.RAW_ITEM)


def reasons(spark, rows):
    return [r.reason for r in Q.validate_items(raw_df(spark, rows)).orderBy("seq").collect()]


def test_title_rules(spark):
    rows = [(1, "abcd", "arXiv"), (2, "abcde", "arXiv"), (3, "     ", "arXiv"), (4, "", "arXiv"),
            (5, None, "arXiv"), (6, "a title", ""), (7, "a title", None)]
    assert reasons(spark, rows) == ["short_title", None, None, "missing_title", "missing_title",
                                    "missing_source", "missing_source"]


def test_year_rules(spark):
    years = ["1949", "1950", "2030", "2031", None, "", " 2024 ", "0", "abc", "2024.7",
             "２０２１", "2_024", "2__024", "+2020", "n/a"]
    rows = [(i, "a title", "arXiv", y) for i, y in enumerate(years)]
    assert reasons(spark, rows) == ["year_out_of_range", None, None, "year_out_of_range", None, None, None,
                                    "year_out_of_range", "bad_year", "bad_year", None, None, "bad_year",
                                    None, "bad_year"]


def test_strict_messages(spark):
    rows = [(1, "t", "s", None), (2, "t", "s", "abc"), (3, "t", "s", "1949"), (4, "t", None, "2020")]
    got = [r.error_message for r in Q.validate_items_strict(raw_df(spark, rows)).orderBy("seq").collect()]
    assert got == ["Missing required field: year", "Year must be a number, got: abc", "Invalid year: 1949",
                   "Missing required field: source"]


def test_cleaning(spark):
    rows = [(1, "a \t\n  b", None, None, None, "q1", "48.85", [" A ", "", None, "A"], "x" * 5001),
            (2, " a  b ", None, None, "x", " q1", "north", None, "x" * 5000),
            (3, None, None, None, "12.5", "Q5", "999", [], None),
            (4, "t", None, None, "-3", "", " 12.5 ", None, "")]
    out = Q.clean_items(raw_df(spark, rows)).orderBy("seq").collect()
    assert [r.title for r in out] == ["a b", "a b", None, "t"]
    assert [r.citations for r in out] == [0, 0, 0, -3]
    assert [r.quartile for r in out] == ["Q1", None, None, ""]
    assert [r.latitude for r in out] == [48.85, None, 999.0, 12.5]
    assert out[0].authors == ["A", "A"] and out[1].authors is None and out[2].authors == []
    assert len(out[0].abstract) == 5003 and len(out[1].abstract) == 5000
    assert out[2].abstract is None and out[3].abstract == ""
    light = Q.clean_items_light(raw_df(spark, rows)).orderBy("seq").collect()
    assert [r.citations for r in light] == [None, 0, 0, -3]
    assert light[1].title == "a  b"


def test_quality_flags(spark):
    rows = [(1, "t", "s", None, None, None, None, ["a"] * 50, "x" * 50, "Country", None),
            (2, "t", "s", None, None, None, None, ["a"] * 51, "x" * 49, "Country", "City"),
            (3, "t", "s", None, None, None, None, None, None, "", None)]
    out = Q.quality_flags(raw_df(spark, rows)).orderBy("seq").collect()
    assert [(r.country_without_city, r.too_many_authors, r.short_abstract) for r in out] == [
        (True, False, False), (False, True, True), (False, False, True)]


def test_local_doi(spark):
    df = spark.createDataFrame([(1, "", None), (2, "T", ""), (3, "t", " 10.1/x ")], "seq bigint, title string, doi string")
    out = {r.seq: r.doi for r in Q.fill_local_doi(df).collect()}
    assert out[1] == "local:" + str(int("d41d8cd98f00b20", 16))
    assert out[2] != out[1] and out[3] == " 10.1/x "
