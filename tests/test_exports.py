"""Odd export lines; all are made up for the test."""

import pytest
from pyspark.sql import functions as F

from biblioscope.sources import io

HUGE, TINY = "1" + "0" * 25, "0." + "0" * 19 + "1"


def parse(spark, lines):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    got = io.parse_export_lines(spark.createDataFrame(rows, "file string, line_no long, line string")).collect()
    return [r for r in sorted(got, key=lambda r: r.line_no)]


def test_only_one_whole_object_is_accepted(spark):
    accepted = ['{"title":"a"}', ' {"title":"a"} ', '{"title":"b","title":"a"}', '{"title":"a","x":{"y":1,"y":2}}']
    rejected = ['{"title":"a"}]', '{"title":"a"}] junk', '{"title":"a"} junk', '{"title":"a"},', '{"title":"a"},0', '{"title":"a"},0]',
                '{"title":"a"}{"title":"b"}', '[{"title":"a"}]', '{"title":"a"', "", " ", "7", '"a"', "null"]
    got = parse(spark, accepted + rejected)
    assert [r.status for r in got] == ["ok"] * len(accepted) + ["reject"] * len(rejected)
    assert {r.title for r in got[:len(accepted)]} == {"a"}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


@pytest.mark.parametrize("written, text", [
    ("2021.0", "2021"), ("1e25", HUGE), ("1e-20", TINY), ("-1.50e-3", "-0.0015"), ("12.340", "12.34"), ("100", "100"),
    ("0.0", "0"), ("-0.25", "-0.25"), ("1.25e10", "12500000000"), ("3.0E0", "3"), ('"1e5 "', "1e5 "), ("true", None), ("null", None),
])
def test_numbers_become_plain_text(spark, written, text):
    assert parse(spark, [f'{{"citations":{written}}}'])[0].citations == text


def test_a_whole_record_has_every_stored_field(spark):
    line = '{"abstract":"x","impact_factor":1.5,"country":"Chad","year":0}'
    df = spark.createDataFrame([("f", 1, line)], "file string, line_no long, line string")
    row = io.parse_export_lines(df, whole_record=True).first()
    assert (row.abstract, row.impact_factor, row.country, row.city, row.year) == ("x", 1.5, "Chad", None, None)
