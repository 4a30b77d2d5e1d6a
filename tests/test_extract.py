"""Extraction from stored pages.  The pages below are made up for the tests."""

from pyspark.sql import functions as F

from biblioscope.functions import html as H
from biblioscope.operators import extract as X

ENTRY = """<li class="arxiv-result">
  <p class="list-title"><a href="{href}">id</a></p>
  <p class="title is-5 mathjax">{title}</p>
  <p class="authors"><span>Authors:</span> <a> A. One </a>, <a>B. Two</a><a>  </a></p>
  {abstract}
  <p class="is-size-7"><span>Submitted</span> {date}</p>
</li>"""


def entry(href="https://arxiv.org/abs/2301.00042v2", title=" Sparse  ledgers ", date="3 January, 2023",
          abstract='<span class="abstract-short">Short.</span><span class="abstract-full">Full text.</span>'):
    return ENTRY.format(href=href, title=title, date=date, abstract=abstract)


def page(*entries):
    return ("<html><head><script>var s = '<li class=\"arxiv-result\">x</li>';</script></head>"
            "<body><ol>" + "".join(entries) + "</ol></body></html>")


def pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, keyword string, offset int, "
                                       "fetched_at timestamp")


def fields(spark, html):
    df = pages_df(spark, [(1, "u", html, "k", 0, None)])
    e = X.split_listing(df)
    return e.select("position", *[v.alias(k) for k, v in X.entry_fields(F.col("e")).items()]).orderBy("position").collect()


def test_minimal_entry(spark):
    r = fields(spark, page(entry()))[0]
    assert r.title == "Sparse  ledgers" and r.year == 2023 and not r.year_defaulted
    assert r.authors == ["A. One", "B. Two"] and r.abstract == "Full text."
    assert r.doi == "10.48550/arXiv.2301.00042" and r.url == "https://arxiv.org/abs/2301.00042"


def test_edge_cases(spark):
    html = page(
        entry(title="A <span>B</span> C"),
        entry(date="no date here"),
        entry(date="2014"),
        entry(date="id 120199"),
        entry(href="/abs/cs/0112017"),
        entry(abstract='<span class="abstract-short">Only &amp; short</span>'),
        entry(abstract='<span class="abstract-full">   </span><span class="abstract-short">s</span>'),
        entry(abstract=""),
        entry(title="   "),
    )
    rows = fields(spark, html)
    assert rows[0].title == "A"
    assert (rows[1].year, rows[1].year_defaulted) == (2024, True)
    assert (rows[2].year, rows[2].skipped) == (None, True)
    assert rows[3].year == 2019
    assert rows[4].doi is None and rows[4].url == "https://arxiv.org/abs/cs/0112017"
    assert rows[5].abstract == "Only & short"
    assert rows[6].abstract == ""
    assert rows[7].abstract == "No abstract available"
    assert rows[8].title is None


def test_truncated_page_and_script(spark):
    html = page(entry(), entry())[:-60]
    assert len(H.listing_entries(html)) == 2
    assert H.listing_entries(None) == []


def test_scope(spark):
    ok = page(*[entry() for _ in range(3)])
    empty = page()
    rows = [(1, "u", ok, "k", 0, None), (2, "u", empty, "k", 50, None), (3, "u", ok, "k", 100, None),
            (4, "u", ok, "j", 400, None), (5, "u", None, "j", 0, None)]
    y = {r.page_id: r for r in X.page_yield(pages_df(spark, rows)).collect()}
    assert [y[i].in_scope for i in (1, 2, 3, 4, 5)] == [True, True, False, False, True]
    assert (y[1].valid, y[2].valid, y[5].valid) == (3, 0, 0)
    items = X.extract_listings(pages_df(spark, rows))
    assert sorted({r.page_id for r in items.collect()}) == [1]


def test_detail_pages(spark):
    rows = [
        (1, "u", "<h2><a href='/document/1/'>x</a></h2><a href='/document/2/'>y</a>", "k", None),
        (2, "u", "<a href='/document/3/'>x</a><a href='/browse/4'>y</a><a>none</a>", "k", None),
        (3, "u", "<h1> <span>x</span></h1><div class='document-title'><span>T &amp; U</span></div>", "k", None),
        (4, "u", None, "k", None),
    ]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string, keyword string, fetched_at timestamp")
    links = {r.page_id: r.links for r in X.discover_links(df).collect()}
    assert links == {1: ["/document/1/"], 2: ["/document/3/"], 3: [], 4: []}
    first = {r.page_id: r.link for r in X.first_link(X.discover_links(df)).collect()}
    assert first == {1: "https://ieeexplore.ieee.org/document/1/", 2: "https://ieeexplore.ieee.org/document/3/"}
    titles = {r.page_id: r.title for r in X.extract_detail(df).collect()}
    assert titles[3] == " " and titles[4] is None


def test_search_plan(spark):
    terms = spark.createDataFrame([(1, "Big Data ", None, True), (2, "C++ & é*~", None, True), (3, "x", None, False)],
                                  "term_id bigint, term string, added_at timestamp, active boolean")
    plan = X.build_search_plan(terms).collect()
    assert len(plan) == 16
    urls = {(r.term_id, r.offset): r.url for r in plan}
    assert urls[(1, 0)] == "https://arxiv.org/search/?query=Big+Data+&searchtype=all&source=header&start=0"
    assert urls[(2, 350)].startswith("https://arxiv.org/search/?query=C%2B%2B+%26+%C3%A9%2A%7E&")


def test_whole_text_option(spark):
    html = page(entry(title="A <span>B</span> C", date="<span>3 Jan</span> <b>2023</b>",
                      abstract='<span class="abstract-full">Full <em>text</em> here</span>'))
    df = pages_df(spark, [(1, "u", html, "k", 0, None)])
    direct = X.extract_listings(df).first()
    whole = X.extract_listings(df, text="all").first()
    assert (direct.title, direct.year, direct.abstract) == ("A", 2024, "Full   here")
    assert (whole.title, whole.year, whole.abstract) == ("A B C", 2023, "Full text here")
