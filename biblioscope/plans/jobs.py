"""Submitted jobs: whole runs with their inputs and outputs as parameters.

Each job is a function of a SparkSession and locations, and each module entry
point (``python -m biblioscope.plans.jobs <job> ...``) runs one of them as a
single ``spark-submit``.  Outputs go to new folders and are published by a
marker written last, so readers never see half a run.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import json
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from biblioscope import schema
from biblioscope.functions.text import parse_double, strip
from biblioscope.operators import enrich, extract, ingest, quality, reports, warehouse
from biblioscope.operators.numbering import number_rows
from biblioscope.sources import io
from biblioscope.sources.commits import Commit, attempt_path, commits, content_digest, find_commit, publish
from biblioscope.sources.tables import hadoop_fs, materialize, path_exists, write_marker


# ---------------------------------------------------------------- reports

def new_version(target: str) -> str:
    """A folder for one run's output; names sort by time."""
    stamp = f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    return f"{target.rstrip('/')}/version={stamp}"


def run_reports(store: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute every dashboard report from one run over the store and write them.

    Each run writes a new version folder under ``out_dir`` (see ``latest_version``).
    The columns of the reports are persisted once, and every report reads them; rows
    are counted on the way.  Only the full export scans the store again, because its
    long texts would fill the executors' memory.  Bounded
    reports are written as one JSON array file each; the full export
    (``global_data.json``) is unbounded, so it is a folder of JSON-lines parts
    written in parallel.  A ``_SUCCESS`` marker in the version folder is written last.
    Returns (files summary, global_stats, row_counts).
    """
    spark = store.sparkSession
    version = new_version(out_dir)
    exported = sorted(set(reports.ANALYSIS_COLUMNS) | {"abstract", "doi", "url"})
    seen = Observation()
    counted = store.observe(seen, *reports.counts())
    base = reports.analysis_base(counted, sorted(reports.ANALYSIS_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        summary_rows = []
        for name, fn in reports.WRITTEN_REPORTS.items():
            n = io.write_json_array(fn(base), f"{version}/{name}.json")
            summary_rows.append((name, n))
        io.export_json_lines(reports.global_export(reports.analysis_base(store, exported)), f"{version}/global_data.json")
        loaded, analysed = seen.get["loaded"], seen.get["analysed"]
        summary_rows.append(("global_data", analysed))
        # one-row results are taken before the cache is released
        stats_row = reports.global_stats(base).first()
    finally:
        base.unpersist()
    write_marker(spark, f"{version}/{io.COMMITTED}")
    summary_df = spark.createDataFrame(summary_rows, "report string, rows bigint")
    stats_df = spark.createDataFrame([stats_row], "total bigint, avg_citations double, min_year int, max_year int")
    counts_df = spark.createDataFrame([(loaded, analysed)], "loaded bigint, analysed bigint")
    return summary_df, stats_df, counts_df


# ---------------------------------------------------------------- ingest

def ingest_batch(raw: DataFrame, store_dir: str, batch_id: int | str, spider_name: str = "arxiv",
                 at: _dt.datetime | None = None) -> DataFrame:
    """Label a raw batch against the store and append its inserted items.

    A new batch is compared with everything committed so far, whatever its id.
    A replay is compared with what the batch met the first time, so it reaches
    the same labels and appends nothing.  Other content under a used id is an
    error.  The labelled batch is written once and
    both the append and the returned outcomes read it.
    """
    spark = raw.sparkSession
    digest = content_digest(raw)
    store = io.read_store(spark, store_dir, before=find_commit(spark, store_dir, batch_id, digest))
    labelled = materialize(ingest.label_batch(ingest.prepare_batch(raw), store), "ingest-labels")
    io.append_publications(ingest.inserted_records(labelled, spider_name, at), store_dir, batch_id, digest)
    return labelled.select("seq", "outcome", "reason", "title", "doi")


def compact_store(spark: SparkSession, store_dir: str, target_mb: int = 128) -> DataFrame:
    """Merge the small files that frequent appends leave; readers see the same rows.

    Returns, for each year, its publications, their first and last seq, and the
    number of data files that readers read before and after.
    """
    before = materialize(io.store_layout(spark, store_dir).select("year", F.col("files").alias("files_before")), "layout")
    io.merge_commits(spark, store_dir, target_mb)
    after = io.store_layout(spark, store_dir).withColumnRenamed("files", "files_after").alias("a")
    return after.join(before.alias("b"), F.col("a.year").eqNullSafe(F.col("b.year")), "left").select(
        "a.year", "publications", "first_seq", "last_seq", F.coalesce("files_before", F.lit(0)).alias("files_before"), "files_after")


# ---------------------------------------------------------------- crawl

def crawl_to_store(pages: DataFrame, store_dir: str, institutions: DataFrame, batch_id: int,
                   spider_name: str = "arxiv", seed: int = 42) -> DataFrame:
    """Extract listing items, ingest them against the store and locate the inserted ones.

    Items are ordered by (fetched_at, page_id, position) and numbered into
    ``seq`` after the store's last one.  Inserted items take one institutions
    row by the equal-weight hash draw on their DOI.
    """
    spark = pages.sparkSession
    digest = content_digest(pages)
    store = io.read_store(spark, store_dir, before=find_commit(spark, store_dir, batch_id, digest))
    items = extract.extract_listings(pages)
    numbered = number_rows(items, ["fetched_at", "page_id", "position"], "_n")
    last = store.select(F.coalesce(F.max("seq"), F.lit(0))).scalar()
    items = numbered.withColumn("seq", F.col("_n") + last).drop("_n")
    as_raw = items.withColumns({"year": F.col("year").cast("string"),
                                "citations": F.col("citations").cast("string")})
    raw = io.conform(as_raw, schema.RAW_ITEM).join(items.select("seq", "page_id", "position"), "seq")
    labelled = ingest.label_batch(ingest.prepare_batch(raw), store)
    located = enrich.assign_location(labelled.filter(F.col("outcome") == "inserted"),
                                     institutions, key="doi", seed=seed)
    loc_cols = ["affiliation", "institution", "country", "city", "latitude", "longitude"]
    located = located.select("seq", *[F.col(c).alias(f"_{c}") for c in loc_cols])
    result = labelled.join(located, "seq", "left")
    for c in loc_cols:
        result = result.withColumn(c, F.col(f"_{c}")).drop(f"_{c}")
    result = materialize(result, "crawl-labels")
    io.append_publications(ingest.inserted_records(result, spider_name), store_dir, batch_id, digest)
    return result


def _label_items(items: DataFrame, order: tuple[str, ...], store: DataFrame) -> DataFrame:
    """Number items after the store's last seq, in ``order``, and label them; the columns ``order`` stay."""
    last = store.select(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    numbered = number_rows(items, list(order), "seq").withColumn("seq", F.col("seq") + last)
    return materialize(ingest.label_batch(ingest.prepare_batch(io.conform(numbered, schema.RAW_ITEM, order)), store), "item-labels")


def detail_to_store(pages: DataFrame, store_dir: str, batch_id: int | str, spider_name: str = "iee") -> DataFrame:
    """Ingest the titles of stored article pages, in the order in which they were fetched.

    Article pages are those whose url contains ``document``.  Returns page_id,
    outcome, reason, title, doi and the page's keyword.  A replayed batch
    reaches the same outcomes and appends nothing.
    """
    spark = pages.sparkSession
    articles = pages.filter(F.col("url").contains("document"))
    digest = content_digest(articles)
    store = io.read_store(spark, store_dir, before=find_commit(spark, store_dir, batch_id, digest))
    labelled = _label_items(extract.extract_detail(articles, keep=("fetched_at",)), ("fetched_at", "page_id"), store)
    io.append_publications(ingest.inserted_records(labelled, spider_name), store_dir, batch_id, digest)
    return labelled.select("page_id", "outcome", "reason", "title", "doi", "keyword")


# ---------------------------------------------------------------- exports

def restore_store(lines: DataFrame, store_dir: str, rejects_out: str, batch_id: int | str = "restore") -> DataFrame:
    """Ingest the documents of export lines into a store, in the order of file and line.

    Every exported field is stored, with the time and spider that the export
    names.  Lines that aren't one JSON object go to ``rejects_out``.  Returns one
    row per document; the fields after doi are null unless it was inserted.
    """
    spark = lines.sparkSession
    digest = content_digest(lines)
    store = io.read_store(spark, store_dir, before=find_commit(spark, store_dir, batch_id, digest))
    parsed = materialize(io.parse_export_lines(lines, keep_line=True, whole_record=True), "export-lines")
    parsed.filter("status = 'reject'").select("file", "line_no", "line").write.parquet(rejects_out)
    labelled = _label_items(parsed.filter("status = 'ok'"), ("file", "line_no"), store)
    io.append_publications(ingest.accepted_records(labelled), store_dir, batch_id, digest)
    stored = F.col("outcome") == "inserted"
    return labelled.select("file", "line_no", "outcome", "reason", "title", "doi",
                           *[F.when(stored, F.col(c)).alias(c) for c in ("keyword", "authors", "year", "citations", "country", "city")])


def load_exported_warehouse(lines: DataFrame, target: str, rejects_out: str) -> DataFrame:
    """Full refresh of the star schema from export lines, without a store in between.

    Lines loaded twice count once.  Lines without a document, a year or a country
    go to ``rejects_out``.  Returns the new facts with the file and line of each.
    """
    spark = lines.sparkSession
    parsed = io.parse_export_lines(lines.dropDuplicates(["file", "line_no"]), keep_line=True, whole_record=True)
    whole = F.regexp_replace(strip(F.col("year")), r"\.[0-9]+\z", "")
    parsed = materialize(parsed.withColumn("year", F.when(whole.rlike(r"\A[+-]?[0-9]+\z"), whole.try_cast("int"))), "export-lines")
    usable = F.col("year").isNotNull() & F.col("country").isNotNull()
    parsed.filter(~usable).select("file", "line_no", "line").write.parquet(rejects_out)
    records = parsed.filter(usable).withColumns({
        "citations": quality.clean_citations(F.col("citations")), "latitude": parse_double(F.col("latitude")), "longitude": parse_double(F.col("longitude"))})
    numbered = number_rows(records, ["file", "line_no"], "seq")
    load_warehouse(io.conform(numbered, schema.STORE), target)
    # all of these rows are loaded, so a publication's number is its seq
    facts = read_warehouse(spark, target)["f_publications"].join(numbered.select(F.col("seq").alias("id_pub"), "file", "line_no"), "id_pub")
    return facts.select("id_pub", "file", "line_no", "titre", "id_temps", "id_geo", "id_sujet", "id_source", "nb_publications", "nb_citations")


def read_exports(lines: DataFrame, items_out: str, rejects_out: str) -> DataFrame:
    """Parse export lines; write parsed items and, apart, the rejected lines.

    Rejects keep their file, line number and original text so they can be
    inspected or replayed.  Returns the parsed rows (read back).
    """
    parsed = materialize(io.parse_export_lines(lines, keep_line=True), "export-lines")
    parsed.filter(F.col("status") == "reject").select("file", "line_no", "line").write.parquet(rejects_out)
    parsed.filter(F.col("status") == "ok").drop("line", "status").write.parquet(items_out)
    return parsed.drop("line")


# ---------------------------------------------------------------- warehouse

def _refuse_broken(checks: DataFrame) -> None:
    """Stop a load whose keys don't hold; values that are too long may pass."""
    broken = checks.filter("violations > 0 and rule <> 'length'").collect()
    if broken:
        raise ValueError("warehouse not published: " + ", ".join(f"{r.table} {r.rule} {r.violations}" for r in broken))


TABLES = ["d_temps", "d_geographie", "d_sujet", "d_source", "d_auteurs", "f_publications", "f_publications_auteurs"]


def load_warehouse(store: DataFrame, target: str, with_quality: bool = True, jdbc_url: str | None = None,
                   jdbc_properties: dict | None = None, last_commit: int | None = None) -> DataFrame:
    """Full refresh of the star schema; returns table, rows, violations.

    ``last_commit`` is the number of the last store commit in ``store``; with it,
    ``extend_warehouse`` can add later commits to a file target.

    Tables are written dimensions first, then ``check_star`` runs on what
    was written, and only then is the load published.  For files, every run
    writes a new version folder under ``target`` and publishes it by writing
    ``_SUCCESS`` last, so readers switch to the new version all at once or not
    at all.  For JDBC, the caller's URL and credentials are used and each
    table is overwritten in the same order; a relational target cannot be
    swapped atomically from Spark, so the checks run on the built tables
    before anything is written.
    """
    spark = store.sparkSession
    tables = warehouse.build_star(store, with_quality=with_quality, write_facts=bool(jdbc_url))
    version = new_version(target)
    written = {}
    if jdbc_url:
        checks = materialize(warehouse.check_star(tables), "warehouse-checks")
        _refuse_broken(checks)
        for name in TABLES:
            if name in tables:
                tables[name].write.mode("overwrite").jdbc(jdbc_url, name, properties=jdbc_properties or {})
                written[name] = spark.read.jdbc(jdbc_url, name, properties=jdbc_properties or {})
    else:
        for name in TABLES:
            if name in tables:
                tables[name].write.parquet(f"{version}/{name}")
                written[name] = spark.read.parquet(f"{version}/{name}")
        if warehouse.COUNTERS in tables and last_commit is not None:
            tables[warehouse.COUNTERS].withColumn("last_commit", F.lit(last_commit).cast("bigint")).write.parquet(f"{version}/{warehouse.COUNTERS}")
        checks = materialize(warehouse.check_star(written), "warehouse-checks")
        _refuse_broken(checks)
        write_marker(spark, f"{version}/{io.COMMITTED}")
    totals = checks.groupBy("table").agg(F.sum("violations").cast("bigint").alias("violations"))
    parts = []
    for name in TABLES:
        if name in written:
            parts.append(written[name].agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(name).alias("table"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(totals, "table", "left").select(
        "table", "rows", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))


def latest_version(spark: SparkSession, target: str) -> str | None:
    """The newest published version folder under ``target``, or None."""
    fs, p = hadoop_fs(spark, target)
    best = None
    if not fs.exists(p):
        return None
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), io.COMMITTED)):
            if best is None or name > best.getName():
                best = st.getPath()
    return best.toString() if best is not None else None


def read_warehouse(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The seven tables of the newest full load with everything added to them since."""
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published warehouse in {target}")
    folders = [version, *(attempt_path(version, commit) for commit in commits(spark, version))]
    return {name: spark.read.schema(spark.read.parquet(f"{version}/{name}").schema).parquet(*(f"{folder}/{name}" for folder in folders))
            for name in TABLES}


def _add_commit(spark: SparkSession, store_dir: str, version: str, target: str, commit: Commit) -> None:
    """Add one store commit to the warehouse, all seven tables at once."""
    done = commits(spark, version)
    counters = spark.read.parquet(f"{attempt_path(version, done[-1]) if done else version}/{warehouse.COUNTERS}").first()
    additions, referred = warehouse.extend_star(
        io.read_commits(spark, store_dir, [commit]), read_warehouse(spark, target), counters.publications, counters.mentions)
    _refuse_broken(materialize(warehouse.check_star(referred), "warehouse-checks"))

    def write(folder: str) -> None:
        # dimensions first, then the facts and links that refer to them
        for name in [*TABLES, warehouse.COUNTERS, "arrivals"]:
            additions[name].write.parquet(f"{folder}/{name}")

    publish(spark, version, commit.batch, commit.digest, write, number=commit.number)


def extend_warehouse(spark: SparkSession, store_dir: str, target: str) -> list[Commit]:
    """Add every store commit that the newest full load and its additions lack; returns those added.

    Existing rows and keys stay.  Each commit is published by one marker for all
    seven tables, so a stopped run leaves nothing half added and the next one goes
    on where it stopped.
    """
    version = latest_version(spark, target)
    if version is None:
        raise FileNotFoundError(f"no published warehouse in {target}")
    if not path_exists(spark, f"{version}/{warehouse.COUNTERS}"):
        raise ValueError(f"{version} wasn't loaded from a store with authors, so it can't be extended")
    loaded = spark.read.parquet(f"{version}/{warehouse.COUNTERS}").first().last_commit
    done = {commit.number for commit in commits(spark, version)}
    missing = [commit for commit in commits(spark, store_dir) if commit.number > loaded and commit.number not in done]
    for commit in missing:
        _add_commit(spark, store_dir, version, target, commit)
    return missing


def ingest_to_warehouse(raw: DataFrame, store_dir: str, target: str, batch_id: int | str, spider_name: str = "arxiv") -> DataFrame:
    """Ingest a raw batch into the store and add what it inserted to the warehouse.

    Returns the batch's facts with the ``seq`` of each.  A replayed batch adds
    nothing and returns the same facts, or none if a later full load holds them.
    """
    spark = raw.sparkSession
    ingest_batch(raw, store_dir, batch_id, spider_name)
    extend_warehouse(spark, store_dir, target)
    version = latest_version(spark, target)
    own = next((attempt_path(version, commit) for commit in commits(spark, version) if commit.batch == str(batch_id)), None)
    facts = spark.read.parquet(f"{own or version}/f_publications")
    if own is None:
        return facts.withColumn("seq", F.lit(None).cast("bigint")).limit(0)
    return facts.join(spark.read.parquet(f"{own}/arrivals"), "id_pub").select("id_pub", "seq", *facts.columns[1:])


def load_store_warehouse(spark: SparkSession, store_dir: str, target: str, **options) -> DataFrame:
    """Full refresh from a store folder, to which ``extend_warehouse`` can add later commits."""
    seen = commits(spark, store_dir)
    return load_warehouse(io.read_commits(spark, store_dir, seen), target, last_commit=seen[-1].number if seen else -1, **options)


# ---------------------------------------------------------------- command line

def _session(name: str) -> SparkSession:
    return SparkSession.builder.appName(name).getOrCreate()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="biblioscope", description="publication analytics jobs")
    sub = ap.add_subparsers(dest="job", required=True)
    r = sub.add_parser("reports", help="write the dashboard reports")
    r.add_argument("--store", required=True)
    r.add_argument("--out", required=True)
    i = sub.add_parser("ingest", help="ingest a raw batch into the store")
    i.add_argument("--batch", required=True)
    i.add_argument("--store", required=True)
    i.add_argument("--batch-id", type=int, required=True)
    i.add_argument("--spider", default="arxiv")
    i.add_argument("--outcomes", required=True)
    c = sub.add_parser("crawl", help="extract listing pages and ingest them")
    c.add_argument("--pages", required=True)
    c.add_argument("--store", required=True)
    c.add_argument("--institutions", required=True)
    c.add_argument("--batch-id", type=int, required=True)
    c.add_argument("--outcomes", required=True)
    x = sub.add_parser("exports", help="parse store export lines, setting rejects apart")
    x.add_argument("--lines", required=True, help="JSON-lines export files")
    x.add_argument("--items", required=True)
    x.add_argument("--rejects", required=True)
    d = sub.add_parser("details", help="ingest the titles of stored article pages")
    d.add_argument("--pages", required=True)
    d.add_argument("--store", required=True)
    d.add_argument("--batch-id", type=int, required=True)
    b = sub.add_parser("restore", help="restore a store from its JSON-lines export")
    b.add_argument("--lines", required=True, help="JSON-lines export files")
    b.add_argument("--store", required=True)
    b.add_argument("--rejects", required=True)
    l = sub.add_parser("warehouse-from-exports", help="full refresh of the star schema from JSON-lines export files")
    l.add_argument("--lines", required=True)
    l.add_argument("--target", required=True)
    l.add_argument("--rejects", required=True)
    w = sub.add_parser("warehouse", help="full refresh of the star schema")
    w.add_argument("--store", required=True)
    w.add_argument("--target", required=True)
    w.add_argument("--v1", action="store_true")
    w.add_argument("--jdbc-url")
    w.add_argument("--jdbc-user")
    w.add_argument("--jdbc-password-env", help="name of the environment variable holding the password")
    e = sub.add_parser("extend-warehouse", help="ingest a raw batch and add what it inserted to the star schema")
    e.add_argument("--batch", required=True)
    e.add_argument("--store", required=True)
    e.add_argument("--target", required=True)
    e.add_argument("--batch-id", type=int, required=True)
    e.add_argument("--spider", default="arxiv")
    m = sub.add_parser("compact", help="merge the small files that frequent appends leave in the store")
    m.add_argument("--store", required=True)
    m.add_argument("--target-mb", type=int, default=128)
    a = ap.parse_args(argv)
    spark = _session(f"biblioscope-{a.job}")
    if a.job == "reports":
        summary, stats, counts = run_reports(io.read_store(spark, a.store), a.out)
        print(json.dumps({"files": [r.asDict() for r in summary.collect()],
                          "global_stats": stats.first().asDict(), "row_counts": counts.first().asDict()},
                         default=str))
    elif a.job == "ingest":
        raw = spark.read.schema(schema.RAW_ITEM).parquet(a.batch)
        out = ingest_batch(raw, a.store, a.batch_id, a.spider)
        out.write.parquet(f"{a.outcomes}/batch_id={a.batch_id}")
        print(json.dumps(ingest.ingest_stats(out).first().asDict()))
    elif a.job == "crawl":
        pages = spark.read.schema(schema.LISTING_PAGE).parquet(a.pages)
        inst = spark.read.schema(schema.INSTITUTION).parquet(a.institutions)
        out = crawl_to_store(pages, a.store, inst, a.batch_id)
        out.write.parquet(f"{a.outcomes}/batch_id={a.batch_id}")
        print(json.dumps(ingest.ingest_stats(out).first().asDict()))
    elif a.job == "compact":
        files = compact_store(spark, a.store, a.target_mb).agg(F.sum("files_before").alias("before"), F.sum("files_after").alias("after"))
        print(json.dumps(files.first().asDict()))
    elif a.job == "exports":
        out = read_exports(io.export_lines(spark, a.lines), a.items, a.rejects)
        print(json.dumps({r.status: r["count"] for r in out.groupBy("status").count().collect()}))
    elif a.job == "details":
        pages = spark.read.schema(schema.DETAIL_PAGE).parquet(a.pages)
        print(json.dumps(ingest.ingest_stats(detail_to_store(pages, a.store, a.batch_id)).first().asDict()))
    elif a.job == "restore":
        print(json.dumps(ingest.ingest_stats(restore_store(io.export_lines(spark, a.lines), a.store, a.rejects)).first().asDict()))
    elif a.job == "warehouse-from-exports":
        print(json.dumps({"publications": load_exported_warehouse(io.export_lines(spark, a.lines), a.target, a.rejects).count()}))
    elif a.job == "warehouse":
        props = None
        if a.jdbc_url:
            import os
            props = {"user": a.jdbc_user or "", "password": os.environ.get(a.jdbc_password_env or "", "")}
        res = load_store_warehouse(spark, a.store, a.target, with_quality=not a.v1, jdbc_url=a.jdbc_url, jdbc_properties=props)
        print(json.dumps([r.asDict() for r in res.collect()]))
    elif a.job == "extend-warehouse":
        raw = spark.read.schema(schema.RAW_ITEM).parquet(a.batch)
        facts = ingest_to_warehouse(raw, a.store, a.target, a.batch_id, a.spider)
        print(json.dumps({"publications": facts.count()}))


if __name__ == "__main__":
    main()
