"""Sources and sinks of the publication store.

* ``read_publications``: full scan conformed to the declared record.
* ``read_item_exports``: JSON-lines export files, one document per line,
  parsed with Spark's variant functions; unparsable lines become rejects.
* ``append_publications``: append-only, idempotent batch writes into a store
  laid out by year and sorted by keyword within files.
* ``write_json_array`` (bounded reports) and ``export_json_lines`` (whole
  tables, written in parallel by the executors).

Writers never delete: each run writes a new folder, and a marker file
published last tells readers that the folder is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biblioscope import schema
from biblioscope.sources.commits import Commit, Merge, attempt_path, content_digest, pieces, publish_merge, write_batch
from biblioscope.sources.tables import folder_bytes, hadoop_fs, path_exists, session_setting

COMMITTED = "_SUCCESS"


def conform(df: DataFrame, target=schema.RECORD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Project onto a declared schema, and the columns ``keep``; missing fields become typed nulls."""
    cols = []
    for f in target.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *keep)


def read_publications(spark: SparkSession, path: str, format: str = "parquet",
                      options: dict | None = None) -> DataFrame:
    """Full scan of a publication collection, conformed to the full record.

    Parquet stores are read with the declared store schema.  Other formats
    (for example a document-store connector) pass ``format`` and ``options``.
    """
    reader = spark.read.format(format).options(**(options or {}))
    if format == "parquet":
        reader = reader.schema(schema.STORE)
    return conform(reader.load(path))


# ---------------------------------------------------------------- exports

def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def plain_number(text: Column) -> Column:
    """A number's decimal text without exponent, trailing zeros or a bare point."""
    digits = F.regexp_replace(F.regexp_extract(text, r"\A-?([0-9.]+)", 1), r"\.", "")
    # where the point stands among the digits, counted from the first one
    point = F.length(F.regexp_extract(text, r"\A-?([0-9]+)", 1)) + F.regexp_extract(text, r"E(-?[0-9]+)\z", 1).cast("int")
    spelled = (F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
               .when(point >= F.length(digits), F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits))))
               .otherwise(F.concat(F.left(digits, point), F.lit("."), F.substr(digits, point + 1))))
    full = F.when(text.contains("E"), F.concat(F.regexp_extract(text, r"\A-?", 0), spelled)).otherwise(text)
    return F.regexp_replace(F.regexp_replace(full, r"(\.[0-9]*?)0+\z", "$1"), r"\.\z", "")


def _loose_text(v: Column, path: str, zero_is_null: bool = False) -> Column:
    """A string stays as written; a number becomes its shortest decimal text."""
    x = _field(v, path)
    t = _vtype(x)
    s = F.try_variant_get(x, "$", "string")
    is_num = t.startswith("BIGINT") | t.startswith("DECIMAL") | t.startswith("DOUBLE") \
        | t.startswith("INT") | t.startswith("FLOAT") | t.startswith("SMALLINT") | t.startswith("TINYINT")
    num_val = F.try_variant_get(x, "$", "double")
    out = F.when(t == "STRING", s).when(is_num, plain_number(s))
    if zero_is_null:
        out = F.when(is_num & (num_val == 0), F.lit(None)).otherwise(out)
    return out


def _parsed_lines(lines: DataFrame, keep_line: bool) -> DataFrame:
    """The line as variant ``v``, or null unless it is one JSON value and nothing else.

    The parser stops after the first value.  So the line is read as the first
    element of an array whose second one is the line's own hash: text after the
    value makes the array invalid or puts something else in second place.
    """
    check = F.xxhash64("line")
    whole = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(","), check.cast("string"), F.lit("]")))
    parsed = lines.select("file", "line_no", whole.alias("whole"), check.alias("check"), *(["line"] if keep_line else []))
    alone = F.try_variant_get("whole", "$[1]", "bigint") == F.col("check")
    return parsed.withColumn("v", F.when(alone, _field(F.col("whole"), "$[0]"))).drop("whole", "check")


TEXT_FIELDS = ("title", "doi", "source", "keyword")
#: Exported fields that only a restored store needs.
MORE_TEXT_FIELDS = ("url", "abstract", "affiliation", "institution", "journal", "quartile", "country", "city", "spider_name", "language")


def parse_export_lines(lines: DataFrame, keep_line: bool = False, whole_record: bool = False) -> DataFrame:
    """One row per export line: status 'ok' with loosely typed fields, or 'reject'.

    With ``whole_record``, every field of the store is read, not only those that
    loads look at.
    """
    # of a key that an object names twice, the last value counts
    with session_setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        parsed = _parsed_lines(lines, keep_line)
    ok = F.col("v").isNotNull() & _vtype(F.col("v")).startswith("OBJECT")
    vv = F.col("v")
    authors_v = _field(vv, "$.authors")
    authors = (F.when(_vtype(authors_v) == "STRING", F.array(F.try_variant_get(authors_v, "$", "string")))
               .otherwise(F.try_variant_get(authors_v, "$", "array<string>")))
    date_v = _field(vv, "$.scraped_at['$date']")
    scraped = (F.when(_vtype(date_v) == "STRING", F.try_variant_get(date_v, "$", "string").try_cast("timestamp"))
               .otherwise(F.timestamp_millis(F.try_variant_get(date_v, "$", "bigint"))))
    fields = {
        "oid": F.try_variant_get(vv, "$._id['$oid']", "string"),
        **{name: F.try_variant_get(vv, f"$.{name}", "string") for name in TEXT_FIELDS},
        "authors": authors,
        "year": _loose_text(vv, "$.year", zero_is_null=True),
        "citations": _loose_text(vv, "$.citations"),
        "latitude": _loose_text(vv, "$.latitude"),
        "longitude": _loose_text(vv, "$.longitude"),
        "scraped_at": scraped,
    }
    if whole_record:
        fields |= {name: F.try_variant_get(vv, f"$.{name}", "string") for name in MORE_TEXT_FIELDS}
        fields["impact_factor"] = F.try_variant_get(vv, "$.impact_factor", "double")
    return parsed.select(
        "file", "line_no",
        F.when(ok, F.lit("ok")).otherwise(F.lit("reject")).alias("status"),
        *[F.when(ok, c).alias(k) for k, c in fields.items()],
        *(["line"] if keep_line else []),
    )


def export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of JSON-lines export files as (file, line_no, line), read in parallel.

    Files are split as usual, so a large file is read by many tasks.  Line
    numbers stay exact: each split counts its lines, the counts of the
    earlier splits of the same file are summed (one row per split), and a
    line's number is that offset plus its position within the split.
    """
    from pyspark.sql import Window
    text = spark.read.text(path).select(
        F.input_file_name().alias("file"), F.input_file_block_start().alias("_blk"),
        F.monotonically_increasing_id().alias("_mid"), F.col("value").alias("line"))
    splits = text.groupBy("file", "_blk").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (text.join(splits, ["file", "_blk"])
            .select("file", (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias("line_no"),
                    "line"))


def read_item_exports(spark: SparkSession, path: str) -> DataFrame:
    """Parsed export lines from JSON-lines files (see ``parse_export_lines``)."""
    return parse_export_lines(export_lines(spark, path))


# ---------------------------------------------------------------- store writes

def _laid_out(rows: DataFrame) -> DataFrame:
    return rows.hint("rebalance", "year").sortWithinPartitions("year", "keyword")


def append_publications(records: DataFrame, store: str, batch_id: int | str, digest: str | None = None) -> bool:
    """Append one batch of records to the store; a replayed batch id adds nothing.

    Files are laid out by year and sorted by keyword; a year with many records
    is spread over several files.  Existing files are never rewritten, and an
    interrupted attempt leaves nothing that readers would see.  ``digest`` tells
    a replay from other content under a used id, which is an error; by default it
    is that of the records.  Returns whether the batch was written now.
    """
    rows = conform(records, schema.STORE)
    return write_batch(_laid_out(rows), store, batch_id, content_digest(rows) if digest is None else digest, "year")


def read_store(spark: SparkSession, store: str, before: Commit | None = None) -> DataFrame:
    """All committed batches of a store folder, with the store schema.

    ``before`` limits the read to batches committed earlier, which lets a
    replayed batch compare with the history that it met the first time.
    """
    return read_commits(spark, store, pieces(spark, store, before))


def read_commits(spark: SparkSession, store: str, chosen: list[Commit | Merge]) -> DataFrame:
    """The rows that these commits added to a store folder."""
    seen = [attempt_path(store, c) for c in chosen]
    if not seen:
        return spark.createDataFrame([], schema.STORE)
    return conform(spark.read.schema(schema.STORE).option("basePath", store).parquet(*seen), schema.STORE)


def merge_commits(spark: SparkSession, store: str, target_mb: int = 128, growth: float | None = None) -> int:
    """Merge the files of earlier appends, year by year, up to about ``target_mb`` each; return how many folders readers read now.

    Readers see the old files or the merged ones, never both, whenever the run
    stops, and appends that end meanwhile are kept beside the merge.  Old files
    stay until their owner removes them.

    The whole store is merged by default.  With ``growth``, only its newest
    folders are: an older one joins them while it is at most ``growth`` times as
    large as all newer ones together.  So a store that is merged after every few
    appends rewrites each row a number of times that grows with the logarithm of
    its size, and the number of folders grows no faster.
    """
    found = pieces(spark, store)
    start = 0
    if growth is not None and found:
        start, newer = len(found) - 1, folder_bytes(spark, attempt_path(store, found[-1]))
        while start and (size := folder_bytes(spark, attempt_path(store, found[start - 1]))) <= growth * newer:
            start, newer = start - 1, newer + size
    chosen = found[start:]
    if len(chosen) < 2:
        return len(found)
    with session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{target_mb}m"):
        publish_merge(spark, store, chosen, _laid_out(read_commits(spark, store, chosen)).write.partitionBy("year").parquet)
    return start + 1


def store_layout(spark: SparkSession, store: str) -> DataFrame:
    """year, publications, first_seq, last_seq and the number of data files that readers read, for each year."""
    rows = read_store(spark, store).select("year", "seq", F.input_file_name().alias("file"))
    return rows.groupBy("year").agg(F.count(F.lit(1)).alias("publications"), F.min("seq").alias("first_seq"),
                                    F.max("seq").alias("last_seq"), F.count_distinct("file").alias("files"))


def seed_store(publications: DataFrame, store: str) -> None:
    """Start a store folder from an existing publications table."""
    append_publications(publications, store, "seed")


# ---------------------------------------------------------------- JSON sinks

def json_objects(df: DataFrame) -> Column:
    """Each row as a JSON object, with null fields written as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"})


def write_json_array(df: DataFrame, path: str) -> int:
    """Write a bounded, ordered result as one JSON array file at ``path``, in its own order; return its row count.

    For bounded results only: reports with a limit, or with one row per group
    of a small domain.  Their rows pass through the session's own process.
    """
    spark = df.sparkSession
    rows = [row[0] for row in df.select(json_objects(df)).collect()]
    fs, target = hadoop_fs(spark, path)
    out = fs.create(target, False)
    out.write(bytearray("[" + ",\n".join(rows) + "]", "utf-8"))
    out.close()
    return len(rows)


def read_records_json(spark: SparkSession, path: str, declared) -> DataFrame:
    """Read a UTF-8 JSON array of records with a declared schema.

    A missing file stops the load with an error instead of giving no rows.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(path)
    return spark.read.schema(declared).option("multiLine", True).json(path)


def export_json_lines(df: DataFrame, path: str) -> None:
    """Write a whole table as JSON lines, in parallel, with nulls written explicitly."""
    df.write.option("ignoreNullFields", "false").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") \
        .json(path)


def read_json_lines(spark: SparkSession, path: str, declared) -> DataFrame:
    return spark.read.schema(declared).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path)


def inspect_store(store: DataFrame) -> DataFrame:
    """Document count and the earliest document (smallest seq), in one aggregate."""
    first = F.min_by(F.struct("seq", "title", "doi"), F.col("seq"))
    return store.agg(F.count(F.lit(1)).alias("documents"), first.alias("f")).select(
        "documents", F.col("f.seq").alias("first_seq"), F.col("f.title").alias("first_title"),
        F.col("f.doi").alias("first_doi"))

