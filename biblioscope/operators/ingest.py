"""Batch ingest: dedup against the store and first-wins dedup within a batch.

An item is identified by two keys, its real DOI and its cleaned title.  An
item already stored under either key is a duplicate.  Inside a batch, items
are taken in arrival order (``seq``): an item is accepted unless an earlier
*accepted* item shares one of its keys.  A rejected item never blocks a later
one, so removing duplicates by one key and then by the other gives a
different (wrong) answer.

``first_wins`` computes this greedy, order-dependent choice in parallel
rounds: each round accepts every undecided item that has the lowest ``seq``
for both of its keys, then drops undecided items that share a key with a new
acceptance.  The global first undecided item always qualifies, so every
round makes progress; in practice almost everything is decided in the
first round and only revision chains remain.  From the second round on,
items that form chains (each with at most one earlier neighbour) are settled
by pointer jumping in about log2 of the chain length steps instead of one
round per link; only items whose chain reaches a widely shared key wait.  Per-key minima use partial
aggregation, so a hot key (one DOI carried by a tenth of a batch) is combined
map-side; joins on ``seq`` are evenly spread.  Each round's state is
written to the shared checkpoint folder so the lineage stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

import datetime as _dt
import itertools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biblioscope.functions import sqltext as S
from biblioscope.functions.joins import anti_join, left_lookup
from biblioscope.operators import quality as Q
from biblioscope.schema import STORE_COLUMNS
from biblioscope.sources.tables import checkpoint_root, materialize


def real_doi_key(doi: Column) -> Column:
    """The DOI as a dedup key: null for blank or local DOIs."""
    return F.when(~Q.blank(doi) & ~doi.startswith("local:"), doi)


def _round(undecided: DataFrame) -> DataFrame:
    """One round: flag every undecided item that has the lowest seq for both its keys."""
    dmin = (undecided.filter(F.col("dkey").isNotNull()).groupBy("dkey")
            .agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("d_first")))
    tmin = (undecided.filter(F.col("tkey").isNotNull()).groupBy("tkey")
            .agg(F.min("seq").alias("seq")).select("seq", F.lit(True).alias("t_first")))
    won = ((F.col("dkey").isNull() | F.col("d_first").isNotNull())
           & (F.col("tkey").isNull() | F.col("t_first").isNotNull()))
    return (undecided.join(dmin, "seq", "left").join(tmin, "seq", "left")
            .select("seq", "dkey", "tkey", won.alias("won")))


def _rest(state: DataFrame) -> DataFrame:
    """Undecided items of a round that share no key with an item it accepted."""
    new = state.filter("won")
    rest = state.filter(~F.col("won"))
    rest = anti_join(rest, new.filter(F.col("dkey").isNotNull()).select("dkey"), "dkey")
    rest = anti_join(rest, new.filter(F.col("tkey").isNotNull()).select("tkey"), "tkey")
    return rest.select("seq", "dkey", "tkey")


def _chain_links(undecided: DataFrame) -> DataFrame:
    """Each undecided item's single earlier neighbour, or a flag that it has no single one.

    Revision chains leave items whose keys are each shared by at most two
    items and that share a key with at most one earlier item: ``anc`` is that
    neighbour (null for the first of a chain).  Items on a key shared by three
    or more, or with two earlier neighbours, are ``blocked``.
    """
    dstat = (undecided.filter(F.col("dkey").isNotNull()).groupBy("dkey")
             .agg(F.min("seq").alias("dmin"), F.count(F.lit(1)).alias("dn")))
    tstat = (undecided.filter(F.col("tkey").isNotNull()).groupBy("tkey")
             .agg(F.min("seq").alias("tmin"), F.count(F.lit(1)).alias("tn")))
    linked = left_lookup(left_lookup(undecided, dstat.withColumnRenamed("dkey", "_dkey"), "dkey", "_dkey"),
                         tstat.withColumnRenamed("tkey", "_tkey"), "tkey", "_tkey")
    dpar = F.when((F.col("dn") == 2) & (F.col("dmin") < F.col("seq")), F.col("dmin"))
    tpar = F.when((F.col("tn") == 2) & (F.col("tmin") < F.col("seq")), F.col("tmin"))
    blocked = (F.coalesce(F.col("dn") > 2, F.lit(False)) | F.coalesce(F.col("tn") > 2, F.lit(False))
               | (dpar.isNotNull() & tpar.isNotNull()))
    return linked.select("seq", F.when(~blocked, F.coalesce(dpar, tpar)).alias("anc"),
                         blocked.alias("blk"))


def _settle_chains(undecided: DataFrame) -> DataFrame:
    """seq, kept for every undecided item whose whole chain of earlier neighbours is a chain.

    With one earlier neighbour each, an item is kept exactly when its parent
    is not, so kept items are those at an even distance from the first of
    their chain.  The parity is found by pointer jumping: every step joins
    each item with its current ancestor (an equi-join on seq) and halves the
    remaining distance, so a chain of length L needs about log2(L) steps
    instead of L/2 rounds.  Items that reach a blocked item stay undecided.
    """
    links = _chain_links(undecided)
    state = materialize(links.select(
        "seq", "anc", F.when(F.col("anc").isNotNull(), 1).otherwise(0).alias("par"), "blk"),
        "first-wins-chains")
    while True:
        active = F.col("anc").isNotNull() & ~F.col("blk")
        if state.filter(active).isEmpty():
            return state.filter(~F.col("blk")).select("seq", (F.col("par") == 0).alias("kept"))
        up = state.select(F.col("seq").alias("_s"), F.col("anc").alias("_anc"),
                          F.col("par").alias("_par"), F.col("blk").alias("_blk"))
        jumped = state.join(up, F.col("anc") == F.col("_s"), "left").select(
            "seq",
            F.when(active, F.col("_anc")).alias("anc"),
            F.when(active, (F.col("par") + F.col("_par")) % 2).otherwise(F.col("par")).alias("par"),
            (F.col("blk") | (active & F.col("_blk"))).alias("blk"))
        state = materialize(jumped, "first-wins-chains")


def first_wins(items: DataFrame) -> DataFrame:
    """Greedy first-wins selection over two keys.

    ``items`` has ``seq`` (unique), ``dkey`` and ``tkey`` (nullable keys).
    Returns ``seq, kept`` for every input row.  Each round's state (the
    still-undecided items with a ``won`` flag) is written to the checkpoint
    folder, so the plan of a round never includes earlier rounds.  From the
    second round on, the items that have become chains are settled at once
    by pointer jumping (``_settle_chains``); the rest go on to the next round.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    # the keys are computed once: every round and the final flags read them
    base = materialize(items.select("seq", "dkey", "tkey"), "first-wins-keys")
    undecided = base.filter(F.col("dkey").isNotNull() | F.col("tkey").isNotNull())
    winners: list[DataFrame] = []
    for rnd in itertools.count(1):  # every round decides at least one item
        state = materialize(_round(undecided), "first-wins")
        winners.append(state.filter("won").select("seq"))
        if state.filter(~F.col("won")).isEmpty():
            break
        undecided = _rest(state)
        if rnd >= 2:
            undecided = materialize(undecided, "first-wins-undecided")
            settled = _settle_chains(undecided)
            kept = undecided.join(settled.filter("kept").select("seq"), "seq", "left_semi")
            winners.append(kept.select("seq"))
            rest = undecided.join(settled.select("seq"), "seq", "left_anti")
            rest = anti_join(rest, kept.filter(F.col("dkey").isNotNull()).select("dkey"), "dkey")
            rest = anti_join(rest, kept.filter(F.col("tkey").isNotNull()).select("tkey"), "tkey")
            undecided = materialize(rest.select("seq", "dkey", "tkey"), "first-wins-rest")
            if undecided.isEmpty():
                break
    kept = winners[0]
    for w in winners[1:]:
        kept = kept.unionByName(w)
    flag = kept.select("seq", F.lit(True).alias("_won"))
    keyless = F.col("dkey").isNull() & F.col("tkey").isNull()
    return (base.join(flag, "seq", "left")
            .select("seq", (keyless | F.col("_won").isNotNull()).alias("kept")))


def dedup_first_wins(raw: DataFrame) -> DataFrame:
    """seq, kept over raw values: DOI key unless blank or local, title key unless null."""
    items = raw.select("seq", real_doi_key(F.col("doi")).alias("dkey"), F.col("title").alias("tkey"))
    return first_wins(items)


def store_keys(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """DOI and title keys of the store (only the key columns are read).

    They aren't made distinct: an anti join doesn't need it, and an aggregate
    before the join would keep Spark from splitting a hot key's partition.
    """
    dois = store.select(F.col("doi").alias("dkey")).filter(F.col("dkey").isNotNull())
    titles = store.select(F.col("title").alias("tkey")).filter(F.col("tkey").isNotNull())
    return dois, titles


def drop_known_doi(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Drop items whose real DOI is already stored; local and blank DOIs stay."""
    dois, _ = store_keys(store)
    keyed = batch.withColumn("dkey", real_doi_key(F.col("doi")))
    return anti_join(keyed, dois, "dkey").drop("dkey")


def drop_known_title(batch: DataFrame, store: DataFrame) -> DataFrame:
    """Drop items whose (cleaned) title is already stored; null titles stay."""
    _, titles = store_keys(store)
    keyed = batch.withColumn("tkey", F.col("title"))
    return anti_join(keyed, titles, "tkey").drop("tkey")


def flag_title_prefix_matches(items: DataFrame, n: int = 30) -> DataFrame:
    """seq, flagged: an earlier item's title starts with this title's prefix.

    Titles are compared lower-cased.  A prefix has n characters, or is the whole
    title if that is shorter.  Each distinct prefix is kept once with its smallest
    ``seq``; ``earliest_titles`` then finds the smallest one of all titles that
    begin with it.  Its result is stored, so a prefix that many items share can be
    split in the last join.
    """
    titles = items.select("seq", F.substring(F.lower("title"), 1, n).alias("prefix"))
    first = titles.filter(F.col("prefix") != "").groupBy("prefix").agg(F.min("seq").alias("seq"))
    first = earliest_titles(materialize(first, "title-prefixes"), n)
    return left_lookup(titles, first.withColumnRenamed("prefix", "_prefix"), "prefix", "_prefix").select(
        "seq", F.coalesce(F.col("first_seq") < F.col("seq"), F.lit(False)).alias("flagged"))


def earliest_titles(prefixes: DataFrame, n: int) -> DataFrame:
    """prefix, first_seq: the smallest ``seq`` of all rows whose prefix begins with this one.

    ``prefixes`` has (prefix, seq) without repeated or empty prefixes.  In sorted
    order the rows that begin with a prefix follow it directly, so each task reads
    its range once and keeps only the prefixes that the current row begins with.
    Some are still open at the end of a range; the next ranges report how they
    begin, which is at most n rows for each range.
    """
    parts = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = prefixes.repartitionByRange(parts, "prefix").sortWithinPartitions("prefix").withColumn("part", F.spark_partition_id())
    found = materialize(ordered.mapInArrow(lambda batches: _scan_prefixes(batches, n), "prefix string, seq long, part int, state string"), "title-ranges")
    opened = found.filter("state = 'open'").select("prefix", "part")
    begun = found.filter("state = 'begin'").select("prefix", F.col("part").alias("later"), "seq")
    continued = opened.join(begun, "prefix").filter("later > part").select("prefix", "seq")
    own = found.filter("state <> 'begin'").select("prefix", "seq")
    return own.unionByName(continued).groupBy("prefix").agg(F.min("seq").alias("first_seq"))


def _scan_prefixes(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Smallest seq below each prefix of one sorted range: 'closed' or 'open', and 'begin' for the first row's own beginnings."""
    above: list[list] = []  # prefixes that the current row begins with, and the smallest seq below each
    start, common, least, part = None, 0, [], 0

    def close(keep: int) -> None:
        while len(above) > keep:
            prefix, seq = above.pop()
            rows.append((prefix, seq, part, "closed"))
            if above:
                above[-1][1] = min(above[-1][1], seq)

    for batch in batches:
        rows: list[tuple] = []
        part = batch.column("part")[0].as_py() if batch.num_rows else part
        for prefix, seq in zip(batch.column("prefix").to_pylist(), batch.column("seq").to_pylist()):
            if start is None:
                start, common = prefix, len(prefix)
                least = [seq] * (common + 1)
            elif common:
                common = len(os.path.commonprefix([start[:common], prefix]))
                least[common] = min(least[common], seq)
            while above and not prefix.startswith(above[-1][0]):
                close(len(above) - 1)
            if len(prefix) < n:
                above.append([prefix, seq])
            else:
                rows.append((prefix, seq, part, "closed"))
                if above:
                    above[-1][1] = min(above[-1][1], seq)
        yield _prefix_rows(rows)
    rows = []
    close(0)
    rows = [(prefix, seq, part, "open") for prefix, seq, part, _ in rows]
    for size in range(len(least) - 1, 0, -1):
        least[size - 1] = min(least[size - 1], least[size])
        rows.append((start[:size], least[size], part, "begin"))
    yield _prefix_rows(rows)


def _prefix_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"prefix": pa.string(), "seq": pa.int64(), "part": pa.int32(), "state": pa.string()}
    return pa.record_batch({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})


def prepare_batch(raw: DataFrame) -> DataFrame:
    """Validate raw values, then clean the valid items and fill local DOIs."""
    reason = Q.reject_reason(F.col("title"), F.col("source"), F.col("year"))
    judged = raw.withColumn("reason", reason)
    cleaned = Q.clean_items(judged)
    title = F.when(F.col("reason").isNull(), F.col("title"))
    doi = F.when(F.col("reason").isNull(),
                 F.when(Q.blank(F.col("doi")), Q.local_doi(F.col("title"))).otherwise(F.col("doi")))
    return cleaned.withColumns({"title": title, "doi": doi})


def _shared(keys: DataFrame, batch: DataFrame, col: str) -> DataFrame:
    """The store's ``keys`` that the batch has too."""
    return keys.join(batch.filter(F.col(col).isNotNull()).select(col).distinct(), col, "left_semi")


def label_batch(prepared: DataFrame, store: DataFrame) -> DataFrame:
    """Outcome per prepared item: 'invalid', 'duplicate' or 'inserted'.

    Store lookups are two equi anti joins (never one OR-join, which would
    plan as a nested loop) against only those store keys that the batch has too.
    The batch's keys are written first, so Spark knows their size: those of a
    small batch are sent to the store's rows, which then don't move.
    """
    valid = prepared.filter(F.col("reason").isNull())
    keyed = valid.select("seq", real_doi_key(F.col("doi")).alias("dkey"), F.col("title").alias("tkey"))
    keyed = materialize(keyed, "batch-keys")
    dois, titles = store_keys(store)
    fresh = anti_join(anti_join(keyed, _shared(dois, keyed, "dkey"), "dkey"), _shared(titles, keyed, "tkey"), "tkey")
    chosen = first_wins(fresh)
    outcome = (F.when(F.col("reason").isNotNull(), F.lit("invalid"))
               .when(F.col("kept"), F.lit("inserted"))
               .otherwise(F.lit("duplicate")))
    return (prepared.join(chosen.filter("kept"), "seq", "left")
            .withColumn("outcome", outcome).drop("kept"))


def ingest(raw: DataFrame, store: DataFrame) -> DataFrame:
    """seq, outcome, reason, title, doi for every raw item (no writes)."""
    labelled = label_batch(prepare_batch(raw), store)
    return labelled.select("seq", "outcome", "reason", "title", "doi")


def inserted_records(labelled: DataFrame, spider_name: str = "arxiv",
                     at: _dt.datetime | None = None) -> DataFrame:
    """The accepted items as store records, stamped with run time and spider."""
    return accepted_records(Q.stamp_provenance(labelled, spider_name, at))


def accepted_records(labelled: DataFrame) -> DataFrame:
    """The accepted items as store records, with the provenance that they have."""
    ins = labelled.filter(F.col("outcome") == "inserted")
    return ins.select(*[F.col(c) if c in ins.columns else F.lit(None).alias(c) for c in STORE_COLUMNS])


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Inserted, duplicate and invalid counts and their total, in one pass."""
    o = F.col("outcome")
    return outcomes.agg(
        F.count_if(o == "inserted").alias("inserted"),
        F.count_if(o == "duplicate").alias("duplicate"),
        F.count_if(o == "invalid").alias("invalid"),
        F.count(F.lit(1)).alias("total"),
    )


# Reference SQL (DuckDB) for the store lookups.
DROP_KNOWN_DOI_SQL = """SELECT seq, doi FROM raw_items r
WHERE NOT (doi IS NOT NULL AND doi <> '' AND NOT starts_with(doi, 'local:')
           AND EXISTS (SELECT 1 FROM publications p WHERE p.doi = r.doi))"""
DROP_KNOWN_TITLE_SQL = f"""SELECT seq, title FROM (SELECT seq, {S.collapse('title')} AS title FROM raw_items) r
WHERE title IS NULL OR NOT EXISTS (SELECT 1 FROM publications p WHERE p.title = r.title)"""
