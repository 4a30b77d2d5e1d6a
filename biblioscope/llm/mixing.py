"""Mixing sources to target weights, block by block.

The words of each source lie in one long row, cut into blocks of fixed length.
A source fills as many slots of the mix as its target asks for.  Every slot draws
an output shard, so the shards' counts of each source are multinomial, and takes
the block that a pseudorandom permutation of the source's blocks has at its
place: no block comes twice before all have come once.  Slots and documents meet
by block index.  What a document gives to the mix is a list of pieces, each with
its shard and slot, so the shards can be put together from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biblioscope.llm.totals import add_running_total
from biblioscope.sources.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
#: Words of the mix, as a multiple of all words, and the most passes over one source.
SHARE, PASSES = 1.5, 2
BLOCK_WORDS = 1024
#: Slots that one row expands to.
SLOT_STRIDE = 10_000
#: Each is coprime to any number of blocks that it doesn't divide, and no number below 2 ** 62 is divided by all.
PRIMES = (2147483647, 2147483629, 2147483587)


def source_targets(rows: DataFrame) -> DataFrame:
    """Per source: source, source_no, source_size and target.

    Sources in code point order, null last, have the weights 3, 1, 2, repeating.
    A target is its weight's share, but at most twice the source's size; what is
    above that is shared by weight among the others.  So the targets are
    min(2 * size, level * weight), with one level for all sources.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*map(F.lit, WEIGHTS))
    weighted = sizes.withColumn("source_no", F.row_number().over(ordered) - 1).withColumn("weight", weights[F.col("source_no") % len(WEIGHTS)].cast("double"))
    limit = PASSES * F.col("source_size")
    everything, rest = Window.partitionBy(), Window.orderBy(limit / F.col("weight"), "source_no").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # If this source and all that fill up later share what the others leave, the level is:
    level = (SHARE * F.sum("source_size").over(everything) - (F.sum(limit).over(everything) - F.sum(limit).over(rest))) / F.sum("weight").over(rest)
    levels = weighted.withColumn("level", level).withColumn("below", F.col("level") * F.col("weight") <= limit)
    common = F.min(F.when(F.col("below"), F.struct(limit / F.col("weight"), "source_no", "level"))).over(everything)["level"]
    return levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(common * F.col("weight"), limit.cast("double")))).select("source", "source_no", "source_size", "target")


def draw_slots(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Slots of the mix: source_no, pass, slot, shard, block and words, the length of the block's part that is taken.

    In every pass the full blocks come in permuted order, then the short last
    one; the last slot of a source is cut so that its words add up to the target.
    """
    wanted = F.greatest(F.least(F.round("target").cast("long") - F.col("pass") * F.col("source_size"), F.col("source_size")), F.lit(0))
    passes = targets.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(PASSES - 1)))).withColumn("wanted", wanted).filter("wanted > 0")
    strides = passes.withColumn("first", F.explode(F.expr(f"sequence(0L, (wanted - 1) div {block_words}, {SLOT_STRIDE}L)"))).repartition("source_no", "pass", "first")
    slots = strides.withColumn("slot", F.explode(F.expr(f"sequence(first, least(first + {SLOT_STRIDE - 1}, (wanted - 1) div {block_words}))")))
    full = F.expr(f"source_size div {block_words}")
    prime = F.coalesce(*(F.when(full % p != 0, F.lit(p)) for p in PRIMES)).cast("decimal(19,0)")
    start = F.pmod(F.xxhash64("source_no", "pass"), F.greatest(full, F.lit(1)))
    moved = F.pmod((F.pmod(prime, F.greatest(full, F.lit(1)).cast("decimal(19,0)")).cast("decimal(19,0)") * F.col("slot").cast("decimal(18,0)") + start), F.greatest(full, F.lit(1)).cast("decimal(19,0)"))
    return slots.select(
        "source_no", "pass", "slot", F.pmod(F.xxhash64("source_no", "pass", "slot"), F.lit(shards)).cast("int").alias("shard"),
        F.when(F.col("slot") < full, moved.cast("long")).otherwise(full).alias("block"),
        F.least(F.lit(block_words).cast("long"), F.col("wanted") - F.col("slot") * block_words).alias("words"))


def lay_out(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each document's place in its source's row of words, and the sources' targets."""
    sized = materialize(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("row_key")), "sized-documents")
    targets = materialize(source_targets(sized), "targets")
    numbered = sized.join(F.broadcast(targets), sized.source.eqNullSafe(targets.source)).drop(targets.source)
    return add_running_total(materialize(numbered, "numbered-documents"), "source_no", "size", ["row_key", "doc_id"], "start"), targets


def taken_pieces(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """What the mix takes of each document: row_key, start and pieces, in the order of passes and words.

    A piece has pass, from_word, n_words, slot, shard and slot_word, its place among the slot's words.
    """
    blocks = placed.filter("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    origin = F.col("block") * block_words
    low = F.greatest(F.col("start"), origin)
    high = F.least(F.col("start") + F.col("size"), origin + F.col("words"))
    piece = F.struct("pass", (low - F.col("start")).alias("from_word"), (high - low).alias("n_words"), "slot", "shard", (low - origin).alias("slot_word"))
    return blocks.join(slots, ["source_no", "block"]).filter(high > low).groupBy("row_key", "start").agg(F.sort_array(F.collect_list(piece)).alias("pieces"))


def mixed_sizes(docs: DataFrame, shards: int) -> DataFrame:
    """Per document: doc_id, size, source_size, target, taken, source_no and pieces.

    `taken` is the number of words that the mix takes, repeats counted.  `pieces`
    says where they go: the pieces with one shard, source_no, pass and slot, in the
    order of slot_word, are one block of that shard.
    Null and empty texts have no words; rows without doc_id or source take part like others.
    """
    placed, targets = lay_out(docs)
    placed = materialize(placed, "placed-documents")
    given = taken_pieces(placed, draw_slots(targets, shards))
    found = placed.filter("size > 0").join(given, ["row_key", "start"], "left").unionByName(placed.filter("size = 0"), allowMissingColumns=True)
    pieces = F.coalesce("pieces", F.array().cast(given.schema["pieces"].dataType))
    taken = F.aggregate(pieces, F.lit(0).cast("long"), lambda total, piece: total + piece.n_words)
    return found.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source_no", pieces.alias("pieces"))


def mix_documents(docs: DataFrame, shards: int) -> DataFrame:
    """The mix as documents with the columns of `docs`: one row per document and pass, with the words taken in it.

    A document's pieces are joined again, whatever their shards.  Other columns are kept, whatever their names.
    `n_chars`, where there is one, is set to the new text's length.
    """
    placed, targets = lay_out(docs)
    given = taken_pieces(placed, draw_slots(targets, shards)).withColumn("pass", F.explode(F.array_distinct("pieces.pass")))
    pieces = given.withColumn("pieces", F.filter("pieces", lambda piece: piece["pass"] == F.col("pass")))
    # Rows that are alike in all have one key; the nth of them takes the nth place.
    alike = Window.partitionBy("row_key")
    pieces = pieces.withColumn("copy", F.dense_rank().over(alike.orderBy("start")))
    keyed = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("doc"), F.xxhash64("doc_id", "text").alias("row_key"))
    keyed = keyed.withColumn("_copy", F.row_number().over(alike.orderBy("row_key")))
    words = F.regexp_extract_all("doc.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    joined = keyed.join(pieces.select(F.col("row_key").alias("_key"), "copy", "pieces"), (F.col("row_key") == F.col("_key")) & (F.col("copy") - F.col("_copy") == 0))
    text = F.array_join(F.flatten(F.transform("pieces", lambda p: F.slice("_words", (p.from_word + 1).cast("int"), p.n_words.cast("int")))), "")
    mixed = joined.withColumn("_words", words).select("doc", text.alias("mixed_text"))
    new = {"text": F.col("mixed_text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("mixed_text").cast(docs.schema["n_chars"].dataType)
    return mixed.select(*(new.get(name, F.col(f"doc.`{name}`")).alias(name) for name in docs.columns))
