"""Mix sources to target weights, in blocks of fixed length.

The documents of a source, end to end, are its stream of words, cut into blocks
of ``BLOCK_WORDS``. A source fills as many output slots as its target needs.
Every slot draws its output shard at random, so a shard's counts by source are a
multinomial draw, given that each source meets its target. The n-th slot of a
source takes the block that a pseudorandom permutation gives for n, with another
permutation for every pass over the source, and slots meet blocks in a join on
the block's index. The same input always gives the same mix.

Only sizes are shuffled. Sources are spread over ``STRANDS`` strands of
documents, so one that holds most of the corpus is dealt out like the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.session import checkpoint_dir, work_dir

WORD = r"[^\x20\x09-\x0D]+"
# A word with the white space after it; the first one has that before it too.
SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"
BLOCK_WORDS = 512
STRANDS = 4096
SHARD_SLOTS = 4096
ROUNDS = 40
_CHUNK = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: float) -> DataFrame:
    """``sizes`` (source_key, source, words) with ``target``, the words that the mix shall take of each.

    Sources in code point order, null last, get the weights in turn. By weight
    they share ``share`` times all words; a target stops at ``repeats`` times
    the source, and the rest is shared out again. That fixes one level of words
    per weight: with sources in the order in which they fill up, it is the
    largest of (words left when the earlier ones are full) / (weight left).
    The windows run over one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.get(F.array(*(F.lit(float(w)) for w in weights)), F.pmod(place, F.lit(len(weights))))
    full = sizes.withColumn("weight", given).withColumn("most", repeats * F.col("words"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy()
    left = share * F.sum("words").over(every) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = full.withColumn("level", left / F.sum("weight").over(after))
    target = F.least("most", F.max("level").over(every) * F.col("weight"))
    return level.withColumn("target", target).select("source_key", "words", "target")


def _permuted(place: Column, size: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0..size-1: each round swaps a place with its mirror image, or not."""

    def swap(now: Column, step: Column) -> Column:
        mirror = F.pmod(F.xxhash64(key, step) % size - now, size)
        return F.when(F.pmod(F.xxhash64(key, step, F.greatest(now, mirror)), F.lit(2)) == 1, mirror).otherwise(now)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), place, swap)


def _counted(rows: DataFrame, number: Column, name: str) -> DataFrame:
    """Each row once for every 0 <= name < number, spread over tasks in chunks."""
    chunks = rows.withColumn("_n", number).where("_n > 0")
    chunks = chunks.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.expr(f"(_n - 1) div {_CHUNK}"))))
    first = F.col("_chunk") * _CHUNK
    last = F.least(first + _CHUNK, "_n") - 1
    # A given number keeps adaptive execution from joining the few small chunks into one task.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks.repartition(parts, "source_key", "_chunk").withColumn(name, F.explode(F.sequence(first, last))).drop("_n", "_chunk")


def output_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 0) -> DataFrame:
    """(source_key, block, shard, pass, slot, length): the blocks that the mix takes, and how many of their words.

    Passes over the whole source take every block once. The last, partial one
    takes permuted full blocks up to the target; a shorter last block comes
    last, so that the words taken are the rounded target exactly.
    """
    words, block = F.col("words"), F.lit(block_words)
    plan = targets.where("words > 0").withColumn("goal", F.round("target").cast("bigint"))
    plan = plan.withColumn("whole", F.expr("goal div words")).withColumn("rest", F.expr("goal % words"))
    plan = plan.withColumn("full_blocks", F.expr(f"words div {block_words}")).withColumn("blocks", F.ceil(words / block))
    plan = plan.withColumn("slots", F.expr("whole * blocks") + F.ceil(F.col("rest") / block))
    plan = plan.withColumn("shards", F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_slots))
    slots = _counted(plan, F.col("slots"), "number")
    slots = slots.withColumn("pass", F.expr("number div blocks")).withColumn("slot", F.expr("number % blocks"))
    key = F.xxhash64(F.lit(seed), "source_key", "pass")
    taken = F.when(F.col("slot") < F.col("full_blocks"), _permuted(F.col("slot"), F.greatest("full_blocks", F.lit(1)), key)).otherwise(F.col("slot"))
    left = F.when(F.col("pass") < F.col("whole"), words).otherwise(F.col("rest")) - F.col("slot") * block
    return slots.select(
        "source_key", taken.alias("block"), F.pmod(F.xxhash64(key, F.lit("shard"), "slot"), "shards").alias("shard"),
        "pass", "slot", F.least(left, block).alias("length"))


def place_documents(docs: DataFrame, weights: Sequence[float], share: float, repeats: float, id_col: str, source_col: str, text_col: str, row_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Every row with its size and its first word's place in its source's stream, and the targets by source.

    ``row_col`` names a key that tells rows of equal id and size apart.
    """
    checkpoint_dir(docs.sparkSession)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
    source = F.col(source_col).cast("string")
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"), size.alias("size"),
        F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(STRANDS)).alias("strand"),
        (F.col(row_col) if row_col else F.lit(0)).alias("row")).checkpoint()
    strands = rows.groupBy("source_key", "strand").agg(F.sum("size").alias("strand_words")).checkpoint()
    sizes = strands.groupBy("source_key").agg(F.sum("strand_words").alias("words"))
    sizes = sizes.withColumn("source", F.when(F.col("source_key") != "", F.substring("source_key", 2, 1 << 30)))
    targets = source_targets(sizes, weights, share, repeats).checkpoint()
    earlier = Window.partitionBy("source_key").orderBy("strand").rowsBetween(Window.unboundedPreceding, -1)
    strands = strands.withColumn("before", F.coalesce(F.sum("strand_words").over(earlier), F.lit(0))).drop("strand_words")
    strands = strands.join(targets, "source_key")
    within = Window.partitionBy("source_key", "strand").orderBy("id", "size", "row")
    rows = rows.withColumn("place", F.row_number().over(within))
    rows = rows.withColumn("start", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
    placed = rows.join(strands, ["source_key", "strand"]).withColumn("start", F.col("start") + F.col("before")).drop("before")
    return placed, targets


def taken_pieces(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``placed`` rows once for every block they reach into and slot that takes it, with the words taken.

    ``first`` and ``number`` tell which words of the document the slot takes. A
    row of which nothing is taken comes with ``number`` null or 0.
    """
    last = F.expr(f"(start + size - 1) div {block_words}")
    reach = F.when(F.col("size") > 0, F.sequence(F.expr(f"start div {block_words}"), last)).otherwise(F.array(F.lit(None).cast("bigint")))
    parts = placed.withColumn("block", F.explode(reach))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    # A block that no slot takes has no length.
    end = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.coalesce("length", F.lit(0)))
    # Both sides grow with the corpus, which the planner can't tell from the few rows that slots are made of.
    met = parts.join(slots.hint("merge"), ["source_key", "block"], "left")
    return met.withColumn("first", begin - F.col("start")).withColumn("number", F.greatest(end - begin, F.lit(0)))


def words_taken(docs: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: float = 2.0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """(id, size, source_size, target, taken) for every row of ``docs``, repeated rows and empty texts too."""
    placed, targets = place_documents(docs, weights, share, repeats, id_col, source_col, text_col)
    pieces = taken_pieces(placed, output_slots(targets, block_words), block_words)
    total = pieces.groupBy("source_key", "strand", "place", "id", "size", "words", "target").agg(F.sum("number").alias("taken"))
    return total.select(
        F.col("id").alias(id_col), "size", F.col("words").alias("source_size"), "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_text(docs: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: float = 2.0, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix itself: (shard, pass, slot, id, source, first_word, text), one row for each document in a slot.

    Texts keep their white space: each word comes with what follows it, so the
    pieces of a whole pass, joined in order, are the document as it was. Texts
    are fetched by a key of their row, so ids may repeat or be missing. Each text
    crosses the network once, however often it is taken.
    """
    # Stored, because the number of a row holds for one reading of the table only.
    path = f"{work_dir(docs.sparkSession, 'mix')}/texts"
    row = F.struct(F.xxhash64(text_col).alias("hash"), F.monotonically_increasing_id().alias("number"))
    docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), F.col(text_col).alias("text"), row.alias("row")).write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    placed, targets = place_documents(texts, weights, share, repeats, "id", "source", "text", "row")
    pieces = taken_pieces(placed, output_slots(targets, block_words), block_words).where("number > 0")
    parts = pieces.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("shard", "pass", "slot", "first", "number"))).alias("parts"))
    rows = texts.join(parts, "row")
    cut = lambda words: F.transform("parts", lambda p: F.struct(
        p["shard"].alias("shard"), p["pass"].alias("pass"), p["slot"].alias("slot"), p["first"].alias("first_word"),
        F.array_join(F.slice(words, (p["first"] + 1).cast("int"), p["number"].cast("int")), "").alias("text")))
    # The words are an argument of the outer function, so that a text is split once and not for each part.
    words = F.array(F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0)))
    out = rows.select("id", "source", F.explode(F.transform(words, cut)[0]).alias("part"))
    return out.select("part.shard", "part.pass", "part.slot", F.col("id").alias(id_col), F.col("source").alias(source_col), "part.first_word", "part.text")
