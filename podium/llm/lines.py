"""Repeated and nearly repeated lines, by a join of deletion neighbourhoods.

Lines are compared in lower case, and any white space in them counts as one blank.
Two lines are alike when they differ by one edit: a word or a letter was changed,
left out or put in. In both lines the edited part has ``1 / SHARE`` of the letters
at most, and no digit, so that numbers are equal. Only a year may be another one.

A line meets others through its deletion variants: the line without one of the
parts that may change, and the line itself as those see it that have one part more.
Lines with a common variant are alike, all of them. One edit leaves the words of
the first or the second half of a line as they are, so variants are made only for lines that
share a half with another, and only in the other half; all other lines can
have no partner. In every set of lines alike the earliest stays. That is settled
in rounds: a line stays if no line before it is left in any of its sets, and
then the others of its sets go. So whatever goes resembles a line that stays.

Everything is built-in column functions. Lines are grouped by 96-bit hashes, and
their text is fetched again only where a half is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import work_dir

SHARE = 8
YEAR = r"^[^0-9]?(?:1[0-9]|20)[0-9]{2}[^0-9]?$"
FILTER_WORDS = 1 << 18  # 64-bit words of the filter that is broadcast to find lines again
_CHUNK = 64
_KEY = ["key", "key2"]
_PLACE = "struct<doc: bigint, row: bigint, line: int>"


def split_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, row, line, content) of every line that is not blank, in lower case and with single blanks between words.

    ``row`` is a hash of id and text, which tells documents of one id apart.
    """
    return _split(_keyed(docs, id_col, text_col))


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc"), _row(id_col, text_col).alias("row"), F.col(text_col).alias("text"))


def _split(docs: DataFrame) -> DataFrame:
    # The text is folded as a whole. Single blanks, which are most white space, are right already and don't match.
    text = F.regexp_replace(F.lower("text"), r"[\t\x0B-\r][ \t\x0B-\r]*| [ \t\x0B-\r]+", " ")
    split = docs.select("doc", "row", F.posexplode(F.split(text, "\n")).alias("line", "content"))
    return split.withColumn("content", F.trim("content")).where("content != ''")


def _row(id_col: str, text_col: str) -> Column:
    return F.xxhash64(id_col, text_col)


def _n_words() -> Column:
    return F.length("content") - F.length(F.replace("content", F.lit(" "), F.lit(""))) + 1


def _halves() -> Column:
    """Hashes of the halves that a line would share with one of as many words, or of a word more or less.

    First halves stand at even, last halves at odd places; a half that would
    come twice is null. A single word has halves of letters beside itself.
    """
    size, length = F.col("size"), F.length("content")
    first, more = F.floor(size / 2).cast("int"), F.floor((size + 1) / 2).cast("int")
    words = lambda n: F.call_function("substring_index", F.col("content"), F.lit(" "), n)
    head = lambda n: F.xxhash64(F.lit("first"), n, words(n))
    tail = lambda n: F.xxhash64(F.lit("last"), n, words(-n))
    of_words = F.array(head(first), tail(size - first), F.when(more != first, head(more)), F.when(more == first, tail(size + 1 - more)))
    half, longer = F.floor(length / 2).cast("int"), F.floor((length + 1) / 2).cast("int")
    start = lambda n: F.xxhash64(F.lit("first letters"), F.left("content", n))
    end = lambda n: F.xxhash64(F.lit("last letters"), F.right("content", n))
    of_letters = F.array(start(half), end(length - half), F.when(longer != half, start(longer)), F.when(longer == half, end(length + 1 - longer)), head(F.lit(1)), tail(F.lit(1)))
    return F.when(size > 1, of_words).when(length >= SHARE, of_letters).otherwise(F.array(head(F.lit(1)), tail(F.lit(1))))


def _starts(parts: Column) -> Column:
    """Hashes of the first 0, 1, ... parts. Chunks, and chunks of chunks, are hashed once, so long lines stay affordable."""

    def chunked(x: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(x) / _CHUNK).cast("int")), lambda c: F.xxhash64(F.slice(x, c * _CHUNK + 1, F.lit(_CHUNK))))

    def start(x: Column, chunks: Column, wide: Column, n: Column) -> Column:
        whole, all_whole = F.floor(n / _CHUNK).cast("int"), F.floor(n / _CHUNK**2).cast("int")
        return F.xxhash64(
            F.slice(wide, F.lit(1), all_whole), F.slice(chunks, all_whole * _CHUNK + 1, whole - all_whole * _CHUNK),
            F.slice(x, whole * _CHUNK + 1, n - whole * _CHUNK))

    # Parts and chunks are arguments of outer functions, so they are made once for each line.
    return F.transform(F.array(parts), lambda x: F.transform(F.array(chunked(x)), lambda chunks: F.transform(F.array(chunked(chunks)), lambda wide: F.transform(
        F.sequence(F.lit(0), F.size(x)), lambda n: start(x, chunks, wide, n)))[0])[0])[0]


def _variants(texts: DataFrame) -> DataFrame:
    """(origin, variant) for all parts that may change in the half that others need not share."""
    size = F.col("size")
    rows = texts.select(
        "origin", "words", F.size("words").alias("size"), F.aggregate("words", F.lit(-1), lambda n, w: n + F.length(w) + 1).alias("letters"), "first_shared", "last_shared")
    rows = rows.withColumn("starts", _starts(F.col("words"))).withColumn("ends", _starts(F.reverse("words")))
    middle = F.floor(size / 2).cast("int")
    low = F.when(F.col("last_shared") | (size == 1), F.lit(0)).otherwise(middle)
    high = F.when(F.col("first_shared") | (size == 1), size).otherwise(middle)
    # One row for each word that may change, and for the place after the last one.
    rows = rows.withColumn("n", F.explode(F.sequence(low, high))).select(
        "origin", "n", "size", "letters", F.get("words", F.col("n")).alias("word"),
        F.get("starts", F.col("n")).alias("start"), F.get("ends", size - F.col("n")).alias("end"), F.get("ends", size - F.col("n") - 1).alias("after"))
    length, year, digits = F.length("word"), F.col("word").rlike(YEAR), F.col("word").rlike("[0-9]")
    small = year | ((SHARE * length <= F.col("letters")) & ~digits)
    key = lambda *parts: F.xxhash64("n", *parts)
    by_word = F.array(
        key(F.lit("word"), "size", "start", "end"),
        F.when((size > 1) & small, key(F.lit("word"), size - 1, "start", "after")))
    # Where a word is small enough in both lines, a changed letter is a changed word already.
    needed = F.col("word").isNotNull() & (F.col("letters") >= SHARE) & (digits | (SHARE * length > F.col("letters") - 2 * SHARE))
    letters = F.split("word", "")
    inner = rows.withColumn("by_word", by_word).withColumn("parts", F.when(needed, letters)).withColumn("heads", F.when(needed, _starts(letters))).withColumn(
        "tails", F.when(needed, _starts(F.reverse(letters))))
    context = key(F.lit("letter"), "size", "start", "after")
    count = F.size("parts")
    joined = lambda j, rest: F.xxhash64("context", j, F.get("heads", j), F.get("tails", rest), j + rest)
    left_out = F.transform("parts", lambda letter, j: F.when(~letter.rlike("[0-9]"), joined(j, count - 1 - j)))
    whole = F.transform(F.sequence(F.lit(0), count), lambda j: joined(j, count - j))
    by_letter = F.when(F.col("parts").isNotNull(), F.concat(left_out, whole)).otherwise(F.array().cast("array<bigint>"))
    inner = inner.withColumn("context", context)
    return inner.select("origin", F.explode(F.array_compact(F.array_distinct(F.concat("by_word", by_letter)))).alias("variant"))


def _one_edit(a: str, b: str) -> Column:
    """True when two lists of words differ by one word at most; of single words, by one letter."""
    most = F.greatest(F.size(a), F.size(b))
    # The place of the first difference, counted from 1; 0 where there is none.
    differs = lambda x, y: F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)
    first, last = differs(F.col(a), F.col(b)), differs(F.reverse(a), F.reverse(b))
    by_word = (first == 0) | (first + last >= most + 1)
    return F.when(most > 1, by_word).otherwise(F.levenshtein(F.col(a)[0], F.col(b)[0], 1) >= 0)


def _maybe(rows: DataFrame, wanted: DataFrame, *key: str) -> DataFrame:
    """The rows with a wanted key and, by chance, a few others, without a shuffle of the rows.

    Every wanted key sets one bit of a filter of ``FILTER_WORDS`` words, which
    bounds what is broadcast. Where wanted keys are so many that they set most
    bits, more other rows pass, and the join that follows has more to drop.
    """
    bit = F.pmod(F.xxhash64(*key), F.lit(64 * FILTER_WORDS))
    word, mask = F.floor(bit / 64), F.call_function("shiftleft", F.lit(1).cast("bigint"), (bit % 64).cast("int"))
    bits = wanted.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    near = rows.withColumn("_word", word).join(F.broadcast(bits), "_word")
    return near.where(F.col("_bits").bitwiseAND(mask) != 0).drop("_word", "_bits")


def _settled(members: DataFrame, stored) -> DataFrame | None:
    """(origin, similar_to) for the lines that go, from (variant, origin); None if there are none.

    Each round settles the earliest lines that are left and all that are alike,
    so there are half as many rounds as the longest chain of lines alike has links.
    """
    found, number = None, 0
    while not members.isEmpty():
        first = members.groupBy("variant").agg(F.min("origin").alias("first"))
        members = stored(members.join(first, "variant"), f"sets{number}")
        staying = members.groupBy("origin").agg(F.min("first").alias("first")).where("first = origin").select(F.col("origin").alias("first"), F.lit(True).alias("stays"))
        marked = members.join(staying, "first", "left")
        settled = stored(marked.groupBy("origin").agg(F.min(F.when(F.col("stays"), F.col("first"))).alias("similar_to")), f"round{number}")
        gone = settled.where("similar_to != origin")
        found = gone if found is None else found.union(gone)
        left = settled.where("similar_to is null").select("origin")
        members, number = stored(members.select("variant", "origin").join(left, "origin"), f"left{number}"), number + 1
    return found


def line_origins(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, row, line, copy_of, similar_to) for every line that is not blank, numbered from 0.

    ``copy_of`` is the earliest equal line (a struct of doc, row and line), null for
    the earliest itself. ``similar_to`` is the earliest line that stays and that this line or
    its earliest copy resembles; null if that one stays itself. The order is by document id, null
    first, then line. Documents that share an id are told apart by their text; rows
    that repeat both count as one document. Ids are integers.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "lines")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    lines = split_lines(docs, id_col, text_col)
    hashed = lines.withColumn("size", _n_words())
    hashed = stored(hashed.select("doc", "row", "line", F.xxhash64("content").alias("key"), F.hash("content").alias("key2"), _halves().alias("halves")), "hashed")
    place = F.struct("doc", "row", "line")
    distinct = stored(hashed.groupBy(*_KEY).agg(F.min(place).alias("origin"), F.count("*").alias("copies")), "distinct")

    half = hashed.select("key", F.posexplode("halves").alias("side", "half")).where("half is not null")
    shared = half.groupBy("half").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low != high").select("half")
    last = F.col("side") % 2 == 1
    wanted = half.join(shared, "half", "left_semi").groupBy("key").agg(F.bool_or(~last).alias("first_shared"), F.bool_or(last).alias("last_shared"))
    wanted = stored(wanted.join(distinct, "key").select("origin.row", "origin.line", "first_shared", "last_shared"), "wanted")
    near = _split(_maybe(_keyed(docs, id_col, text_col), wanted, "row"))
    texts = _maybe(near, wanted, "row", "line").join(wanted, ["row", "line"]).dropDuplicates(["row", "line"])
    texts = stored(texts.select(place.alias("origin"), F.split("content", " ").alias("words"), "first_shared", "last_shared"), "texts")

    variants = stored(_variants(texts), "variants")
    several = variants.groupBy("variant").agg(F.min("origin").alias("low"), F.max("origin").alias("high")).where("low != high").select("variant")
    gone = _settled(stored(variants.join(several, "variant"), "sets"), stored)
    if gone is None:
        known = distinct.where("copies > 1").withColumn("similar_to", F.lit(None).cast(_PLACE))
    else:
        words = lambda side: texts.select(F.col("origin").alias(side), F.col("words").alias(f"{side}_words"))
        similar = gone.join(words("origin"), "origin").join(words("similar_to"), "similar_to").where(_one_edit("origin_words", "similar_to_words"))
        known = distinct.join(similar.select("origin", "similar_to"), "origin", "left").where("copies > 1 or similar_to is not null")
    known = stored(known.select(*_KEY, "origin", "similar_to"), "known")
    found = hashed.drop("halves").join(known, _KEY, "left")
    return found.select("doc", "row", "line", F.when(F.col("origin") != place, F.col("origin")).alias("copy_of"), "similar_to")


def dropped_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: lines that aren't blank, repeated and similar ones, the numbers of those that go, and where they stand first."""
    return _with_dropped(docs, id_col, text_col).select(
        id_col, *(F.coalesce(n, F.lit(0).cast("bigint")).alias(n) for n in ("n_lines", "n_repeated", "n_similar")),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"), F.coalesce("earlier_docs", F.array().cast("array<bigint>")).alias("earlier_docs"))


def _with_dropped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    gone = F.coalesce("copy_of", "similar_to")
    counted = line_origins(docs, id_col, text_col).groupBy("row").agg(
        F.count("*").alias("n_lines"), F.count("copy_of").alias("n_repeated"),
        F.count(F.when(F.col("copy_of").isNull(), F.col("similar_to"))).alias("n_similar"),
        F.sort_array(F.collect_set(F.when(gone.isNotNull(), F.col("line")))).alias("dropped"),
        F.sort_array(F.collect_set(gone["doc"])).alias("earlier_docs"))
    own = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias(text_col), F.struct("*").alias("own"), _row(id_col, text_col).alias("row"))
    return own.join(counted, "row", "left")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the later ones of equal and similar lines taken out of the text; blank lines stay.

    Rows that repeat both id and text keep the same lines.
    """
    marked = _with_dropped(docs, id_col, text_col)
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains("dropped", i))
    text = F.when(F.size("dropped") > 0, F.array_join(left, "\n")).otherwise(F.col(text_col))
    return marked.select(*(text.alias(c) if c == text_col else F.col("own")[c].alias(c) for c in docs.columns))
