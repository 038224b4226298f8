"""Named corpus queries over a folder of tables: documents, labels and benchmark.

Each function takes a session and the folder holding the Parquet tables, applies
one operator with its usual parameters to the whole table, and returns one row
per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import bpe, decontamination, exact, language, lines, manifest, mixing, pii, quality, runs, simhash, tokens, toxicity
from podium.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat a window of a benchmark item, and whether they contaminate it.

    ``items_sha256`` is the digest of the ids of the repeated items, sorted as
    strings and joined by commas, so that two runs can be compared cheaply.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    c = F.col("contamination")
    return found.select(
        "doc_id",
        c["n_words"].alias("n_words"),
        decontamination.hit_words(c).alias("n_hit"),
        F.size(c["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(c["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(c).alias("contaminated"),
        c["spans"].alias("spans"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes when sources weigh 3, 1 and 2 in turn."""
    return mixing.words_taken(read_table(spark, tables_dir, "documents"), weights=(3, 1, 2))


def _held_out(parts: int, part: int) -> Column:
    """True for the documents that no model may learn from: one in ``parts``, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality; a fifth of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, tables_dir, "labels").where(~_held_out(5, 0)))
    return quality.with_quality(docs, model, "score").select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= quality.ACCEPT).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document the copy of its text that stays, the one with the largest id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact.with_owner(docs, keep="largest").select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document; a fifth of the documents is held out of the dictionaries."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    dictionaries = language.learn_dictionaries(docs.where(~_held_out(5, 0)))
    found = language.with_language(docs.drop("lang"), dictionaries, "found")
    return found.select(
        "doc_id", _held_out(5, 0).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.accepted").alias("accepted"))


def token_length_table(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Documents and tokens by encoded length, with totals for every context limit.

    ``ranks_path`` names the rank file of a byte-pair encoding; by default it is
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    return tokens.length_table(read_table(spark, tables_dir, "documents"), _ranks(ranks_path))


def _ranks(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as ranks:
        return ranks.read()


def document_tokens(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of the ids and of the bytes that they decode to.

    ``ranks_path`` is that of ``token_length_table``. The digest of the ids is that
    of their packed form; the other equals the digest of the text.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = bpe.with_token_digests(docs, "tokens", _ranks(ranks_path))
    return found.select("doc_id", "tokens.n_tokens", F.col("tokens.ids").alias("ids_sha256"), F.col("tokens.decoded").alias("decoded_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The longest run of each document, and digests of all its runs and of the text without their repeats.

    Of runs of equal length the first counts, then the one with the smallest period.
    ``exponent_milli`` tells how often the period fits into the run, in thousandths.
    """
    found = runs.with_runs(docs.select("doc_id", "text"), "found")
    every = F.col("found.runs")
    best = F.array_max(F.transform(every, lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    listed = F.array_join(F.transform(every, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = found.select("doc_id", F.size(every).cast("bigint").alias("n_runs"), best.alias("best"), listed.alias("listed"), F.col("found.text").alias("left"))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", "n_runs", (-F.col("best.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2("listed", 256).alias("runs_sha256"), F.sha2("left", 256).alias("collapsed_sha256"))


def manifest_check(docs: DataFrame, received: str) -> DataFrame:
    """Digest, proof and root of each document, and whether its received state leads to the same root.

    ``received`` names a column with the digest of the row as it was received.
    """
    made = manifest.manifest(docs, keep=[received]).withColumn("folded_root", manifest.folded_root(received, "proof"))
    beside = F.array_join(F.transform("proof", lambda level: F.concat(level["before"], level["after"])), "")
    return made.select("doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic; a quarter of the labels is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    letters = toxicity.learn_letters(docs)
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~_held_out(4, 2)), letters)
    return toxicity.with_toxicity(docs, model, letters, "score").select(
        "doc_id", _held_out(4, 2).alias("held_out"), "score", (F.col("score") >= toxicity.ACCEPT).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in each document: counts, positions and a digest of them.

    ``spans`` also has what the random field adds to the fixed patterns.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_data(docs, pii.learn_field(docs))
    of_kind = lambda spans, kind: F.filter(spans, lambda s: s["kind"] == kind)
    count = lambda kind: F.size(of_kind("pattern_spans", kind)).cast("bigint")
    every = F.concat("pattern_spans", "added_spans")
    by_start = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    ordered = F.concat(*(by_start(of_kind(every, kind)) for kind in pii.KINDS))
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in pii.KINDS), F.sha2(pii.span_text(F.col("pattern_spans")), 256).alias("base_sha256"),
        pii.span_text(ordered).alias("spans"), F.size("added_spans").alias("n_added"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document that stand, equal or but for one word, in an earlier place of the corpus."""
    return lines.dropped_lines(read_table(spark, tables_dir, "documents"))
