"""Corpus jobs: each applies one operator to a whole table of a folder and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm import (
    context_mixing, decontamination, jaccard_join, language_id, mixing, personal_data, resharding, simhash_links, text_divergence, url_trust, warc_archive,
)
from harbourline.llm.text import word_count
from harbourline.sources.storage import new_run_dir, write_table

SOURCE_WEIGHTS = [1.0, 2.0, 3.0]
SHARDS = 16
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out(folds: int) -> Column:
    """One of ``folds`` parts of the documents, by a checksum of the id; it is not learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document when sources weigh 1, 2 and 3 in turn.

    Very short documents are taken less often than others of their source.
    """
    docs = _table(spark, folder, "documents")
    sizes = write_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), new_run_dir(spark, "mix_sizes"))
    by_length = F.col("size") / (F.col("size") + 20)
    plan = mixing.plan_mix(sizes, "doc_id", "source", F.col("size"), SOURCE_WEIGHTS, preference=by_length)
    mixed = mixing.apply_mix(sizes, plan, "doc_id", "source", F.col("size"), preference=by_length)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by the url rules and else by the trust of its host."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_trust.judge_urls(_table(spark, folder, "pages"), rules)


def find_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, a digest of the plain patterns' spans, and all spans."""
    return personal_data.find_personal_data(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a content-addressed archive and list what reading it back gives."""
    pages = _table(spark, folder, "pages")
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.encode("html", "utf-8").alias("payload"))
    path = new_run_dir(spark, "page_archive")
    warc_archive.write_archive(records, path)
    kind = pages.schema["page_id"].dataType
    return warc_archive.read_index(spark, path).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document; a third of the documents is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang", _held_out(3).alias("held_out"))
    model = language_id.fit_language_model(docs.filter("NOT held_out"))
    return language_id.identify_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by word frequencies and by the mixed model; a fifth is held out from learning."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", _held_out(5).alias("held_out"))
    return context_mixing.score_documents(docs).withColumnRenamed("id", "doc_id")


def rate_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document, whether it fails the rules on length and repetition, and whether it is kept."""
    docs = _table(spark, folder, "documents")
    judged = text_divergence.judge_quality(docs, text_divergence.build_references(docs))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return judged.withColumns({"base_failed": failed, "kept": ~failed & F.col("typical")}).withColumnRenamed("id", "doc_id").drop("typical")


def reshard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Lay documents out by a checksum of their text, then level the shards' bytes by the cheapest moves and write them.

    Equal texts share a shard unless its capacity splits them. Adds ``size``, ``text_crc32``,
    ``shard`` and the columns of ``resharding.PLACED`` to the documents' columns, replacing
    columns of these names.
    """
    spark = docs.sparkSession
    docs = docs.drop("size", "text_crc32", *resharding.PLACED)
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumns({"size": F.octet_length(text).cast("long") + 1, "text_crc32": F.crc32(F.encode(text, "utf-8"))})
    rows = rows.withColumns({"old_shard": (F.col("text_crc32") % shards).cast("int"), "group_hash": F.col("text_crc32"), "row_hash": F.xxhash64("doc_id")})
    plan = resharding.plan_reshard(spark, rows.select("old_shard", "group_hash", "row_hash", "size"), shards)
    placed = resharding.apply_reshard(rows, plan)
    return resharding.write_shards(placed, new_run_dir(spark, "shards"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shards 0 to 15 of nearly equal bytes, with each document's place in its shard."""
    written = reshard_documents(_table(spark, folder, "documents"), SHARDS)
    placed = resharding.with_slot(written, "text_crc32", "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    found = simhash_links.near_duplicates(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def link_overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number of five-word shingles of each document, and the smallest id among those it overlaps with by four fifths."""
    return jaccard_join.similar_sets(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
