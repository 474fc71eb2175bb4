"""Prepare a training corpus: a chain of stages from raw documents to shards.

Each stage takes the documents its predecessor kept and returns a table, which
is written and read again before the next stage. A lost executor therefore
never repeats more than one stage.

Rows are told apart by id and text together, so different texts that share an
id, or have none, are judged one by one. Columns the stages do not know pass
through unchanged, whatever their names; only a column ``shard`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harbourline.llm import decontamination, jobs, language_id, mixing, simhash_links
from harbourline.llm.text import put_back, set_aside, word_count
from harbourline.sources.storage import new_run_dir, write_table

MIN_LEAK_WORDS = 5


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: no text, no letter, or nothing to tell languages by."""
    model = language_id.fit_language_model(docs)
    judged = language_id.identify_language(set_aside(docs, "text"), model)
    return put_back(judged.filter(F.col("lang_pred") != language_id.UNKNOWN), docs.columns, ["text"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates; repeated rows of it count once."""
    keyed = set_aside(docs, "doc_id", "text").withColumn("key", _row_key())
    found = write_table(simhash_links.near_duplicates(keyed, id_col="key"), new_run_dir(spark, "near_duplicates"))
    firsts = found.filter("id = component_id").groupBy("id").agg(F.count("*").alias("n_rows"))
    kept = keyed.join(firsts, F.col("key") == F.col("id"))
    once = kept.filter("n_rows = 1").unionByName(kept.filter("n_rows > 1").dropDuplicates(["key"]))
    return put_back(once, docs.columns, ["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, edited copies included.

    Items of fewer than ``MIN_LEAK_WORDS`` words are phrases that clean texts contain too; nothing is dropped for them.
    """
    keyed = set_aside(docs, "doc_id", "text").withColumn("key", _row_key())
    found = decontamination.find_contamination(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="key")
    leaks = found.filter(F.col("end_word") - F.col("start_word") >= MIN_LEAK_WORDS)
    clean = keyed.join(leaks.select("id").distinct(), F.col("key") == F.col("id"), "left_anti")
    return put_back(clean, docs.columns, ["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    used = ["doc_id", "source", "text"]
    size = word_count(F.col("text"))
    sizes = write_table(docs.select("doc_id", "source", size.alias("size")), new_run_dir(spark, "mix_sizes"))
    plan = mixing.plan_mix(sizes, "doc_id", "source", F.col("size"), jobs.SOURCE_WEIGHTS)
    mixed = mixing.apply_mix(set_aside(docs, *used), plan, "doc_id", "source", size)
    copies = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return put_back(copies, docs.columns, used)


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the corpus out in shards of nearly equal bytes; adds each document's ``shard``."""
    used = ["doc_id", "text"]
    return put_back(jobs.reshard_documents(set_aside(docs, *used), jobs.SHARDS), docs.columns, used, "shard")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
