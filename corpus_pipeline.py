"""Turn a corpus into shards for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, folder), with ``docs`` as the stage before left
them and ``folder`` holding the tables ``documents``, ``labels`` and
``benchmark``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import decontamination, jaccard_join, quality_classifier
from huddle.llm.mixing import Mix
from huddle.llm.sharding import assign_shards
from huddle.session import join_path, work_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if there are no labels."""
    model = quality_classifier.train(docs, spark.read.parquet(join_path(folder, "labels.parquet")))
    scored = quality_classifier.score(docs, model)
    return scored.where(F.col("quality_score") >= quality_classifier.KEEP_SCORE).select(*docs.columns)


def document_key() -> Column:
    """A 64-bit key of a row's doc_id and text, so that rows without an id, or that share one, are told apart."""
    return F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")


def keyed(docs: DataFrame) -> DataFrame:
    """(key, row): every row as a whole, so that no column of the caller's clashes with the key."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id; one without an id only if none has one."""
    groups = jaccard_join.near_duplicates(docs.select(document_key().alias("doc_id"), "text"))
    ids = docs.select(document_key().alias("key"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first")
    kept = ids.join(groups.select(F.col("doc_id").alias("key"), "component_id"), "key")
    kept = kept.groupBy("component_id").agg(first).select("first.key")
    return keyed(docs).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = decontamination.find_leaks(docs.select(document_key().alias("doc_id"), "text"),
                                       spark.read.parquet(join_path(folder, "benchmark.parquet")))
    return keyed(docs).join(leaks.select(F.col("doc_id").alias("key")).distinct(), "key", "left_anti").select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus mixed to the sources' target weights, one row per piece of a document, in the order of the mix."""
    mixed = Mix(docs).texts()
    return mixed.repartition("shard").sortWithinPartitions("shard", "order").select("row.*")


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All pieces with their shard and their slot in it."""
    return assign_shards(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result is written once and read by the next stage."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    for name, stage in STAGES:
        path = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
