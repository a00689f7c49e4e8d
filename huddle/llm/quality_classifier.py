"""Score every document for quality with a hashed word n-gram logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import linear
from huddle.llm.text_hashes import give_back_memory, ngram_hashes, word_hashes
from huddle.session import join_path

KEEP_SCORE = 0.3
HELD_OUT_FOLDS = 5


def word_ngrams(text: bytes) -> list[np.ndarray]:
    """Hash buckets of the text's words and word pairs."""
    words = word_hashes(text)
    mask = np.uint64(linear.BUCKETS - 1)
    return [(ngrams & mask).astype(np.int64) for ngrams in (words, ngram_hashes(words, 2))]


def held_out(id_col: str = "doc_id"):
    """True for the rows that training never sees: one fold of five by id checksum."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % HELD_OUT_FOLDS == 0


def train(docs: DataFrame, labels: DataFrame, max_rows: int = linear.MAX_TRAINING_ROWS) -> linear.LinearModel:
    """Learn ``labels.quality`` from the texts outside the held-out fold.

    At most about ``max_rows`` labelled rows are used, chosen by a hash of
    their id. Labels that are null or not 0 or 1 are skipped; without any
    label every text scores 0.5.
    """
    sample = linear.labelled_sample(labels.where(~held_out()), "doc_id", "quality", max_rows)
    return linear.train(linear.vectors(docs, sample, "doc_id", "text", word_ngrams), sample.count())


def score(docs: DataFrame, model: linear.LinearModel) -> DataFrame:
    """All columns of ``docs`` with ``quality_score`` (0 to 1, higher is better).

    Null and empty texts get the model's base rate; an existing
    ``quality_score`` column is replaced.
    """
    docs = docs.drop("quality_score")
    shared = model.share(docs.sparkSession)

    @F.pandas_udf("double")
    def scorer(texts):
        scores = texts.map(lambda t: float(linear.sigmoid(linear.logit(shared.value, word_ngrams(t)))))
        give_back_memory()
        return scores

    return docs.withColumn("quality_score", scorer(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, with the fold it belongs to."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    model = train(docs, spark.read.parquet(join_path(folder, "labels.parquet")))
    return score(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_SCORE).cast("int").alias("predicted"))
