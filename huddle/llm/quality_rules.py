"""Keep or reject documents by plain text rules and a calibrated quality model.

The rules measure length and repetition. Documents that pass them are judged by
a logistic regression on hashed word and character n-grams, whose output is
calibrated to a probability on labelled rows the model was not fitted to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm import linear
from huddle.llm.text_hashes import blocks, char_trigrams, ngram_hashes, utf8, word_hashes
from huddle.session import join_path

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MIN_PROBABILITY = 0.5
REPEAT_WINDOW = 5
CALIBRATION_FOLDS = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
# Bytes that start a character and are no white space.
_STARTS_CHARACTER = (np.arange(256) & 0xC0 != 0x80) & ~np.isin(np.arange(256), list(WHITE_SPACE))


def word_and_char_ngrams(text: bytes, words: np.ndarray | None = None) -> list[np.ndarray]:
    """Hash buckets of the text's words and of its runs of three bytes."""
    words = word_hashes(text) if words is None else words
    chars = [char_trigrams(block) for block in blocks(text)]
    groups = [words, np.concatenate(chars) if chars else words[:0]]
    return [(group & group.dtype.type(linear.BUCKETS - 1)).astype(np.int64) for group in groups]


def repeated_words(words: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words inside ``width``-word windows that occur more than once in the text."""
    windows = ngram_hashes(words, width)
    if not len(windows):
        return 0
    _, inverse, counts = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return int((np.cumsum(change) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def measures(text: bytes, words: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words of a text."""
    chars = symbols = 0
    for block in blocks(text):
        chars += int(_STARTS_CHARACTER[block].sum())
        symbols += int(_IS_SYMBOL[block].sum())
    return len(words), chars, symbols, repeated_lines(text), repeated_words(words)


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn logits into probabilities (Platt scaling).

    The targets are smoothed by the class sizes; with one class or no rows at
    all the logits stay as they are.
    """
    good, bad = int((labels == 1).sum()), int((labels == 0).sum())
    if not good or not bad:
        return 1.0, 0.0
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    design = np.stack([logits, np.ones(len(logits))], axis=1)

    def loss(fit):
        return float(np.sum(np.logaddexp(0, design @ fit) - target * (design @ fit)))

    fit = np.array([1.0, 0.0])
    for _ in range(50):
        p = linear.sigmoid(design @ fit)
        curve = design.T @ (design * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, design.T @ (p - target))
        while np.abs(step).max() >= 1e-9 and loss(fit - step) > loss(fit):
            step = step / 2  # a full step overshoots where the classes are far apart
        fit = fit - step
        if np.abs(step).max() < 1e-9:
            break
    return float(fit[0]), float(fit[1])


def train(docs: DataFrame, labels: DataFrame,
          max_rows: int = linear.MAX_TRAINING_ROWS) -> tuple[linear.LinearModel, tuple[float, float]]:
    """Model and calibration from labelled rows, at most about ``max_rows`` of them.

    One fold in five of the sample calibrates and is not trained on; only its
    logits and labels, bounded by the sample, come back to the driver.
    """
    sample = linear.labelled_sample(labels, "doc_id", "quality", max_rows)
    rows = linear.vectors(docs, sample, "doc_id", "text", word_and_char_ngrams)
    calibrates = F.pmod(F.xxhash64("id", F.lit(23)), F.lit(CALIBRATION_FOLDS)) == 0
    model = linear.train(rows.where(~calibrates), sample.count())
    shared = model.share(docs.sparkSession)

    @F.pandas_udf("double")
    def logits(index, value):
        weights, bias = shared.value
        return index.combine(value, lambda i, v: bias + float(weights[i] @ v))

    found = rows.where(calibrates).select(logits("index", "value").alias("logit"), "label").toPandas()
    return model, fit_calibration(found["logit"].to_numpy(float), found["label"].to_numpy(int))


def apply(docs: DataFrame, model: linear.LinearModel, calibration: tuple[float, float],
          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures and verdict of every row, in one pass over whole texts.

    A null text counts as empty and fails the rules, as does any text under
    ``MIN_WORDS`` words. Rows are judged one by one, so repeated rows get equal
    verdicts.
    """
    shared = model.share(docs.sparkSession)
    slope, offset = calibration
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((batch.num_rows, len(names)), dtype=np.int64)
            logits = np.zeros(batch.num_rows)
            for row, text in enumerate(utf8(batch.column(1))):
                words = word_hashes(text)
                found[row] = measures(text, words)
                logits[row] = linear.logit(shared.value, word_and_char_ngrams(text, words))
            good = linear.sigmoid(slope * logits + offset)
            failed = (found[:, 0] < MIN_WORDS) | (100 * found[:, 4] > MAX_REPEATED_PERCENT * found[:, 0])
            yield pa.record_batch(
                [batch.column(0), *(pa.array(column) for column in found.T), pa.array(failed),
                 pa.array(~failed & (good >= MIN_PROBABILITY)), pa.array(good)],
                [id_col, *names, "base_failed", "kept", "good_probability"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).mapInArrow(
        judge, f"`{id_col}` {kind}, {', '.join(f'{n} long' for n in names)}, "
               "base_failed boolean, kept boolean, good_probability double")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures, model probability and verdict of every document."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text")
    return apply(docs, *train(docs, spark.read.parquet(join_path(folder, "labels.parquet"))))
