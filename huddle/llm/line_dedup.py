"""Remove passages that occur elsewhere in the corpus, in chunks of whole lines whose content sets their borders.

Two neighbouring lines are linked if they stand together in another text too.
Linked lines form a run, so a repeated passage is a run of its own whatever
stands around it. Long runs are cut into chunks where a rolling hash over the
hashes of two lines says so, which lets longer and shorter copies of a passage
share most chunks. Spark groups chunks by their bytes. One copy of each stays,
the one in the longest run; then the smallest doc_id and the first place count.

Chunks of fewer than ``min_words`` words never go, so short lines that many
texts share (closing brackets, captions) stay where they are. Every removed
chunk still stands whole in another place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from huddle.llm.text_hashes import ngram_hashes, utf8
from huddle.session import join_path, written

MIN_WORDS = 50
LINES_PER_CUT = 4  # a run is cut at every fourth pair of lines on average
WHOLE = -1         # the place of a whole text among its chunks


class Lines:
    """The lines of a text that hold words, with hashes of each and of each with the next."""

    def __init__(self, text: bytes):
        self.all = text.split(b"\n")
        self.full = [at for at, line in enumerate(self.all) if line.strip()]
        codes = np.fromiter((xxh3_64_intdigest(self.all[at]) for at in self.full), np.uint64, len(self.full))
        self.single = ngram_hashes(codes, 1)
        self.pairs = ngram_hashes(codes, 2)

    def words(self, k: int) -> int:
        """Number of words in line ``k`` of those with words."""
        return len(self.all[self.full[k]].split())

    def long(self, min_words: int) -> list[int]:
        """Lines that are long enough to be a chunk of their own."""
        return [k for k, at in enumerate(self.full) if len(self.all[at]) >= 2 * min_words - 1 and self.words(k) >= min_words]


class Chunk(NamedTuple):
    """Lines ``first`` to ``last`` of those with words, in a run of ``run_words`` words."""
    first: int
    last: int
    run_words: int


def chunks(lines: Lines, alone: np.ndarray, min_words: int) -> Iterator[Chunk]:
    """The chunks of a text that may stand elsewhere too; ``alone`` lists what stands only here, as `spots` numbers it."""
    if not lines.full:
        return
    linked = np.ones(len(lines.pairs), dtype=bool)
    linked[alone[alone % 2 == 0] // 2] = False
    ends = np.append(np.flatnonzero(~linked), len(lines.full) - 1)
    starts = np.append(0, ends[:-1] + 1)
    repeated = set(lines.long(min_words)) - set((alone[alone % 2 == 1] // 2).tolist())
    for start, end in zip(starts.tolist(), ends.tolist()):
        if start == end and start not in repeated:
            continue
        words = [lines.words(k) for k in range(start, end + 1)]
        left = total = sum(words)
        size, first = 0, start
        for k, n in enumerate(words, start):
            size, left = size + n, left - n
            if k == end or (size >= min_words <= left and lines.pairs[k] % LINES_PER_CUT == 0):
                if size >= min_words:
                    yield Chunk(first, k, total)
                size, first = 0, k + 1


def home() -> Column:
    """A 64-bit key of the text; rows without a text are spread by doc_id."""
    return F.xxhash64(F.coalesce(F.col("text"), F.col("doc_id").cast("string")))


def spots(docs: DataFrame, min_words: int) -> DataFrame:
    """(code, home, place) of every two neighbouring lines (even places) and every long line (odd places)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            codes, places, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], []
            for text in utf8(batch.column(1)):
                lines = Lines(text)
                long = np.array(lines.long(min_words), dtype=np.int64)
                codes += [lines.pairs, lines.single[long]]
                places += [2 * np.arange(len(lines.pairs)), 2 * long + 1]
                sizes.append(len(lines.pairs) + len(long))
            homes = np.repeat(batch.column(0).to_numpy(), sizes)
            yield pa.record_batch([pa.array(np.concatenate(codes).view(np.int64)), pa.array(homes),
                                   pa.array(np.concatenate(places).astype(np.int32))], ["code", "home", "place"])

    return docs.select("home", "text").mapInArrow(hashed, "code long, home long, place int")


def text_marks(docs: DataFrame, min_words: int) -> DataFrame:
    """(home, bearer, copied, alone): a text's smallest doc_id, whether others have it, and what stands only in it."""
    only = spots(docs, min_words).groupBy("code").agg(
        F.min("home").alias("home"), F.max("home").alias("last_home"),
        F.min("place").alias("place"), F.max("place").alias("last_place"))
    only = only.where("home = last_home and place = last_place").groupBy("home").agg(F.collect_list("place").alias("alone"))
    texts = docs.groupBy("home").agg(F.min("doc_id").alias("bearer"), (F.min("doc_id") < F.max("doc_id")).alias("copied"))
    return texts.join(only, "home", "left")


def kept_copies(docs: DataFrame, marks: DataFrame, min_words: int) -> DataFrame:
    """(home, kept): of every chunk and every copied text, compared by its bytes, the doc_id and place that keep it."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            rows, places, words, parts = [], [], [], []
            for row, (text, bears, copied, alone) in enumerate(zip(utf8(batch.column(2)), *batch.columns[3:])):
                if copied.as_py():
                    rows.append(row)
                    places.append(WHOLE)
                    words.append(0)
                    parts.append(text)
                if bears.as_py():
                    lines = Lines(text)
                    for chunk in chunks(lines, alone.values.to_numpy(), min_words):
                        rows.append(row)
                        places.append(chunk.first)
                        words.append(-chunk.run_words)
                        parts.append(b"\n".join(lines.all[at] for at in lines.full[chunk.first:chunk.last + 1]))
            yield pa.record_batch([*batch.select([0, 1]).take(pa.array(rows, pa.int64())).columns, pa.array(places, pa.int32()),
                                   pa.array(words, pa.int64()), pa.array(parts, pa.binary())],
                                  ["home", "doc_id", "place", "rank", "bytes"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.join(marks, "home").select(
        "home", "doc_id", "text", (F.col("doc_id") == F.col("bearer")).alias("bears"), "copied",
        F.coalesce("alone", F.array().cast("array<int>")).alias("alone"))
    copies = marked.mapInArrow(found, f"home long, doc_id {kind}, place int, rank long, bytes binary")
    best = copies.groupBy("bytes", F.col("place") == WHOLE).agg(F.min(F.struct("rank", "doc_id", "home", "place")).alias("best"))
    return best.groupBy("best.home").agg(F.collect_list(F.struct("best.doc_id", "best.place")).alias("kept"))


def without_copies(text: bytes, copied: bool, alone: np.ndarray, kept: set[int], min_words: int) -> tuple[bytes, int]:
    """The text without chunks kept elsewhere and the blank lines after them, and how many passages went."""
    if copied and WHOLE not in kept:
        return (b"", 1) if len(text.split()) >= min_words else (text, 0)
    lines = Lines(text)
    gone = np.zeros(len(lines.all) + 1, dtype=bool)
    for chunk in chunks(lines, alone, min_words):
        if chunk.first not in kept:
            after = lines.full[chunk.last + 1] if chunk.last + 1 < len(lines.full) else len(lines.all)
            gone[lines.full[chunk.first]:after] = True
    passages = int(np.count_nonzero(gone[:-1] & ~np.append(False, gone[:-2])))
    return (b"\n".join(line for line, out in zip(lines.all, gone) if not out), passages) if passages else (text, 0)


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with repeated passages cut from ``text``, and their number in ``removed_chunks``.

    Of equal texts with at least ``min_words`` words, all but the one with the
    smallest doc_id become empty. Null texts stay null, and rows with a null
    doc_id stay as they are and don't count as copies. Rows that repeat a doc_id
    and its text are cut alike. An empty table gives an empty table.
    """
    columns = [c for c in docs.columns if c != "removed_chunks"]
    judged = docs.where("doc_id is not null and text is not null").select(home().alias("home"), "doc_id", "text")
    marks = written(text_marks(judged, min_words), "line-marks")
    kept = kept_copies(judged, marks, min_words)

    @F.arrow_udf("text string, passages int")
    def rest(known: pa.Array, text: pa.Array, copied: pa.Array, alone: pa.Array, kept: pa.Array) -> pa.Array:
        texts, passages = [], []
        for judge, whole, twice, only, places in zip(known.to_pylist(), utf8(text), copied.to_pylist(), alone, kept):
            left, n = (without_copies(whole, twice, only.values.to_numpy(), set(places.as_py()), min_words)
                       if judge else (whole, 0))
            texts.append(left)
            passages.append(n)
        return pa.StructArray.from_arrays([pa.array(texts, pa.binary()).cast(pa.string()), pa.array(passages, pa.int32())],
                                          ["text", "passages"])

    none = F.array().cast("array<int>")
    rows = docs.select(home().alias("home"), F.struct(*columns).alias("row")).join(marks, "home", "left").join(kept, "home", "left")
    here = F.transform(F.filter("kept", lambda k: k["doc_id"] == F.col("row.doc_id")), lambda k: k["place"])
    cut = rows.select("row", rest(
        F.col("row.doc_id").isNotNull() & F.col("row.text").isNotNull(), F.col("row.text"), F.coalesce("copied", F.lit(False)),
        F.coalesce("alone", none), F.coalesce(here, none)).alias("rest"))
    return cut.select(*(F.col("rest.text") if c == "text" else F.col("row")[c].alias(c) for c in columns),
                      F.col("rest.passages").alias("removed_chunks"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand elsewhere in the corpus."""
    return remove_repeated_passages(spark.read.parquet(join_path(folder, "documents.parquet")).select("doc_id", "text"))
