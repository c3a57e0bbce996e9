"""Drawing the documents whose words look most like those of a target set.

Words fall into hash buckets.  The logarithm of a bucket's share in the target over its
share in all documents is its gain, and a document's weight is the sum of its words' gains,
looked up in one array.  Adding seeded Gumbel noise to the weights turns "the highest
scores" into a draw without replacement in proportion to the weights.

The cutoff is found without sorting all scores: a quantile sketch gives a bracket around it,
exact counts of the rows outside confirm the bracket or widen it, and only the rows inside
are sorted.  Nothing but ``buckets`` counts and a few bounds reaches the driver.

Defined results: null and empty texts have no features, weight 0 and too few words to be
drawn; equal scores go by the smaller id, null ids last; repeated rows count each time; with
no documents, or none long enough, none is drawn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.files import read_table

BUCKETS = 10_000
SEED = 2024
MIN_WORDS = 20
PERCENT = 10
# Words whose buckets a task remembers before it starts afresh.
REMEMBERED_WORDS = 1_000_000
# The sketch's largest error, as a share of the rows.
SKETCH_ERROR = 1e-4

# Byte for byte: A-Z become a-z, other letters and digits stay, all else separates words.
_WORD_BYTES = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or 0x30 <= byte <= 0x39 or 0x61 <= byte <= 0x7A else 0x20
    for byte in range(256))


class _Buckets(dict):
    """The bucket of each feature met so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        bucket = self[feature] = crc32(feature) % self.buckets
        return bucket

    def of_batch(self, texts: pa.Array, longest_run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features' buckets in a row, the end of each text's share, and its word count."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        found, ends, words = [], [0], []
        for text in texts.to_pylist():
            split = (text or "").encode().translate(_WORD_BYTES).split()
            features = list(split)
            for length in range(2, longest_run + 1):
                features += [b" ".join(split[at : at + length]) for at in range(len(split) - length + 1)]
            found.append(np.fromiter(map(self.__getitem__, features), np.int32, len(features)))
            ends.append(ends[-1] + len(features))
            words.append(len(split))
        return np.concatenate([np.zeros(0, np.int32), *found]), np.array(ends), np.array(words, np.int64)


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = BUCKETS, longest_run: int = 1) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(known.of_batch(batch.column(0), longest_run)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in docs.select(text).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares in the target and in all texts."""
    n = len(target)
    t_all, s_all = float(target.sum() + n), float(everything.sum() + n)
    return np.array([
        math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all)))
        for t, s in zip(target.tolist(), everything.tolist())], np.int64)


def gumbel_noise(seed: int, key: object) -> int:
    """Thousandths of a Gumbel variable that a seed and a row's id decide; a null id counts as empty text."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text",
                    seed: int = SEED, longest_run: int = 1) -> DataFrame:
    """Each document's id with ``n_words``, ``n_features``, ``weight`` and its randomised ``score``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for batch in batches:
            found, ends, words = known.of_batch(batch.column(1), longest_run)
            sums = np.concatenate([[0], np.cumsum(gains[found])])
            weights = sums[ends[1:]] - sums[ends[:-1]]
            noise = np.array([gumbel_noise(seed, key) for key in batch.column(0).to_pylist()], np.int64)
            columns = [words, np.diff(ends), weights, weights + noise]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in columns)],
                names=[doc_id, "n_words", "n_features", "weight", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"`{doc_id}` {id_type}, n_words bigint, n_features bigint, weight bigint, score bigint")


def bracket_cutoff(rows: DataFrame, wanted: int, total: int, error: float = SKETCH_ERROR) -> tuple[int, int, int]:
    """Bounds of the ``wanted``-th highest of ``total`` scores, and how many lie above the upper one."""
    score, margin = F.col("score"), 2 * error
    while True:
        if margin < 1:
            share = 1 - wanted / total
            sketch = F.percentile_approx(score, [max(0.0, share - margin), min(1.0, share + margin)], round(1 / error))
            low, high = rows.select(sketch.alias("bounds")).first()["bounds"]
        else:
            low, high = rows.select(F.min(score), F.max(score)).first()
        above, below = rows.select(F.count_if(score > high), F.count_if(score < low)).first()
        if above < wanted <= total - below:
            return low, high, above
        margin *= 8


def number_in_order(rows: DataFrame, order: list) -> DataFrame:
    """Adds ``rank``, counted from 1 in the given order over all rows.

    The rows are sorted in ranges and written once, so that a repeated task finds the same
    ranges; each range then starts after the rows of those before it.
    """
    spark, row = rows.sparkSession, "_row"
    path = new_work_dir(spark, "ordered-rows")
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    # A row's id holds the number of its range above bit 33 and its place within the range below.
    stored = spark.read.parquet(path).withColumn("_range", F.shiftright(row, 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    place = F.col(row) - F.shiftleft(F.col("_range"), 33)
    return stored.join(starts, "_range").withColumn("rank", F.col("_start") + place + 1).drop("_range", "_start", row)


def draw_highest(scored: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, doc_id: str = "doc_id") -> DataFrame:
    """Adds ``rank`` to the drawn share of documents with enough words; it is null for all others."""
    eligible, unranked = F.col("n_words") >= min_words, F.lit(None).cast("long")
    candidates = scored.where(eligible)
    total = candidates.count()
    wanted = total * percent // 100
    if not wanted:
        return scored.withColumn("rank", unranked)
    low, high, above = bracket_cutoff(candidates, wanted, total)
    order = [F.desc("score"), F.asc_nulls_last(doc_id), F.asc("n_features"), F.asc("weight")]
    surely = number_in_order(candidates.where(F.col("score") > high), order)
    inside = number_in_order(candidates.where(F.col("score").between(low, high)), order)
    place = F.col("rank") + above
    return (
        surely.unionByName(inside.withColumn("rank", F.when(place <= wanted, place)))
        .unionByName(scored.where(~eligible | (F.col("score") < low)).withColumn("rank", unranked)))


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's weight, score and rank in a draw towards the benchmark's wording."""
    docs = read_table(spark, data_dir, "documents")
    gains = bucket_gains(bucket_counts(read_table(spark, data_dir, "benchmark")), bucket_counts(docs))
    path = new_work_dir(spark, "document-scores")
    score_documents(docs, gains).write.parquet(path)
    return draw_highest(spark.read.parquet(path)).select("doc_id", "n_features", "weight", "score", "rank")
