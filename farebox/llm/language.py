"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in stretches of 64, once forwards and once
backwards, and gives every position a probability for each language.  A document's
probabilities are the means over all its positions.  It is trained in numpy by
backpropagation through time on a bounded sample: ``DOCS_A_LANGUAGE`` documents of each
language, picked by a hash of their id, with one passage of ``PASSAGE_CHARS`` each.

Prediction covers every byte of every text; a task works through a text in blocks, so its
memory does not grow with the text's length.

Defined results: a text that is null or has no letter is ``und`` with score 0; without
labelled documents every text is; repeated rows get equal results; ties go to the
language that comes first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.batches import text_parts
from farebox.sources.files import read_table

UNKNOWN = "und"
HIDDEN = 8
STRETCH = 64
# Stretches worked on together; their states fit in a core's cache.
STRETCHES_AT_ONCE = 1024
DOCS_A_LANGUAGE = 500
PASSAGE_CHARS = 1024
STEPS, BATCH, RATE = 240, 256, 0.02

# Bytes are read with A to Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class ByteTagger:
    """The network's weights: for each direction input, recurrent and output matrices."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng, k = np.random.default_rng(seed), len(languages)
        self.languages = languages
        self.weights = {"bias": np.zeros((k, 1), np.float32)}
        for side in ("forward", "backward"):
            self.weights |= {
                f"{side}_in": rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32),
                f"{side}_state": rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32),
                f"{side}_out": rng.normal(0, 0.3, (k, HIDDEN)).astype(np.float32),
            }

    def _read(self, side: str, data: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position, in reading order; ``data`` is positions by stretches."""
        given, state = self.weights[f"{side}_in"], self.weights[f"{side}_state"]
        states = np.empty((len(data), HIDDEN, data.shape[1]), np.float32)
        h = np.zeros((HIDDEN, data.shape[1]), np.float32)
        for t, row in enumerate(data.astype(np.intp)):
            seen, kept = given.take(row, axis=1, mode="clip"), state @ h  # bytes are in range; clip skips the check
            gates = seen[: 2 * HIDDEN]
            gates += kept[: 2 * HIDDEN]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            keep, reset = gates[:HIDDEN], gates[HIDDEN:]
            new = reset * kept[2 * HIDDEN :]
            new += seen[2 * HIDDEN :]
            np.tanh(new, out=new)
            if trace is not None:
                trace.append((row, h, keep, reset, new, kept[2 * HIDDEN :]))
            h = np.subtract(h, new, out=states[t])
            h *= keep
            h += new
        return states

    def probabilities(self, data: np.ndarray, traces: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each position's probability for each language, and the states of both directions."""
        ahead = self._read("forward", data, traces and traces[0])
        back = self._read("backward", data[::-1], traces and traces[1])[::-1]
        scores = self.weights["forward_out"] @ ahead
        scores += self.weights["backward_out"] @ back
        scores += self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, ahead, back

    def _gradients(self, data: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over all positions, by backpropagation through time."""
        traces: tuple[list, list] = ([], [])
        error, ahead, back = self.probabilities(data, traces)
        error[:, labels, np.arange(len(labels))] -= 1
        error /= data.size
        found = {"bias": error.sum(axis=(0, 2))[:, None]}
        for side, states, errors, trace in (("forward", ahead, error, traces[0]), ("backward", back[::-1], error[::-1], traces[1])):
            state, out = self.weights[f"{side}_state"], self.weights[f"{side}_out"]
            found[f"{side}_out"] = np.einsum("tkn,thn->kh", errors, states, optimize=True)
            pulls = np.empty((3 * HIDDEN, *data.shape), np.float32)
            turned, later = np.zeros_like(state), np.zeros((HIDDEN, data.shape[1]), np.float32)
            for t in range(len(trace) - 1, -1, -1):
                _, h, keep, reset, new, kept = trace[t]
                at = later + out.T @ errors[t]
                pull_new = at * (1 - keep) * (1 - new * new)
                inward = np.concatenate([at * (h - new) * keep * (1 - keep), pull_new * kept * reset * (1 - reset), pull_new * reset])
                turned += inward @ h.T
                later = at * keep + state.T @ inward
                pulls[:, t] = inward
                pulls[2 * HIDDEN :, t] = pull_new
            read = np.stack([row for row, *_ in trace]).ravel()
            found[f"{side}_state"] = turned
            found[f"{side}_in"] = np.stack([np.bincount(read, row.ravel(), 256) for row in pulls])
        return found

    def train(self, data: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 7) -> None:
        """Fit the weights to labelled stretches with Adam."""
        rng = np.random.default_rng(seed)
        mean = {name: np.zeros_like(w) for name, w in self.weights.items()}
        spread = {name: np.zeros_like(w) for name, w in self.weights.items()}
        for step in range(1, steps + 1):
            picked = rng.integers(0, data.shape[1], BATCH)
            rate = RATE * (1 - (step - 1) / steps)
            for name, gradient in self._gradients(data[:, picked], labels[picked]).items():
                mean[name] += 0.1 * (gradient - mean[name])
                spread[name] += 0.01 * (gradient**2 - spread[name])
                change = (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = (self.weights[name] - rate * change).astype(np.float32)

    def pooled(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """For each text the mean probabilities over its bytes; rows of zeros for empty texts."""
        sizes = np.diff(offsets)
        pieces = -(-sizes // STRETCH)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = offsets[:-1][owner] + within * STRETCH
        length = np.minimum(offsets[1:][owner] - start, STRETCH)
        total = np.zeros((len(sizes), len(self.languages)))
        order = np.argsort(-length, kind="stable")
        for at in range(0, len(order), STRETCHES_AT_ONCE):
            part = order[at : at + STRETCHES_AT_ONCE]
            longest = int(length[part[0]])
            places = start[part][None, :] + np.arange(longest)[:, None]
            inside = np.arange(longest)[:, None] < length[part][None, :]
            read = np.where(inside, data[np.minimum(places, len(data) - 1)], 0)
            summed = np.einsum("tkn,tn->nk", self.probabilities(LOWER[read])[0], inside.astype(np.float32))
            np.add.at(total, owner[part], summed)
        return total / np.maximum(sizes, 1)[:, None]


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def _hash_bound(rows: int) -> int:
    """A hash value that about ten times the wanted rows of a language lie below; the largest one if there are fewer."""
    return min(2**63 - 1, -(2**63) + 10 * DOCS_A_LANGUAGE * 2**64 // max(rows, 1))


def train_tagger(labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "lang") -> ByteTagger | None:
    """Train on a bounded sample of labelled texts; None if there are none.

    The sample holds the smallest id hashes of each language.  A bound on the hash, set from
    the language's number of rows, leaves out nearly all others before any are ordered.
    """
    order = F.xxhash64(F.col(key))
    sizes = labelled.where(F.col(label).isNotNull()).groupBy(label).count().collect()
    bound = reduce(lambda rest, row: F.when(F.col(label) == row[0], F.lit(_hash_bound(row["count"]))).otherwise(rest), sizes, F.lit(2**63 - 1))
    begin = F.pmod(order, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))).cast("int") + 1
    passages = labelled.where(F.col(label).isNotNull() & (order <= bound) & F.col(text).rlike(r"\p{L}")).select(
        F.col(label).alias("label"), order.alias("order"), F.substring(F.col(text), begin, F.lit(PASSAGE_CHARS)).alias("passage"))
    ranked = passages.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy("order", "passage")))
    sample = ranked.where(F.col("rank") <= DOCS_A_LANGUAGE).orderBy("label", "rank").collect()
    languages = sorted({row["label"] for row in sample})
    stretches, labels = [], []
    for row in sample:
        data = LOWER[np.frombuffer(row["passage"].encode(), np.uint8)]
        whole = np.resize(data, (max(1, len(data) // STRETCH), STRETCH)) if len(data) else np.zeros((0, STRETCH), np.uint8)
        stretches.append(whole)
        labels.extend([languages.index(row["label"])] * len(whole))
    if not labels:
        return None
    tagger = ByteTagger(languages)
    tagger.train(np.ascontiguousarray(np.concatenate(stretches).T), np.array(labels))
    return tagger


def identify_languages(docs: DataFrame, tagger: ByteTagger | None, keep: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The kept columns with each text's language ``lang_pred`` and its probability ``score``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_parts(batch.column(len(keep)))
            languages, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if tagger is not None:
                pooled = tagger.pooled(data, offsets)
                scores = np.where(np.diff(offsets) > 0, pooled.max(axis=1), 0.0).clip(0, 1)
                languages = [tagger.languages[k] if size else UNKNOWN for k, size in zip(pooled.argmax(axis=1), np.diff(offsets))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=[*keep, "lang_pred", "score"])

    with_letters = F.when(docs[text].rlike(r"\p{L}"), docs[text]).alias("_text")
    chosen = docs.select(*keep, with_letters)
    kinds = "".join(f"`{name}` {chosen.schema[name].dataType.simpleString()}, " for name in keep)
    return chosen.mapInArrow(run, f"{kinds}lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from the documents that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    tagger = train_tagger(docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0))
    found = identify_languages(docs.select("doc_id", "text"), tagger)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
