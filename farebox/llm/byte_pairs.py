"""Byte-level BPE encoding and decoding by replaying merges over many words at once.

The texts of a task are split into words, and each distinct word is encoded once.  All
new words of a batch lie side by side in one row of byte symbols.  An index from each
mergeable pair to the places where it occurs is worked off in rank order: every place of
the lowest-ranked pair is merged before the next pair's turn, and only the two neighbours
of a merged place get new entries.  No word is looked at again as a whole.

Memory is bounded by a batch of texts and by a cache of encoded words of limited size
(an overfull cache is emptied and filled again; results are the same).

Defined results: null and empty texts have no tokens; repeated rows get equal ids;
special tokens are ordinary text.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from farebox.sources.files import read_table

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Encoded words kept by a task before it starts afresh.
CACHED_WORDS = 1_000_000
# Characters of text that a task encodes together.
CHARS_AT_ONCE = 4_000_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids from a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The merge table of a vocabulary: which two tokens make which third one."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values(), default=-1) + 1
        self.tokens = np.full(self.size, b"", dtype=object)
        self.pairs: dict[int, int] = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.pairs[left * self.size + right] = rank
        self.single = np.array([ranks[bytes([value])] for value in range(256)], np.int64)
        self.two_bytes = np.full(256 * 256, -1, np.int64)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.two_bytes[token[0] * 256 + token[1]] = rank

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words in a row, and how many belong to each word."""
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        ends = np.cumsum([len(word) for word in words], dtype=np.int64)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(words), np.int64)
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        after[ends - 1] = -1
        before[ends[:-1]] = -1

        # The index: for each rank, the places whose two neighbouring symbols merge into it.
        found = np.full(len(data), -1, np.int64)
        found[:-1] = np.where(after[:-1] > 0, self.two_bytes[data[:-1] * 256 + data[1:]], -1)
        at = np.flatnonzero(found >= 0)
        at = at[np.argsort(found[at], kind="stable")]
        queue, starts = np.unique(found[at], return_index=True)
        places = dict(zip(queue.tolist(), (part.tolist() for part in np.split(at, starts[1:])))) if len(at) else {}
        symbols = self._merge_in_order(self.single[data].tolist(), before.tolist(), after.tolist(), places)
        kept = symbols >= 0
        total = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
        return symbols[kept].astype(np.uint32), np.diff(total)

    def _merge_in_order(self, symbols: list[int], before: list[int], after: list[int], places: dict[int, list[int]]) -> np.ndarray:
        """Apply all merges by rank; a place that was merged into its left neighbour becomes -1."""
        merged, size = self.pairs.get, self.size
        queue = list(places)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            todo = places.pop(rank)
            todo.sort()
            for done, at in enumerate(todo, 1):
                right = after[at]
                if right < 0 or merged(symbols[at] * size + symbols[right]) != rank:
                    continue  # a neighbour has been merged meanwhile
                symbols[at], symbols[right] = rank, -1
                beyond, left = after[right], before[at]
                after[at] = beyond
                sooner = False
                if beyond >= 0:
                    before[beyond] = at
                    new = merged(rank * size + symbols[beyond])
                    if new is not None:
                        if new in places:
                            places[new].append(at)
                        else:
                            places[new] = [at]
                            heapq.heappush(queue, new)
                        sooner = new < rank
                if left >= 0:
                    new = merged(symbols[left] * size + rank)
                    if new is not None:
                        if new in places:
                            places[new].append(left)
                        else:
                            places[new] = [left]
                            heapq.heappush(queue, new)
                        sooner = sooner or new < rank
                if sooner and done < len(todo):
                    # A pair of lower rank has appeared: it goes first, then the rest of this one.
                    if rank in places:
                        places[rank].extend(todo[done:])
                    else:
                        places[rank] = todo[done:]
                        heapq.heappush(queue, rank)
                    break
        return np.array(symbols, np.int64)


class Encoder:
    """Encodes and decodes texts with one merge table, remembering the words it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, cached_words: int = CACHED_WORDS):
        self.merges = Merges(ranks)
        self.split = regex.compile(pattern).findall
        self.cached_words = cached_words
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.starts = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode words not seen before; their ids are kept end to end in one array."""
        ids, lengths = self.merges.replay([word.encode() for word in words])
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ids = np.concatenate([self.ids, ids])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        split = [self.split(text) for text in texts]
        if len(self.known) > self.cached_words:
            self._forget()
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(list(new))
        words = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        lengths = self.starts[words + 1] - self.starts[words]
        ends = np.cumsum(lengths)
        # Each id's place in the store: its word's start plus its place within the word.
        take = np.repeat(self.starts[words] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)
        bounds = np.concatenate([[0], ends])[np.cumsum([len(one) for one in split])]
        return np.split(self.ids[take], bounds[:-1]) if texts else []

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(self.merges.tokens[ids])


# One encoder for all tasks that a Python worker runs with the same vocabulary.
_encoders: dict[str, Encoder] = {}


def _encoder_for(vocabulary: str, ranks: dict[bytes, int]) -> Encoder:
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = Encoder(ranks)
    return _encoders[vocabulary]


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", keep: tuple[str, ...] = ("doc_id",), with_ids: bool = False) -> DataFrame:
    """Token ids of every text with the kept columns, and digests that prove the round trip.

    Adds ``ids`` if asked for, ``n_tokens``, ``ids_sha256`` (over little-endian unsigned 32-bit ids) and
    ``decoded_sha256`` (over the bytes decoded from the ids).
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)
    vocabulary = hashlib.sha256(repr(sorted(ranks.items(), key=lambda item: item[1])).encode()).hexdigest()
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder_for(vocabulary, shared.value)
        for batch in batches:
            texts = [value or "" for value in batch.column(batch.num_columns - 1).to_pylist()]
            counts, ids_digests, text_digests, encoded, at = [], [], [], [], 0
            while at < len(texts):
                chars, end = 0, at
                while end < len(texts) and (chars == 0 or chars + len(texts[end]) <= CHARS_AT_ONCE):
                    chars += len(texts[end])
                    end += 1
                for ids in encoder.encode(texts[at:end]):
                    counts.append(len(ids))
                    if with_ids:
                        encoded.append(ids)
                    ids_digests.append(hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest())
                    text_digests.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
                at = end
            lists = [pa.array(encoded, pa.list_(pa.int32()))] if with_ids else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *lists, pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                names=[*keep, *["ids"][: len(lists)], "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(
        run, f"{fields}, {'ids array<int>, ' if with_ids else ''}n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return encode_texts(read_table(spark, data_dir, "documents"), read_ranks(os.path.join(folder, RANK_FILE)))
