"""BPE over whole words with word ends, as lower-casing vocabularies use it.

A word's byte symbols form a doubly linked list.  A priority queue holds the mergeable
pairs by rank and place; each step merges the pair of lowest rank and queues the new pairs
with its two neighbours.  An entry whose symbols have changed since it was queued no longer
has its rank and is skipped.  Decoding concatenates the vocabulary's strings.

Memory is bounded by a batch of texts and by a store of encoded words of limited size (a
full store is emptied and filled again; results are the same).

Defined results: null, empty and blank texts have no tokens; repeated rows get equal ids;
the strings of special tokens become those tokens, as the vocabulary file asks.  Letters
newer than Python's Unicode tables may be split otherwise than by other libraries.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from farebox.sources.files import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
# Words as the vocabulary splits them: letters, endings, single digits, other signs.
SPLIT_PATTERN = r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+"
# Characters of encoded words that a task keeps before it starts afresh.
STORED_CHARS = 50_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones stand for themselves, the rest follow from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class Vocabulary(dict):
    """A vocabulary with its merges; as a dictionary, the ids of each word met so far as little-endian bytes."""

    def __init__(self, ids: dict[str, int], merges: Iterable[tuple[str, str]], special: dict[str, int], word_end: str):
        super().__init__()
        self.strings = np.full(max([*ids.values(), *special.values()]) + 1, "", dtype=object)
        for string, number in (ids | special).items():
            self.strings[number] = string
        merges = [(ids[left], ids[right], ids[left + right]) for left, right in merges]
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
        self.merged = [made for _, _, made in merges]
        self.inner = [ids[letter] for letter in byte_letters()]
        self.final = [ids[letter + word_end] for letter in byte_letters()]
        self.special = {string: np.array([number], "<u4").tobytes() for string, number in special.items()}
        self.special_strings = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.stored_chars = 0

    def __reduce__(self):
        return _restore, (self.__dict__ | {"stored_chars": 0, "split": None},)

    def merge(self, word: str) -> list[int]:
        """The token ids of one word."""
        data = word.encode()
        symbols = [self.inner[byte] for byte in data]
        symbols[-1] = self.final[data[-1]]
        rank_of = self.ranks.get
        after, before = [*range(1, len(data)), -1], [*range(-1, len(data) - 1)]
        queue = [(rank, at) for at, pair in enumerate(zip(symbols, symbols[1:])) if (rank := rank_of(pair)) is not None]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            right = after[at]
            if right < 0 or rank_of((symbols[at], symbols[right])) != rank:
                continue  # stale: one of the two was merged meanwhile
            symbols[at], symbols[right] = self.merged[rank], -1
            after[at] = beyond = after[right]
            if beyond >= 0:
                before[beyond] = at
                if (new := rank_of((symbols[at], symbols[beyond]))) is not None:
                    heappush(queue, (new, at))
            left = before[at]
            if left >= 0 and (new := rank_of((symbols[left], symbols[at]))) is not None:
                heappush(queue, (new, left))
        return [symbol for symbol in symbols if symbol >= 0]

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = np.array(self.merge(word), "<u4").tobytes()
        self.stored_chars += len(word)
        return ids

    def _encode_plain(self, text: str) -> bytes:
        # Lower-casing letter by letter has no special form for a sigma that ends a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.__getitem__, self.split(text)))

    def encode(self, text: str) -> bytes:
        """The token ids of a text, as little-endian unsigned 32-bit integers."""
        if self.stored_chars > STORED_CHARS:
            self.clear()
            self.stored_chars = 0
        ids, at = [], 0
        for found in self.special_strings.finditer(text):
            ids += [self._encode_plain(text[at : found.start()]), self.special[found[0]]]
            at = found.end()
        return b"".join([*ids, self._encode_plain(text[at:])])

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary's strings for the ids, separated by spaces."""
        return " ".join(self.strings[ids])


def _restore(state: dict) -> Vocabulary:
    vocabulary = Vocabulary.__new__(Vocabulary)
    vocabulary.__dict__.update(state, split=regex.compile(SPLIT_PATTERN).findall)
    return vocabulary


def read_vocabulary(path: str) -> Vocabulary:
    """A vocabulary from a tokenizer's JSON file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model = stored["model"]
    merges = (pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"])
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    return Vocabulary(model["vocab"], merges, special, model["end_of_word_suffix"])


def _fields(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The kept columns and ``ids``, the token ids of every text in order."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = docs.select(*keep)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in batches:
            encoded = [encode(value or "") for value in batch.column(batch.num_columns - 1).to_pylist()]
            ends = np.cumsum([0, *map(len, encoded)]) // 4
            ids = pa.array(np.frombuffer(b"".join(encoded), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names=[*keep, "ids"])

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(run, f"{_fields(kept)}, ids array<int>")


def round_trip_digests(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replaces ``ids``, the last column, by its length and by digests of the ids and of the text decoded from them."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    kept = encoded.drop("ids")
    names = [*kept.columns, "n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = shared.value.decode
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            ids, ends = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            texts = [ids[start:end] for start, end in zip(ends, ends[1:])]
            digests = [[hashlib.sha256(one).hexdigest() for one in texts],
                       [hashlib.sha256(decode(one).encode()).hexdigest() for one in texts]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.diff(ends), pa.int64()), *(pa.array(d, pa.string()) for d in digests)],
                names=names)

    return encoded.mapInArrow(run, f"{_fields(kept)}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and digests of its ids and of the text decoded from them."""
    vocabulary = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    return round_trip_digests(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
