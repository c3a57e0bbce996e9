"""Finding benchmark questions in documents, also with other numbers, names or units.

Both sides are reduced to templates: numbers, units and capitalised words become typed
placeholders.  Runs of 13 template words are hashed and joined, and for every run that a
document and a question share, the values behind the placeholders are compared: each value
of the question must map to one value of the document, which several of them may share.
A leak is exact if at least one run has equal values, and re-parameterised otherwise.
Each run is judged alone, so text that differs around a copied run does not hide it.
Templates say too little about runs that are mostly placeholders and about questions of
fewer than five words; these are hashed and joined by their words as written.

Documents are first held against a bitmap of fixed size that marks the question runs'
hashes; only marked runs are joined, so the join grows with the matches, not the corpus.

Defined results: null and empty texts match nothing; questions of up to 12 words are
matched whole, and one of a single word only matches a text that says nothing else; in scripts
without spaces each letter counts as a word; repeated documents and questions give one row
for each distinct pair of ids; an empty table on either side gives no leaks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.word_windows import WordCodes, window_hashes
from farebox.sources.files import read_table

WINDOW = 13
# Words and share of placeholders up to which a run is matched by its template.
SHORTEST = 5
MOST_SLOTS = 0.6
# The bitmap has one bit for each value of a hash's top 24 bits: 2 MB whatever the input.
MARK_BITS = 24
BITS_A_ROW = 32768

UNITS = frozenset((
    "km", "cm", "mm", "metre", "metres", "meter", "meters", "mile", "miles", "kg", "gram", "grams", "pound", "pounds",
    "litre", "litres", "liter", "liters", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
    "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents", "percent",
    "inch", "inches", "foot", "feet", "yard", "yards", "acre", "acres", "ounce", "ounces", "ton", "tons", "tonne", "tonnes",
    "gallon", "gallons", "quart", "quarts", "pint", "pints", "ml", "mg", "kilometre", "kilometres", "kilometer", "kilometers",
    "centimetre", "centimetres", "centimeter", "centimeters", "kilogram", "kilograms", "degree", "degrees", "mph", "watt", "watts", "volt", "volts",
))
NUMBER_WORDS = frozenset((
    "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen",
    "sixteen", "seventeen", "eighteen", "nineteen", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety",
    "hundred", "thousand", "million",
))
NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
SLOT_CODES = WordCodes().of([NUMBER, NAME, UNIT])
_number = re.compile(r"[$€£]?[+-]?[0-9][0-9.,:/]*%?").fullmatch
_edges = re.compile(r"^[^\w$€£+-]+|[^\w%]+$").sub
# Letters and vowel signs of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_unspaced = re.compile(
    "[\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ecd\u0edc-\u0edf\u1000-\u103f\u1050-\u108f\u1780-\u17d3"
    "\u3005-\u3007\u3041-\u3096\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"
    "\uff66-\uff9f\U00020000-\U0003ffff]")


def split_words(text: str) -> list[str]:
    """The words of a text; letters of scripts without spaces stand alone."""
    if not text.isascii() and _unspaced.search(text):
        text = _unspaced.sub(r" \g<0> ", text)
    return text.split()


def plain_word(word: str) -> str:
    """The word as written, without the punctuation around it."""
    return _edges("", word) or word


def template_word(word: str) -> str:
    """The word as it stands in a template; empty if it has neither letters nor digits."""
    if _unspaced.match(word):
        return word
    bare = _edges("", word)
    if _number(bare) or bare.lower() in NUMBER_WORDS:
        return NUMBER
    if not bare or not any(map(str.isalnum, bare)):
        return ""
    if bare.lower() in UNITS:
        return UNIT
    return NAME if bare[0].isupper() and not bare.isupper() else bare.lower()


class RunFinder:
    """Finds runs of words in texts and hashes each by its template or, where that says too little, by its words."""

    def __init__(self):
        self.templates, self.plain = WordCodes(template_word), WordCodes(plain_word)

    def count(self, text: str) -> int:
        """The number of words that have letters or digits."""
        return int(np.count_nonzero(self.templates.of(split_words(text))))

    def find(self, text: str, lengths: list[int], wanted) -> Iterator[tuple[int, int, int, list[str]]]:
        """Length, place, hash and placeholder values of the wanted runs; those hashed by their words have no values."""
        words = split_words(text)
        coded = self.templates.of(words)
        filled = np.flatnonzero(coded)
        coded, plain = coded[filled], None
        slots_before = np.concatenate(([0], np.cumsum((coded[:, None] == SLOT_CODES).any(axis=1))))
        for length in lengths:
            if length > len(coded) or length == 1 < len(coded):
                continue
            hashes = window_hashes(coded, length)
            as_written = (slots_before[length:] - slots_before[:-length] > MOST_SLOTS * length) | (length < SHORTEST)
            if as_written.any():
                plain = self.plain.of([words[i] for i in filled]) if plain is None else plain
                hashes = np.where(as_written, window_hashes(plain, length), hashes)
            for at in np.flatnonzero(wanted(hashes)).tolist():
                run = [] if as_written[at] else [words[i] for i in filled[at : at + length]]
                slots = [form[1] + _edges("", word) for word in run if (form := template_word(word)) in (NUMBER, NAME, UNIT)]
                yield length, at, int(hashes[at].astype(np.int64)), slots


WINDOW_FIELDS = "n int, at int, hash bigint, slots array<string>"


def _as_batch(kept: pa.RecordBatch, names: list[str], rows: list[tuple], sources: list[int]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * 4
    types = (pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.string()))
    return pa.RecordBatch.from_arrays(
        [*kept.take(pa.array(sources, pa.int64())).columns, *[pa.array(c, t) for c, t in zip(columns, types)]],
        names=[*names, "n", "at", "hash", "slots"])


def question_windows(benchmark: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """Every run of words of every question."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = RunFinder()
        for batch in batches:
            rows, sources = [], []
            for i, value in enumerate(batch.column(1).to_pylist()):
                n = runs.count(value or "")
                if n:
                    found = list(runs.find(value, [min(n, WINDOW)], lambda hashes: hashes == hashes))
                    rows.extend(found)
                    sources.extend([i] * len(found))
            yield _as_batch(batch.select([0]), ["item_id"], rows, sources)

    kind = benchmark.schema[item].dataType.simpleString()
    return benchmark.select(benchmark[item].alias("item_id"), benchmark[text].alias("text")).mapInArrow(run, f"item_id {kind}, {WINDOW_FIELDS}")


def marks_of(windows: DataFrame) -> tuple[np.ndarray, list[int]]:
    """The bitmap of the windows' hashes and the window lengths in use (at most 13)."""
    top = F.shiftrightunsigned("hash", 64 - MARK_BITS)
    rows = windows.groupBy((top / BITS_A_ROW).cast("int").alias("row")).agg(
        F.bitmap_construct_agg(top % BITS_A_ROW).alias("bits"), F.collect_set("n").alias("lengths")).collect()
    marks = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for row in rows:
        marks[row["row"] * BITS_A_ROW // 8 : (row["row"] + 1) * BITS_A_ROW // 8] = np.frombuffer(row["bits"], np.uint8)
    return marks, sorted({n for row in rows for n in row["lengths"]})


def find_leaks(docs: DataFrame, benchmark: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """One row for each document key and question found in it, with the number of shared runs and whether one is exact."""
    spark = docs.sparkSession
    questions = question_windows(benchmark)
    marks, lengths = marks_of(questions)
    shared = spark.sparkContext.broadcast(marks)
    names = [f"key_{i}" for i in range(len(keys))]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, bits = RunFinder(), shared.value

        def marked(hashes: np.ndarray) -> np.ndarray:
            top = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
            return (bits[top >> 3] >> (top & 7).astype(np.uint8)) & 1

        for batch in batches:
            rows, sources = [], []
            for i, value in enumerate(batch.column(len(names)).to_pylist()):
                # A run that a text repeats is joined once.
                found = {(n, key, *slots): (n, at, key, slots) for n, at, key, slots in runs.find(value or "", lengths, marked)}
                rows.extend(found.values())
                sources.extend([i] * len(found))
            yield _as_batch(batch.select(range(len(names))), names, rows, sources)

    keyed = docs.select(*[docs[key].alias(name) for key, name in zip(keys, names)], docs[text].alias("text"))
    kinds = ", ".join(f"{name} {keyed.schema[name].dataType.simpleString()}" for name in names)
    seen = keyed.mapInArrow(run, f"{kinds}, {WINDOW_FIELDS}")
    both = seen.join(questions.select("item_id", "n", "hash", F.col("at").alias("item_at"), F.col("slots").alias("here")), ["n", "hash"]
    ).withColumnRenamed("slots", "there")
    mapped = F.size(F.array_distinct("here")) == F.size(F.array_distinct(F.arrays_zip("there", "here")))
    return both.where(mapped).groupBy(*names, "item_id").agg(
        F.count_distinct("item_at").alias("n_windows"),
        F.max(F.col("there") == F.col("here")).alias("exact"),
    ).withColumnsRenamed(dict(zip(names, keys)))


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows in whose text no benchmark question was found, with the columns they came with."""
    mark = "_text_hash"
    marked = docs.select(docs[key], docs[text], F.xxhash64(docs[text]).alias(mark))
    leaked = find_leaks(marked, benchmark, (key, mark), text).select(F.col(key).alias("_leak_key"), F.col(mark).alias("_leak_hash")).distinct()
    return docs.join(leaked, docs[key].eqNullSafe(leaked["_leak_key"]) & (F.xxhash64(docs[text]) == leaked["_leak_hash"]), "left_anti")


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark question, with the question."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
