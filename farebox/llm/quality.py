"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a built-in expression over the text, so the whole filter is a single
pass without shuffles, joins or user functions, and its cost is linear in the text.

Defined results: a null, empty or blank text has no words and fails; repeated rows are
judged alike; an empty table gives an empty table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import let, words_of
from farebox.sources.files import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "on", "as", "be", "at", "by", "this",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein",
    "le", "la", "les", "et", "est", "une", "un", "du", "dans", "qui", "que", "pour", "au", "sur", "pas", "ne",
    "el", "los", "las", "y", "en", "una", "del", "se", "por", "con", "no", "su", "para", "al", "de", "lo",
)


@dataclass(frozen=True)
class Threshold:
    """A measure's allowed range; an open end is None."""

    measure: str
    least: float | None = None
    most: float | None = None


# Fewer than 50 words, or more than half of the words in repeated three-word runs.
BASE_RULES = (Threshold("n_words", least=50), Threshold("repeat_ratio", most=0.5))

# Rules on top of the base: word length, symbols, function words and repeated lines.
STYLE_RULES = (
    Threshold("mean_word_chars", least=2.0, most=12.0),
    Threshold("symbol_ratio", most=0.05),
    Threshold("stop_word_ratio", least=0.02),
    Threshold("dup_line_ratio", most=0.5),
)


def repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice, the first one included.

    Windows are sorted by a 64-bit hash and their position; neighbours with equal hashes
    are then compared word by word.
    """
    def covered(keys: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            def window(key: Column) -> Column:
                return F.slice(words, key["at"], 3)

            return (a["hash"] == b["hash"]) & (window(a) == window(b))

        repeated = F.filter(
            keys,
            lambda key, k: ((k > 0) & same(F.get(keys, k - 1), key))
            | ((k < F.size(keys) - 1) & same(key, F.get(keys, k + 1))),
        )
        starts = F.transform(repeated, lambda key: key["at"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda p: F.array(p, p + 1, p + 2)))))

    def key_at(i: Column) -> Column:
        hashed = F.xxhash64(F.get(words, i - 1), F.get(words, i), F.get(words, i + 1))
        return F.struct(hashed.alias("hash"), i.alias("at"))

    keys = F.sort_array(F.transform(F.sequence(F.lit(1), F.size(words) - 2), key_at))
    return F.when(F.size(words) > 3, let(keys, covered)).otherwise(0).cast("long")


def measures(text: Column) -> Column:
    """A struct of every measure that rules may name."""
    whole = F.coalesce(text, F.lit(""))

    def counted(words: Column) -> Column:
        lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        stops = F.filter(words, lambda word: F.lower(word).isin(*STOP_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda kept: F.struct(
                F.size(kept).cast("long").alias("all"),
                (F.size(kept) - F.size(F.array_distinct(kept))).cast("long").alias("repeated"),
            )).alias("lines"),
            repeated_words(words).alias("n_repeat_words"),
            F.size(stops).cast("long").alias("n_stop_words"),
            F.regexp_count(whole, F.lit(r"[\p{L}&&[^\p{IsLatin}]]")).cast("long").alias("n_other_letters"),
        )

    return let(words_of(whole), counted)


def ratios(found: Column) -> dict[str, Column]:
    """The measures rules are written against, from the struct of ``measures``."""
    words = F.greatest(found["n_words"], F.lit(1))
    return {
        "n_words": found["n_words"],
        "mean_word_chars": found["word_chars"] / words,
        "symbol_ratio": found["n_symbols"] / F.greatest(found["word_chars"], F.lit(1)),
        # The list has no words of other scripts, so it says nothing about texts written in them.
        "stop_word_ratio": F.when(found["n_other_letters"] * 2 <= found["word_chars"], found["n_stop_words"] / words),
        "dup_line_ratio": found["lines"]["repeated"] / F.greatest(found["lines"]["all"], F.lit(1)),
        "repeat_ratio": found["n_repeat_words"] / words,
    }


def compile_rules(found: Column, rules: tuple[Threshold, ...]) -> Column:
    """One boolean expression that is true where every rule holds; a rule on a measure that is null does not apply."""
    by_name, passed = ratios(found), F.lit(True)
    for rule in rules:
        if rule.least is not None:
            passed = passed & F.coalesce(by_name[rule.measure] >= rule.least, F.lit(True))
        if rule.most is not None:
            passed = passed & F.coalesce(by_name[rule.measure] <= rule.most, F.lit(True))
    return passed


def keep_good_documents(docs: DataFrame, text: str = "text", rules: tuple[Threshold, ...] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The rows whose text passes every rule, with the columns they came with."""
    return docs.where(let(measures(docs[text]), lambda found: compile_rules(found, rules)))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, whether the base rules reject it and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    judged = docs.select("doc_id", measures(docs["text"]).alias("found"))
    found = judged["found"]
    return judged.select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["word_chars"].alias("word_chars"),
        found["n_symbols"].alias("n_symbols"),
        found["lines"]["repeated"].alias("n_dup_lines"),
        found["n_repeat_words"].alias("n_repeat_words"),
        (~compile_rules(found, BASE_RULES)).alias("base_failed"),
        compile_rules(found, BASE_RULES + STYLE_RULES).alias("kept"),
        *[value.alias(name) for name, value in ratios(found).items() if name != "n_words"],
    )
