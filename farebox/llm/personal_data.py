"""Finding personal data by exact patterns and by weakly supervised labelling.

E-mail addresses, IP addresses, payment cards and phone numbers follow fixed patterns.
Credentials (keys, tokens, passwords) have no pattern of their own, so three labelers vote
on every long code-like word and on every value assigned to a credential word, whatever its
length and symbols: one on its shape, one on credential words before it, one on
whether it is assigned to something or a code amid prose.  A plain word or a piece of program
code after a credential word speaks against it.  Expectation-maximisation estimates from the votes of the whole
table how reliable each labeler is; the resulting class probabilities train a naive Bayes
classifier over the word's own features and votes, which decides on each span.

All text work is built-in expressions.  The only thing gathered is one count for each
combination of votes and features, of which there are at most ``27 * 40``.

Defined results: a null or empty text has no spans; repeated rows get equal spans; an
empty table trains on nothing and finds no credentials; patterns cannot span lines, and
each is written so that long runs of text are scanned once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.expressions import let, running_list
from farebox.sources.files import read_table

# Possessive quantifiers keep the matches of the plain greedy patterns; the looks behind
# stop a failed run from being tried again from each of its characters.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
# Runs of fewer digits are no cards, and would only make long lists of matches.
CARD = r"[0-9](?:[\x20-]?+[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Words of 16 or more letters and digits with a letter among them.
CODE_WORD = r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])[A-Za-z0-9]{16,}+"

# The order of kinds in reports.
KINDS = ("email", "ip", "card", "phone", "credential")

# Words that announce a credential.
CREDENTIAL_WORDS = ("password", "passwd", "pwd", "token", "secret", "secret_key", "private_key", "apikey", "api_key", "access_key", "auth", "bearer", "credential")
# A credential word, also at the end of a longer name, up to the start of the value assigned to it.
# The look ahead passes over names that nothing is assigned to.
ASSIGNMENT = (
    r"(?<![A-Za-z0-9])(?=[A-Za-z0-9]++(?:_[A-Za-z0-9]++)?+[\"']?+[\x20\t]*+[=:])"
    rf"[A-Za-z0-9]*?(?i:{'|'.join(CREDENTIAL_WORDS)})"
    r"[\"']?+[\x20\t]*+[=:]++[\x20\t]*+[\"']?+")
# The value ends at its closing quote or else at a blank, without the punctuation before that.
ASSIGNED = (
    ASSIGNMENT + r"(?![\"'])(?:(?<=\")[^\"\\\r\n]*+(?:\\[^\r\n][^\"\\\r\n]*+)*+(?=\")"
    r"|(?<=')[^'\\\r\n]*+(?:\\[^\r\n][^'\\\r\n]*+)*+(?=')|\S*[^\s\"'.,;:)\]}])")
# Shapes of issued keys: a fixed prefix with capitals and digits, or hexadecimal digits.
KEY_SHAPE = r"^(?:A[KS]IA[A-Z0-9]{12,}|gh[a-z]_?[A-Za-z0-9]{20,}|[0-9a-f]{16,}|[0-9A-F]{16,})$"
# What code and prose put after a credential word without quotes: a plain word, or a name that is called, indexed or looked into.
PLAIN_VALUE = r"^(?:[A-Za-z]?[a-z]*|[A-Za-z_]\w{0,29}(?:\.[A-Za-z_]\w{0,29})*+(?:[(\[].*)?|[A-Za-z_]\w{0,29}(?:\.[A-Za-z_]\w{0,29})+)$"

LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("alphabet", "digits")
CONTEXT_CHARS = 24
EM_ROUNDS = 50


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits ends in a right Luhn check digit."""
    def weigh(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 0, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(F.transform(places, weigh), F.lit(0), lambda total, x: total + x) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of the kind's pattern counts."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(found, r"\."), lambda part: F.ltrim(part, F.lit("0")))
        return F.forall(parts, lambda part: (part == "") | ((F.length(part) <= 3) & (part.try_cast("int") <= 255)))
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """Every match of a pattern, in order: its start and end in code points, its text and the text before it.

    Matches and the gaps between them alternate, so running lengths give the positions.
    """
    kind = "struct<start:int,end:int,text:string,before:string>"

    def located(found: Column, gaps: Column) -> Column:
        def step(at: Column, i: Column, _: Column) -> tuple[Column, Column]:
            start = at + F.length(gaps[i])
            end = start + F.length(found[i])
            return end, F.struct(
                start.alias("start"), end.alias("end"), found[i].alias("text"),
                F.lower(F.right(gaps[i], F.lit(CONTEXT_CHARS))).alias("before"))

        return running_list(F.size(found), kind, step)["out"]

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, pattern, -1), lambda gaps: located(found, gaps))).otherwise(F.expr(f"CAST(array() AS array<{kind}>)")))


def pattern_spans(text: Column) -> Column:
    """Spans of the four fixed kinds, in the order of ``KINDS`` and then by start."""
    def of(kind: str, pattern: str, hint: Column) -> Column:
        valid = F.filter(matches(text, pattern), lambda m: _valid(kind, m["text"]))
        spans = F.transform(valid, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
        return F.when(hint, spans).otherwise(F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int>>)"))

    return F.concat(
        of("email", EMAIL, text.contains("@")),
        of("ip", IP, text.rlike(r"[0-9]\.[0-9]")),
        of("card", CARD, text.rlike("[0-9]")),
        of("phone", PHONE, text.contains("+")),
    )


def labelled_codes(text: Column) -> Column:
    """Every code-like word and assigned value with the labelers' votes (1, 0, or -1 for no opinion) and its features."""
    def label(m: Column) -> Column:
        return let(F.regexp_extract(m["text"], "^" + ASSIGNMENT, 0), lambda name: vote(m, name))

    def vote(m: Column, name: Column) -> Column:
        word, before = F.substring(m["text"], F.length(name) + 1, F.length(m["text"])), F.concat(m["before"], F.lower(name))
        digits = F.length(F.regexp_replace(word, "[^0-9]", ""))
        plain = name.rlike(r"[^\"']$") & word.rlike(PLAIN_VALUE)
        return F.struct(
            (m["start"] + F.length(name)).alias("start"), m["end"].alias("end"),
            F.when(digits == 0, 0).when(word.rlike(KEY_SHAPE), 1).otherwise(-1).alias("shape"),
            F.when(plain, 0).when(before.rlike("|".join(CREDENTIAL_WORDS)), 1).otherwise(-1).alias("gazetteer"),
            F.when(plain, 0).when(before.rlike(r"[=:][\x20\t\"']*$"), 1).when(before.rlike(r"[\p{L},.]\s$"), (digits > 0).cast("int"))
            .otherwise(-1).alias("context"),
            F.when(word.rlike("^[a-z]+$"), 0).when(word.rlike("^[A-Z0-9]+$"), 1).when(word.rlike("^[0-9a-f]+$"), 2)
            .when(word.rlike("^[A-Za-z][a-z]+$"), 3).otherwise(4).alias("alphabet"),
            F.least(F.ceil(digits * 8 / F.length(word)), F.lit(7)).cast("int").alias("digits"),
        )

    return F.transform(matches(text, f"{ASSIGNED}|{CODE_WORD}"), label)


@dataclass(frozen=True)
class CodeClassifier:
    """Log odds of being a credential: a base and one addend for each value of each input."""

    base: float
    addends: dict[str, dict[int, float]]

    def accepts(self, code: Column) -> Column:
        """Whether a word of ``labelled_codes`` is a credential."""
        odds = F.lit(self.base)
        for name, by_value in self.addends.items():
            for value, addend in sorted(by_value.items()):
                odds = odds + F.when(code[name] == value, addend).otherwise(0.0)
        return odds > 0


def _shares(rows: list[tuple[dict, float]], name: str, values) -> dict[int, float]:
    """The share of each value among weighted rows, with one row of doubt added for each value."""
    total = sum(weight for _, weight in rows) + len(values)
    return {v: (sum(weight for row, weight in rows if row[name] == v) + 1) / total for v in values}


def train_classifier(counts: list[dict]) -> CodeClassifier:
    """Fit labeler reliabilities and the classifier from counts of votes and features.

    Starts from the majority of the votes cast; each round re-estimates how often each
    labeler casts each vote on credentials and on other words, then every row's odds.
    """
    if not counts:
        return CodeClassifier(-1.0, {})
    belief = []
    for row in counts:
        cast = [row[name] for name in LABELERS if row[name] >= 0]
        belief.append((sum(cast) + 0.5) / (len(cast) + 1))
    for _ in range(EM_ROUNDS):
        yes = [(row, row["n"] * p) for row, p in zip(counts, belief)]
        no = [(row, row["n"] * (1 - p)) for row, p in zip(counts, belief)]
        prior = math.log((sum(w for _, w in yes) + 1) / (sum(w for _, w in no) + 1))
        votes = {name: (_shares(yes, name, (-1, 0, 1)), _shares(no, name, (-1, 0, 1))) for name in LABELERS}
        odds = [prior + sum(math.log(a[row[name]] / b[row[name]]) for name, (a, b) in votes.items()) for row in counts]
        belief = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
    yes = [(row, row["n"] * p) for row, p in zip(counts, belief)]
    no = [(row, row["n"] * (1 - p)) for row, p in zip(counts, belief)]
    addends = {}
    for name in LABELERS + FEATURES:
        values = sorted({row[name] for row in counts})
        a, b = _shares(yes, name, values), _shares(no, name, values)
        addends[name] = {v: math.log(a[v] / b[v]) for v in values}
    return CodeClassifier(math.log((sum(w for _, w in yes) + 1) / (sum(w for _, w in no) + 1)), addends)


def fit_codes(texts: DataFrame, text: str = "text") -> CodeClassifier:
    """Train the credential classifier on the votes over a whole table of texts."""
    codes = texts.select(F.explode(labelled_codes(F.coalesce(texts[text], F.lit("")))).alias("code"))
    names = LABELERS + FEATURES
    counts = codes.groupBy(*[F.col("code")[name].alias(name) for name in names]).agg(F.count("*").alias("n"))
    return train_classifier([row.asDict() for row in counts.collect()])


def all_spans(text: Column, classifier: CodeClassifier) -> Column:
    """Pattern spans followed by accepted credentials."""
    whole = F.coalesce(text, F.lit(""))
    accepted = F.filter(labelled_codes(whole), classifier.accepts)
    return F.concat(pattern_spans(whole), F.transform(accepted, lambda c: F.struct(
        F.lit("credential").alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans hide all they cover."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def hide(span: Column) -> Column:
        def part(at: Column, last: Column) -> Column:
            # Text before a place is counted through to find it, so each block works on its own stretch.
            return F.struct(at.alias("at"), F.substring(text, at + 1, F.greatest(span[last]["start"] - at, F.lit(0))).alias("text"))

        def step(at: Column, i: Column, block: Column) -> tuple[Column, Column]:
            start = span[i]["start"]
            gap = F.substring(block["text"], at - block["at"] + 1, F.greatest(start - at, F.lit(0)))
            shown = F.when(start >= at, F.concat(gap, F.lit("["), F.upper(span[i]["kind"]), F.lit("]"))).otherwise("")
            return F.greatest(at, span[i]["end"]), shown

        return let(running_list(F.size(span), "string", step, part), lambda done: F.concat(
            F.array_join(done["out"], ""), F.substring(text, done["at"] + 1, F.length(text))))

    return F.when(F.size(spans) > 0, let(ordered, hide)).otherwise(text)


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with all personal data in their text replaced, with the columns they came with."""
    classifier = fit_codes(docs, text)
    hidden = let(all_spans(docs[text], classifier), lambda spans: redact(docs[text], spans))
    return docs.withColumn(text, hidden)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", all_spans(docs["text"], fit_codes(docs)).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "credential")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count("credential").alias("n_credential"),
    )
