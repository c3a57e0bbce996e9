"""Importance draws, clustering and whole-word BPE against brute force, with odd rows among plain ones."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import clustering, importance, word_pieces

DOCS = "doc_id long, text string, score string, ids int, _row int"
# Made up for the tests: texts without words, repeated rows, null ids and columns with names the operators use.
ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "one two"), (4, "one two"), (4, "one two"), (5, "x" * 50_000)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in rows], DOCS)


def some_texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    words = ["river", "Stone", "LIGHT", "über", "x9", "of", "the", "old-house", "日本"]
    return [" ".join(rng.choice(words) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def buckets(text: str | None, n: int) -> list[int]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [zlib.crc32(word.encode()) % n for word in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)]


def test_resampling_matches_brute_force(spark):
    rows = ODD + list(enumerate(some_texts(1, 400), 10))
    target = some_texts(2, 5) + [None]
    docs, wanted = table(spark, rows), table(spark, enumerate(target))
    n = 50
    all_counts = collections.Counter(b for _, text in rows for b in buckets(text, n))
    target_counts = collections.Counter(b for text in target for b in buckets(text, n))
    s, t = all_counts.total() + n, target_counts.total() + n
    gain = [math.floor(1000 * math.log((target_counts[b] + 1) * s / ((all_counts[b] + 1) * t))) for b in range(n)]
    expected = []
    for doc_id, text in rows:
        found = buckets(text, n)
        weight = sum(gain[b] for b in found)
        expected.append((doc_id, len(found), weight, weight + importance.gumbel_noise(importance.SEED, doc_id)))
    drawn = sorted((e for e in expected if e[1] >= 20), key=lambda e: (-e[3], e[0]))
    drawn = {e: rank for rank, e in enumerate(drawn[: len(drawn) // 10], 1)}

    gains = importance.bucket_gains(importance.bucket_counts(wanted, buckets=n), importance.bucket_counts(docs, buckets=n))
    found = importance.draw_highest(importance.score_documents(docs, gains)).collect()
    assert collections.Counter((r["doc_id"], r["n_features"], r["weight"], r["score"], r["rank"]) for r in found) == collections.Counter(
        (*e, drawn.get(e)) for e in expected)
    assert importance.draw_highest(importance.score_documents(docs.limit(0), gains)).count() == 0


def test_longer_runs_of_words_are_features(spark):
    docs = table(spark, [(1, "a b c")])
    expected = [0] * 97
    for feature in ("a", "b", "c", "a b", "b c"):
        expected[zlib.crc32(feature.encode()) % 97] += 1
    assert importance.bucket_counts(docs, buckets=97, longest_run=2).tolist() == expected


def test_tied_scores_are_drawn_by_id(spark):
    scored = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.lit(30).cast("long").alias("n_words"), F.lit(30).cast("long").alias("n_features"),
        F.lit(0).cast("long").alias("weight"), F.when(F.col("id") >= 2900, 9).otherwise(5).cast("long").alias("score"))
    found = {r["doc_id"]: r["rank"] for r in importance.draw_highest(scored).collect()}
    order = [*range(2900, 3000), *range(200)]
    assert len(found) == 3000 and {i: rank for i, rank in found.items() if rank} == {i: rank for rank, i in enumerate(order, 1)}


def test_a_misleading_sketch_is_widened(spark):
    scores = spark.range(10_000).select(F.col("id").alias("score"))
    low, high, above = importance.bracket_cutoff(scores, 1000, 10_000, error=0.05)
    assert low <= 9000 <= high and above == 9999 - high < 1000
    low, high, above = importance.bracket_cutoff(scores.where("score < 3"), 1, 3)
    assert low <= 2 == high and above == 0


def brute_clusters(rows: dict[int, np.ndarray], k: int, rounds: int, seed: int) -> dict[int, tuple[int, int]]:
    ids = list(rows)
    points = np.floor(np.array([rows[i] for i in ids]) * 1024).astype(int)
    first = sorted(range(len(ids)), key=lambda at: hashlib.sha256(f"{seed}:{ids[at]}".encode()).hexdigest())[:k]
    centroids = points[first]
    for step in range(rounds + 1):
        distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([points[nearest == c].sum(axis=0) // max((nearest == c).sum(), 1) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
    return {i: (int(c), int(d[c])) for i, c, d in zip(ids, nearest, distances)}


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Repeated vectors, repeated halves, and vectors that nothing repeats.
    rows = {i: np.concatenate([rng.normal(size=4) if i % 3 else np.ones(4), np.full(4, i % 2)]) for i in range(300)}
    broken = [(900, None), (901, [1.0]), (902, [None] + [0.0] * 7), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [])]
    frame = spark.createDataFrame([(i, [float(x) for x in v], 1) for i, v in rows.items()] + [(i, v, 1) for i, v in broken],
                                  "vec_id long, embedding array<double>, cluster int")
    for k, rounds in ((5, 4), (400, 1)):
        assigned, centroids = clustering.cluster_vectors(frame, dimensions=8, k=k, rounds=rounds)
        expected = brute_clusters(rows, k, rounds, clustering.SEED)
        found = {r["id"]: (r["cluster"], r["distance"]) for r in assigned.collect()}
        assert len(centroids) == min(k, len(rows)) and found.keys() == expected.keys()
        assert {i: d for i, (_, d) in found.items()} == {i: d for i, (_, d) in expected.items()}
        if k == 5:
            assert found == expected
    assert clustering.cluster_vectors(frame.limit(0), dimensions=8)[0].count() == 0


def test_blocks_are_lossless_and_wide_where_vectors_repeat():
    rng = np.random.default_rng(4)
    rows = np.hstack([np.repeat(rng.integers(-9, 9, (4, 4)), 50, axis=0), rng.integers(-9, 9, (200, 4))]).astype(np.int32)
    blocks = clustering.encode_blocks(rows)
    assert np.array_equal(np.hstack([distinct[codes] for _, distinct, codes in blocks]), rows)
    assert [distinct.shape[1] for _, distinct, _ in blocks][0] == 4 and len(blocks) > 2
    with pytest.raises(ValueError):
        clustering.to_steps(np.array([1e9]))


def test_word_pieces_equal_the_reference_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], word_pieces.VOCABULARY_FILE)
    library, vocabulary = Tokenizer.from_file(path), word_pieces.read_vocabulary(path)
    rng = random.Random(7)
    # Made-up texts with accents, spaces of all kinds, special tokens and their parts.
    parts = [*map(chr, range(0x250)), " ", "　", "日", "😀", "́", "Σ", "İ", *["<|endoftext|>", "<|start", " ", "e", "The", "'ll"] * 30]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 50))) for _ in range(1500)]
    docs = table(spark, ODD + list(enumerate(texts, 10)))
    encoded = word_pieces.encode_texts(docs, vocabulary, keep=("doc_id", "text"))
    for row in encoded.collect():
        assert row["ids"] == library.encode(row["text"] or "", add_special_tokens=False).ids, row["text"]
    for row in word_pieces.round_trip_digests(encoded, vocabulary).collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row["decoded_sha256"] == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
    assert word_pieces.encode_texts(docs.limit(0), vocabulary).count() == 0
