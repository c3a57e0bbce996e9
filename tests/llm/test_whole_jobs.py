"""The jobs over whole tables return one row for each row they judge, with the columns they promise."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from farebox.llm import (
    byte_pairs,
    clustering,
    decontamination,
    importance,
    personal_data,
    quality,
    sharding,
    similarity_join,
    url_filter,
    web_archive,
    word_pieces,
)

JOBS = [
    (personal_data.find_personal_data, "documents", "doc_id", ["base_sha256", "spans"]),
    (web_archive.archive_pages, "pages", "page_id", ["payload_digest", "refers_to"]),
    (url_filter.judge_pages, "pages", "page_id", ["rule", "verdict"]),
    (sharding.shard_documents, "documents", "doc_id", ["slot", "grown_shard"]),
    (quality.judge_documents, "documents", "doc_id", ["base_failed", "kept"]),
    (similarity_join.near_duplicate_classes, "documents", "doc_id", ["class_id"]),
    (byte_pairs.tokenize_documents, "documents", "doc_id", ["ids_sha256", "decoded_sha256"]),
    (clustering.cluster_embeddings, "embeddings", "vec_id", ["inertia", "centroid_sha256"]),
    (word_pieces.tokenize_documents, "documents", "doc_id", ["ids_sha256", "decoded_sha256"]),
    (importance.resample_documents, "documents", "doc_id", ["score", "rank"]),
]


@pytest.mark.parametrize("run, table, key, columns", JOBS, ids=[f"{job[0].__module__.split('.')[-1]}" for job in JOBS])
def test_every_row_is_answered_once(spark, sf0001, run, table, key, columns):
    found = run(spark, sf0001)
    assert set(columns) <= set(found.columns)
    ids = spark.read.parquet(os.path.join(sf0001, f"{table}.parquet")).select(key)
    assert found.select(key).exceptAll(ids).isEmpty() and ids.exceptAll(found.select(key)).isEmpty()


def test_leaked_documents_hold_a_question(spark, sf0001):
    assert set(decontamination.leaked_documents(spark, sf0001).columns) == {"doc_id", "item_id", "n_windows", "exact"}


def test_the_corpus_pipeline_keeps_token_ids_of_unique_clean_documents(spark, sf0001):
    import corpus_pipeline

    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.where(F.size("ids") != F.col("n_tokens")).isEmpty() and 0 < tokens.count() < 200
