"""Judging URLs by rules on hosts and paths, looked up in a sorted array of digests.

Every rule's host and path prefix is one string.  Their 64-bit xxhash digests are kept
sorted in a file that tasks memory-map, so the workers of a machine share its pages.  The
strings that could fit a URL (its host and parent domains, each with the path prefixes of
the lengths in use) are hashed and found by binary search for a whole batch at once; the
stored string of each hit is compared in full, so equal digests cannot mislead.

Rules are settings: they pass through the driver, which refuses more than ``MOST_RULES``.

Defined results: a URL that is null or lacks ``://`` has an empty host and path and fits
no rule; the longest fitting rule wins, and of equally long ones that with the longer
host; without rules every URL gets the default verdict; repeated rows are judged alike.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import new_work_dir
from farebox.sources.files import read_table

MOST_RULES = 20_000_000
HEADER = struct.Struct("<qqqq")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, where the path starts with the given one."""

    verdict: str
    host: str
    path: str = "/"


# The crawl's rules by domain and language section.
CRAWL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host with A to Z in lower case, and its path; both empty without ``://``."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(part(1), letters, letters.lower()), part(2)


class DigestArray:
    """Rules as sorted digests, offsets, strings and verdicts in one memory-mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        n, n_lengths, text_bytes, self.most_labels = HEADER.unpack(data[: HEADER.size].tobytes())
        at = HEADER.size
        self.keys = data[at : at + 8 * n].view(np.uint64)
        at += 8 * n
        self.offsets = data[at : at + 8 * (n + 1)].view(np.int64)
        at += 8 * (n + 1)
        self.path_lengths = sorted(data[at : at + 8 * n_lengths].view(np.int64).tolist(), reverse=True)
        at += 8 * n_lengths
        self.text = data[at : at + text_bytes]

    @staticmethod
    def pack(rules: Iterable[Rule]) -> bytes:
        """The file's content."""
        entries = sorted((xxhash.xxh64_intdigest(rule.host + rule.path), rule.host + rule.path, rule.verdict) for rule in set(rules))
        if len(entries) > MOST_RULES:
            raise ValueError(f"{len(entries)} rules are more than the {MOST_RULES} that are shipped to every machine")
        texts = [f"{rule}\n{verdict}".encode() for _, rule, verdict in entries]
        lengths = sorted({len(rule[rule.find("/"):]) if "/" in rule else 0 for _, rule, _ in entries})
        most_labels = max((rule.split("/", 1)[0].count(".") + 1 for _, rule, _ in entries), default=0)
        return b"".join((
            HEADER.pack(len(entries), len(lengths), sum(map(len, texts)), most_labels),
            np.array([key for key, _, _ in entries], np.uint64).tobytes(),
            np.cumsum([0, *map(len, texts)], dtype=np.int64).tobytes(),
            np.array(lengths, np.int64).tobytes(),
            *texts,
        ))

    def find(self, candidates: list[str]) -> list[str | None]:
        """The verdict of each candidate string that is a rule."""
        found: list[str | None] = [None] * len(candidates)
        if not len(self.keys) or not candidates:
            return found
        probes = np.fromiter(map(xxhash.xxh64_intdigest, candidates), np.uint64, len(candidates))
        low, high = np.searchsorted(self.keys, probes), np.searchsorted(self.keys, probes, "right")
        for i in np.flatnonzero(high > low):
            for k in range(low[i], high[i]):
                rule, verdict = self.text[self.offsets[k] : self.offsets[k + 1]].tobytes().decode().rsplit("\n", 1)
                if rule == candidates[i]:
                    found[i] = verdict
        return found


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write one file to any store that Spark reaches."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray(content))
    finally:
        out.close()


def _candidates(host: str, path: str, path_lengths: list[int], most_labels: int) -> list[str]:
    """Every string that could be a rule for the URL, the one that wins first; no rule's host has more labels."""
    labels = host.rsplit(".", most_labels)[-most_labels:] if host and most_labels else []
    hosts = [".".join(labels[i:]) for i in range(len(labels))]
    return sorted((h + path[:n] for h in hosts for n in path_lengths if n <= len(path)), key=len, reverse=True)


def judge_urls(pages: DataFrame, rules: Iterable[Rule], default: str = "allow", url: str = "url", keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The kept columns with each URL's host, path, deciding rule (or null) and verdict."""
    spark = pages.sparkSession
    name = f"rules-{os.path.basename(new_work_dir(spark, 'rules'))}.bin"
    shared = f"{new_work_dir(spark, 'url-rules')}/{name}"
    write_bytes(spark, shared, DigestArray.pack(rules))
    spark.sparkContext.addFile(shared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        array = DigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            strings, bounds = [], [0]
            for host, path in zip(hosts, paths):
                strings.extend(_candidates(host, path, array.path_lengths, array.most_labels))
                bounds.append(len(strings))
            verdicts = array.find(strings)
            hits = [next((k for k in range(a, b) if verdicts[k]), None) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                *batch.columns,
                pa.array([None if k is None else strings[k] for k in hits], pa.string()),
                pa.array([default if k is None else verdicts[k] for k in hits], pa.string()),
            ], names=[*batch.schema.names, "rule", "verdict"])

    host, path = host_and_path(pages[url])
    split = pages.select(*keep, host.alias("host"), path.alias("path"))
    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in split.schema)
    return split.mapInArrow(run, f"{kinds}, rule string, verdict string")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's verdict under the crawl's rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), CRAWL_RULES)
