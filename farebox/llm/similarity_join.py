"""Near-duplicate documents by a chosen-path join over five-word shingles.

A document is its set of five-word shingles; documents with equal sets are copies.  Each
set is sampled into 64 min-hash tokens, which two sets share as often as they overlap.  A
tree splits the sets: every node picks two of the 64 tokens and sends a set to the child
named by its value of each.  Similar sets keep meeting on the way down, others part.
Nodes with few sets stop there and compare all their sets; larger ones are split again,
and what a few more levels cannot part is alike and gets compared block by block.
The tree is run several times, so that a pair at the threshold is missed with a chance
below ``1 - recall``.

Sampled tokens that agree often enough group the sets into candidate clusters.  Within a
cluster the full shingle sets are compared exactly, in blocks of bounded size, so a
cluster of any size is spread over tasks, and neither pairs nor a whole cluster are ever
written out: each block returns a link count and one edge for each of its sets.

Defined results: texts of 1 to 4 words are one shingle; texts without words (also null)
are in a class of their own without links; repeated rows are copies; classes are named by
their smallest document id; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.batches import whole_groups
from farebox.llm.word_windows import WordCodes, mixed, window_hashes
from farebox.operators.components import connected_components
from farebox.session import new_work_dir
from farebox.sources.files import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999
SAMPLED = 64
BRANCHES = 2
# Levels before the first comparison, and further levels for nodes that hold many sets.
FIRST_LEVELS = 2
MORE_LEVELS = 2
# Sets that are compared at once; larger nodes and clusters are compared in pairs of blocks.
BLOCK_SETS = 1000
# Standard deviations that the sampled agreement of a similar pair may fall short.
SLACK = 4.0
# Shingles in one block of the exact comparison.
BLOCK_SHINGLES = 2_000_000


def runs_for(threshold: float, recall: float) -> int:
    """Runs of the tree after which a pair at the threshold has met with the given chance.

    A pair is lost below a node if it is lost on each branch: on a branch it either
    disagrees or is lost further down.
    """
    lost = 0.0
    for _ in range(FIRST_LEVELS + MORE_LEVELS):
        lost = (1 - threshold + threshold * lost) ** BRANCHES
    return math.ceil(math.log(1 - recall) / math.log(lost))


def shingles(text: str, codes: WordCodes) -> np.ndarray:
    """The distinct five-word shingles of a text, sorted, as 64-bit hashes."""
    coded = codes.of(text.split())
    return np.unique(window_hashes(coded, min(SHINGLE_WORDS, len(coded)))) if len(coded) else np.zeros(0, np.uint64)


def sample_tokens(sets: list[np.ndarray]) -> np.ndarray:
    """One row of min-hash tokens for each (non-empty) set."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    factors = mixed(np.arange(1, SAMPLED + 1, dtype=np.uint64)) | np.uint64(1)
    rows = [np.minimum.reduceat((joined * factor) >> np.uint64(32), starts) for factor in factors]
    return np.stack(rows, axis=1).astype(np.uint32)


def descend(nodes: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The children of each node for the set beside it, and the row each child came from."""
    places = np.arange(SAMPLED, dtype=np.uint64)
    order = mixed(nodes[:, None] ^ (places * np.uint64(0xD1B54A32D192ED03))[None, :])
    picked = np.argpartition(order, BRANCHES, axis=1)[:, :BRANCHES]
    rows = np.repeat(np.arange(len(nodes)), BRANCHES)
    value = np.take_along_axis(tokens, picked, axis=1).ravel().astype(np.uint64)
    child = mixed(nodes[rows] + mixed(value ^ (picked.ravel().astype(np.uint64) << np.uint64(40))))
    return child, rows


def _sketches(docs: DataFrame, text: str, carried: list[str], runs: int) -> DataFrame:
    """Carried columns with each document's set: its key, size, sampled tokens, first nodes and shingles."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        roots = mixed(np.arange(1, runs + 1, dtype=np.uint64))
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = [shingles(value or "", codes) for value in batch.column(len(carried)).to_pylist()]
                filled = [i for i, one in enumerate(sets) if len(one)]
                keys, sampled, nodes = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if filled:
                    tokens = sample_tokens([sets[i] for i in filled])
                    node = np.tile(roots, len(filled))
                    owner = np.repeat(np.arange(len(filled)), runs)
                    for _ in range(FIRST_LEVELS):
                        node, rows = descend(node, tokens[owner])
                        owner = owner[rows]
                    paths = node.view(np.int64).reshape(len(filled), -1)
                    for k, i in enumerate(filled):
                        keys[i] = xxhash.xxh64_intdigest(sets[i].tobytes()) - (1 << 63)
                        sampled[i] = tokens[k].tobytes()
                        nodes[i] = np.unique(paths[k])
                yield pa.RecordBatch.from_arrays([
                    *batch.columns[:-1],
                    pa.array(keys, pa.int64()),
                    pa.array([len(one) for one in sets], pa.int64()),
                    pa.array(sampled, pa.binary()),
                    pa.array(nodes, pa.list_(pa.int64())),
                    # The upper halves suffice to compare two sets and take half the room.
                    pa.array([np.unique(one >> np.uint64(32)).astype(np.uint32).tobytes() for one in sets], pa.binary()),
                ], names=[*carried, "key", "size", "sampled", "nodes", "shingles"])

    chosen = docs.select(*carried, docs[text].alias("_text"))
    kinds = "".join(f"`{name}` {chosen.schema[name].dataType.simpleString()}, " for name in carried)
    return chosen.mapInArrow(run, f"{kinds}key bigint, size bigint, sampled binary, nodes array<bigint>, shingles binary")


def _split_further(members: DataFrame) -> DataFrame:
    """One more level of the tree for (node, key, sampled) rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tokens = np.stack([np.frombuffer(value, np.uint32) for value in batch.column("sampled").to_pylist()])
                child, rows = descend(batch.column("node").to_numpy(zero_copy_only=False).view(np.uint64), tokens)
                taken = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), taken.column("key"), taken.column("sampled")], names=["node", "key", "sampled"])

    return members.select("node", "key", "sampled").mapInArrow(run, "node bigint, key bigint, sampled binary").distinct()


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected part."""
    label = np.arange(len(linked))
    while True:
        least = np.minimum(label, np.where(linked, label[None, :], len(linked)).min(axis=1, initial=len(linked)))
        least = least[least]
        if (least == label).all():
            return label
        label = least


def _agreeing(nodes: DataFrame, floor: float) -> DataFrame:
    """Edges between sets of a node that agree in at least ``floor`` of their sampled tokens."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["node", "part"]):
            node, part = (table.column(name).to_numpy() for name in ("node", "part"))
            keys = table.column("key").to_numpy()
            tokens = np.stack([np.frombuffer(value, np.uint32) for value in table.column("sampled").to_pylist()])
            starts = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (part[1:] != part[:-1])]))
            ends = np.append(starts[1:], len(node))
            a, b = [], []
            pairs = starts[ends - starts == 2]
            close = pairs[(tokens[pairs] == tokens[pairs + 1]).mean(axis=1) >= floor]
            a.append(keys[close]), b.append(keys[close + 1])
            for start, end in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                own = tokens[start:end]
                agree = np.zeros((len(own), len(own)), np.int16)
                for column in own.T:
                    agree += column[:, None] == column[None, :]
                first = _roots(agree >= floor * SAMPLED)
                a.append(keys[start:end]), b.append(keys[start:end][first])
            edges = np.stack([np.concatenate(a), np.concatenate(b)])
            edges = np.unique(edges[:, edges[0] != edges[1]], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(edges[0]), pa.array(edges[1])], names=["a", "b"])

    sorted_nodes = nodes.repartition("node", "part").sortWithinPartitions("node", "part")
    return sorted_nodes.mapInArrow(run, "a bigint, b bigint").distinct()


def _in_blocks(members: DataFrame, blocks: str) -> DataFrame:
    """Each row once for every pair of blocks it takes part in, as ``part``; ``block`` is its own."""
    own = F.pmod(F.xxhash64("key"), F.col(blocks)).cast("int")
    return members.withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int")))
    ).withColumn("part", (F.least("block", "other") * F.col(blocks) + F.greatest("block", "other")).cast("long")).drop("other")


def _candidate_edges(sets: DataFrame, threshold: float) -> DataFrame:
    """Edges between sets that may be similar, from the nodes where they meet."""
    floor = threshold - SLACK * math.sqrt(threshold * (1 - threshold) / SAMPLED)
    spark = sets.sparkSession
    found, members = None, sets.select(F.explode("nodes").alias("node"), "key")
    tokens = sets.select("key", "sampled")
    for level in range(MORE_LEVELS + 1):
        counts = members.groupBy("node").agg(F.count("*").alias("n")).where("n > 1")
        shared = members.join(counts, "node")
        if level == 0:
            shared = shared.join(tokens, "key")
        path = new_work_dir(spark, "shared-nodes")
        shared.select("node", "key", "sampled", "n").write.parquet(path)
        shared = spark.read.parquet(path)
        last = level == MORE_LEVELS
        small = shared if last else shared.where(F.col("n") <= BLOCK_SETS)
        edges = _agreeing(_in_blocks(small.withColumn("blocks", F.ceil(F.col("n") / BLOCK_SETS)), "blocks"), floor)
        found = edges if found is None else found.union(edges)
        large = shared.where(F.col("n") > BLOCK_SETS)
        if last or large.isEmpty():
            return found
        members = _split_further(large)


def _compare(table: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and the first linked row for each set of a pair of blocks, by exact overlap."""
    block = table.column("block").to_numpy()
    copies = table.column("copies").to_numpy()
    values = [np.frombuffer(value, np.uint32) for value in table.column("shingles").to_pylist()]
    sizes = np.array([len(value) for value in values])
    joined = np.concatenate(values)
    _, code, count = np.unique(joined, return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(values)), sizes)
    shared = count[code] > 1
    code, owner = code[shared], owner[shared]
    order = np.argsort(code, kind="stable")
    code, owner = np.unique(code[order], return_inverse=True)[1], owner[order]
    overlap = np.zeros((len(values), len(values)), np.float32)
    width = max(256, 16_000_000 // max(len(values), 1) // 4)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (low, low + width))
        present = np.zeros((len(values), min(width, int(code[-1]) + 1 - low)), np.float32)
        present[owner[a:b], code[a:b] - low] = 1
        overlap += present @ present.T
    linked = overlap >= threshold * (sizes[:, None] + sizes[None, :] - overlap) - 1e-3
    np.fill_diagonal(linked, False)
    if block.min() != block.max():
        linked &= block[:, None] != block[None, :]
    return linked @ copies, _roots(linked)


def _exact_links(clusters: DataFrame, threshold: float) -> DataFrame:
    """Links and an edge for each set, from comparing all sets of each cluster."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["root", "part"]):
            root, part = (table.column(name).to_numpy() for name in ("root", "part"))
            starts = np.flatnonzero(np.concatenate([[True], (root[1:] != root[:-1]) | (part[1:] != part[:-1])]))
            keys, links, firsts = table.column("key").to_numpy(), [], []
            for start, end in zip(starts, np.append(starts[1:], len(root))):
                n, first = _compare(table.slice(start, end - start), threshold)
                links.append(n), firsts.append(keys[start:end][first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate(links).astype(np.int64)), pa.array(np.concatenate(firsts))], names=["key", "links", "first"])

    spread = clusters.repartition("root", "part").sortWithinPartitions("root", "part")
    return spread.mapInArrow(run, "key bigint, links bigint, first bigint")


def link_documents(docs: DataFrame, carried: tuple[str, ...] = ("doc_id",), text: str = "text", threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """The carried columns of every document with its set's key, its class and its links.

    ``class_key`` names the class (null without words), ``n_copies`` counts the documents
    with an equal set and ``n_links`` all other documents that are similar enough.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "document-sets")
    sketched = _sketches(docs, text, list(carried), runs_for(threshold, recall))
    sketched.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    filled = rows.where("key IS NOT NULL")
    copies = filled.groupBy("key").agg(F.count("*").alias("copies"), F.min("row").alias("row"), F.max("size").alias("size"))
    sets = filled.select("key", "sampled", "nodes").dropDuplicates(["key"])
    clusters = connected_components(_candidate_edges(sets, threshold)).withColumnRenamed("node", "key")
    members = clusters.join(copies, "key")
    blocks = members.groupBy("root").agg(
        F.ceil(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS)).alias("blocks"))
    placed = _in_blocks(members.join(blocks, "root"), "blocks").select("row", "key", "copies", "root", "part", "block")
    # One row of each set; the plan is the same for every size.
    compared = rows.select("row", "shingles").join(placed.hint("merge"), "row")
    found_path = new_work_dir(spark, "set-links")
    _exact_links(compared, threshold).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    classes = connected_components(found.select(F.col("key").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "key")
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    known = copies.select("key", "copies").join(links, "key", "left").join(classes, "key", "left")
    return rows.select(*carried, "key").join(known, "key", "left").select(
        *carried,
        F.coalesce("root", "key").alias("class_key"),
        F.coalesce("copies", F.lit(1)).alias("n_copies"),
        (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
    )


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of near duplicates, with the columns it came with.

    The row with the smallest id stays.  Rows that agree in id and text cannot be told
    apart, so one of them is picked at the end; rows without words all stay.
    """
    mark = "_text_hash"
    marked = docs.select(docs[key].alias("_id"), docs[text].alias("_text"), F.xxhash64(docs[text]).alias(mark))
    linked = link_documents(marked, ("_id", mark), "_text").where("class_key IS NOT NULL")
    chosen = linked.groupBy("class_key").agg(F.min(F.struct("_id", mark)).alias("best"))
    same = linked.groupBy("_id", mark).agg(F.count("*").alias("_same"))
    best = chosen.select("best.*").join(
        same.withColumnsRenamed({"_id": "_same_id", mark: "_same_hash"}),
        F.col("_id").eqNullSafe(F.col("_same_id")) & (F.col(mark) == F.col("_same_hash"))).select("_id", mark, "_same")
    wordless = ~F.coalesce(docs[text], F.lit("")).rlike(r"(?U)\S")
    kept = docs.where(~wordless).join(best, docs[key].eqNullSafe(best["_id"]) & (F.xxhash64(docs[text]) == best[mark]))
    single = kept.where("_same = 1").select(*[docs[name] for name in docs.columns])
    repeated = kept.where("_same > 1").dropDuplicates(["_id", mark]).select(*[docs[name] for name in docs.columns])
    return single.union(repeated).union(docs.where(wordless))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest document id of its class and its number of links."""
    linked = link_documents(read_table(spark, data_dir, "documents"))
    names = linked.where("class_key IS NOT NULL").groupBy("class_key").agg(F.min("doc_id").alias("class_id"))
    return linked.join(names, "class_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "n_links", "n_copies")
