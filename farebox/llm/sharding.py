"""Placing rows in shards with a weighted hash tree of regions, racks and shards.

Each shard draws a waiting time for a row from the row's key: exponential, with the
shard's weight as rate.  A rack's draw is the earliest among its shards and a region's the
earliest among its racks, so each node draws with the sum of the weights below it.  A row
descends from the region with the earliest draw to the rack and the shard.  Draws of
untouched shards never change, so a new or heavier shard only takes rows into itself and
a lighter one only gives rows away; all other subtrees stay as they are.

Defined results: rows with a null key draw as one key; a null text weighs nothing;
repeated rows share a shard and get slots of their own; an empty table stays empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.expressions import let
from farebox.session import new_work_dir
from farebox.sources.files import read_table

# Bytes that the key of a stored row takes besides its text.
KEY_BYTES = 8
# Groups into which the rows of one shard are numbered side by side.
SLOT_GROUPS = 1024


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree: its number, its place and its weight."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def regular_tree(n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2) -> list[Shard]:
    """Shards filled rack by rack and region by region; more shards extend the last ones."""
    return [
        Shard(i, i // (shards_per_rack * racks_per_region), i // shards_per_rack % racks_per_region)
        for i in range(n_shards)
    ]


def _draw(key: Column, shard: Shard) -> Column:
    """The shard's waiting time for a key: exponential with the shard's weight as rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard.number)), 11) + F.lit(1)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(float(shard.weight))


def _earliest(draws: Column) -> Column:
    return (F.array_position(draws, F.array_min(draws)) - 1).cast("int")


def place(key: Column, tree: list[Shard]) -> Column:
    """A struct of region, rack and shard for a key, by descent through the tree."""
    levels: dict[int, dict[int, list[Shard]]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            levels.setdefault(leaf.region, {}).setdefault(leaf.rack, []).append(leaf)
    regions = sorted(levels)
    racks = [sorted(levels[region]) for region in regions]

    def literal(values) -> Column:
        return F.array(*[literal(v) if isinstance(v, list) else F.lit(v) for v in values])

    numbers = literal([[[leaf.number for leaf in levels[g][r]] for r in rs] for g, rs in zip(regions, racks)])
    draws = F.array(*[
        F.array(*[F.array(*[_draw(key, leaf) for leaf in levels[g][r]]) for r in rs])
        for g, rs in zip(regions, racks)
    ])

    def descend(drawn: Column) -> Column:
        region = _earliest(F.transform(drawn, lambda rs: F.array_min(F.transform(rs, F.array_min))))
        return let(region, lambda g: let(
            _earliest(F.transform(drawn[g], F.array_min)),
            lambda r: F.struct(
                literal(regions)[g].alias("region"),
                literal(racks)[g][r].alias("rack"),
                numbers[g][r][_earliest(drawn[g][r])].alias("shard"),
            ),
        ))

    return let(draws, descend)


def number_slots(placed: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the rows of every shard from 0 without gaps, in parallel within a shard.

    The rows are written once so that their row ids hold when a task runs again.  Rows are
    numbered within groups of input partitions, and each group starts after the rows of
    the groups before it: there are at most ``SLOT_GROUPS`` starts a shard.
    """
    spark = placed.sparkSession
    path = new_work_dir(spark, "placed-rows")
    row, group, start = "_slot_row", "_slot_group", "_slot_start"
    placed.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn(
        group, F.pmod(F.xxhash64(F.shiftright(F.col(row), 8)), F.lit(SLOT_GROUPS)).cast("int"))
    before = Window.partitionBy(shard).orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, group).count().select(
        shard, group, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    within = F.row_number().over(Window.partitionBy(shard, group).orderBy(row)) - 1
    return (
        rows.withColumn(slot, within)
        .join(starts, [shard, group])
        .withColumn(slot, (F.col(slot) + F.col(start)).cast("long"))
        .drop(row, group, start)
    )


def shard_documents(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and slot, and its shard once one more shard joins the tree."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce(docs["text"], F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + KEY_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(docs["doc_id"], regular_tree(n_shards)).alias("now"),
        place(docs["doc_id"], regular_tree(n_shards + 1))["shard"].alias("grown_shard"),
    )
    numbered = number_slots(placed.select(
        "doc_id", "size", "text_crc32", "law", F.col("now.shard").alias("shard"), "grown_shard",
        F.col("now.region").alias("region"), F.col("now.rack").alias("rack")))
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard", "region", "rack")
