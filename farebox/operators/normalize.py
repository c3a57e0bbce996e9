"""Nested-to-relational normalization: flattening, child tables, names, types, lineage, evolution.

A nested document becomes a root table whose struct fields are lifted to
path-named columns (``coordinates__start__lon``) and one child table per list
(``rides__passengers``), linked by ``_parent_id`` and ``_list_idx``.  Row ids
are hashes of stable inputs, never random, so a recomputed partition gives the
same ids and child rows keep pointing at their parents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farebox.functions.text import snake_case, snake_case_col
from farebox.sinks.tables import create_table_as

ROW_ID = "_row_id"
PARENT_ID = "_parent_id"
LIST_IDX = "_list_idx"
LOAD_ID = "_load_id"


def flatten_structs(df: DataFrame, sep: str = "__", keep: Sequence[str] = ()) -> DataFrame:
    """Lift nested struct fields at any depth to top-level columns named by their path.

    Lists stay as they are (see :func:`unnest_child_tables`); ``keep`` names
    columns to pass through untouched.
    """
    cols: list[Column] = []

    def walk(prefix: list[str], expr: Column, dtype) -> None:
        if isinstance(dtype, StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], expr.getField(f.name), f.dataType)
        else:
            cols.append(expr.alias(sep.join(prefix)))

    for f in df.schema.fields:
        if f.name in keep:
            cols.append(F.col(f"`{f.name}`"))
        else:
            walk([f.name], F.col(f"`{f.name}`"), f.dataType)
    return df.select(*cols)


def stable_row_id(df: DataFrame, position_cols: Sequence[str] | None = None, content_cols: Sequence[str] | None = None,
                  alias: str = ROW_ID) -> DataFrame:
    """Add an id that is distinct per row and identical when recomputed.

    With ``position_cols`` (e.g. source file and row index, or feed, page and
    record position) the id hashes the row's position.  Otherwise it hashes the
    content plus an occurrence number among identical rows; that path needs a
    window over identical rows, so prefer positions for very repetitive data.
    """
    if position_cols:
        return df.withColumn(alias, F.md5(F.concat_ws("\u0001", *[F.col(c).cast("string") for c in position_cols])))
    content = list(content_cols or df.columns)
    h = F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in content])))
    with_h = df.withColumn("__h", h)
    occ = F.row_number().over(Window.partitionBy("__h").orderBy("__h"))
    return with_h.withColumn(alias, F.md5(F.concat_ws("#", F.col("__h"), occ.cast("string")))).drop("__h")


def add_load_lineage(df: DataFrame, load_id: str) -> DataFrame:
    """Stamp every row with the run's load id."""
    return df.withColumn(LOAD_ID, F.lit(load_id))


def unnest_child_tables(
    df: DataFrame,
    root: str,
    parent_id: str = ROW_ID,
    sep: str = "__",
) -> dict[str, DataFrame]:
    """One child table per list column, applied recursively to lists inside list elements.

    Each child row has ``_parent_id`` (the parent's row id), ``_list_idx``
    (zero-based position) and its own ``_row_id`` (hash of parent id, path and
    position).  Empty and null lists give no rows.
    """
    out: dict[str, DataFrame] = {}
    for f in df.schema.fields:
        if not isinstance(f.dataType, ArrayType):
            continue
        name = f"{root}{sep}{f.name}"
        exploded = df.select(F.col(parent_id).alias(PARENT_ID), F.posexplode(F.col(f"`{f.name}`")).alias("__pos", "__el"))
        child = exploded.withColumn(LIST_IDX, F.col("__pos").cast("bigint"))
        elem = f.dataType.elementType
        if isinstance(elem, StructType):
            child = child.select(PARENT_ID, LIST_IDX, "__el.*")
            child = flatten_structs(child, sep, keep=[c.name for c in elem.fields if isinstance(c.dataType, ArrayType)])
        else:
            child = child.select(PARENT_ID, LIST_IDX, F.col("__el").alias("value"))
        child = child.withColumn(
            ROW_ID, F.md5(F.concat_ws("\u0001", F.col(PARENT_ID), F.lit(name), F.col(LIST_IDX).cast("string")))
        )
        nested_lists = [c for c in child.columns if isinstance(child.schema[c].dataType, ArrayType)]
        out[name] = child.drop(*nested_lists)
        if nested_lists:
            out.update(unnest_child_tables(child.select(ROW_ID, *nested_lists), name, ROW_ID, sep))
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; raise when two names collide."""
    new = [snake_case(c) for c in df.columns]
    if len(set(new)) != len(new):
        dup = sorted({n for n in new if new.count(n) > 1})
        raise ValueError(f"snake-cased column names collide: {dup}")
    return df.toDF(*new)


# Counts kept for each JSON field: values, times, whole numbers and numbers.
FIELD_KINDS = ["given", "times", "whole", "numbers"]

# Text that looks like a zone-less timestamp.
TIMESTAMP_TEXT_RE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def count_field_kinds(records: DataFrame, record_col: str = "record") -> DataFrame:
    """What the values of every key in JSON object texts look like, as counts that add up over loads.

    One row per key (compared case-sensitively): ``source_name``, snake-cased ``name`` and the
    numbers of non-null ``given`` values, of ``times`` (``yyyy-MM-dd HH:mm:ss`` strings), of
    ``whole`` ones (integral numbers and digit strings) and of ``numbers``.  Each record is
    parsed twice: as text values (to keep a number's written form) and as variants (to know
    whether a value was a string or a number).
    """
    texts = F.from_json(F.col(record_col), "map<string,string>")
    kinds = F.from_json(F.col(record_col), "map<string,variant>")
    entries = records.select(texts.alias("t"), F.explode(kinds).alias("key", "v"))
    text = F.element_at(F.col("t"), F.col("key"))
    kind = F.when(F.col("v").isNull() | F.is_variant_null(F.col("v")), F.lit("NULL")).otherwise(F.schema_of_variant(F.col("v")))
    is_string = kind == "STRING"
    is_number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    flags = entries.select(
        "key",
        (kind != "NULL").alias("given"),
        (is_string & text.rlike(TIMESTAMP_TEXT_RE)).alias("times"),
        ((is_number & text.rlike(r"^-?[0-9]+$")) | (is_string & text.rlike(r"^[0-9]+$"))).alias("whole"),
        is_number.alias("numbers"),
    )
    counted = flags.groupBy("key").agg(*[F.count_if(c).alias(c) for c in FIELD_KINDS])
    return counted.select(F.col("key").alias("source_name"), snake_case_col("key").alias("name"), *FIELD_KINDS)


def type_of_kinds() -> Column:
    """The type that all counted values of a field fit; null when it never had a value."""
    given = F.col("given")
    return (
        F.when(given == 0, F.lit(None).cast("string"))
        .when(F.col("times") == given, "timestamp")
        .when(F.col("whole") == given, "bigint")
        .when(F.col("numbers") == given, "double")
        .otherwise("string")
    )


def infer_json_field_types(records: DataFrame, record_col: str = "record") -> DataFrame:
    """``source_name``, snake-cased ``name`` and ``data_type`` of every key found in JSON object texts."""
    return count_field_kinds(records, record_col).select("source_name", "name", type_of_kinds().alias("data_type"))


def typed_json_fields(records: DataFrame, fields: Sequence[tuple[str, str, str]], record_col: str = "record",
                      keep: Sequence[str] = ()) -> DataFrame:
    """Typed columns from JSON records: ``fields`` lists (source key, column name, type).

    ``record_col`` holds either the record's JSON text or its fields already
    parsed into a text map.  Types: ``timestamp`` (``yyyy-MM-dd HH:mm:ss``
    text, zone-less), ``bigint`` (integral numbers and digit strings),
    ``double`` and ``string`` (as given).  An absent key or JSON null gives null.
    """
    from farebox.functions.casts import int_code, parse_timestamp

    is_map = records.schema[record_col].dataType.typeName() == "map"
    m = F.col(record_col) if is_map else F.from_json(F.col(record_col), "map<string,string>")
    with_map = records.withColumn("__m", m)
    cols = [F.col(c) for c in keep]
    for key, name, dtype in fields:
        text = F.element_at(F.col("__m"), F.lit(key))
        if dtype == "timestamp":
            value = parse_timestamp(text)
        elif dtype == "bigint":
            value = int_code(text)
        elif dtype == "double":
            value = text.try_cast("double")
        else:
            value = text
        cols.append(value.alias(name))
    return with_map.select(*cols)


def _is_wider(new: str, old: str) -> bool:
    return new == "string" or (old, new) == ("bigint", "double")


def evolve_schema(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Add the batch's new columns to ``table``, widen changed ones, and return the batch in the table's columns.

    Older rows read new columns as null.  A whole number may become a double and any value
    text; the table is then written anew, once for all its widened columns.  Any other change
    of a column's type is rejected.
    """
    current = spark.table(table).schema
    have = {f.name: f.dataType.simpleString() for f in current.fields}
    wanted = {f.name: f.dataType.simpleString() for f in batch.schema.fields}
    widened = {name: kind for name, kind in wanted.items() if name in have and have[name] != kind}
    for name, kind in widened.items():
        if not _is_wider(kind, have[name]):
            raise ValueError(f"column {name} changes type from {have[name]} to {kind}")
    if widened:
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        rows = spark.table(table)
        create_table_as(rows.select(*[F.col(f"`{c}`").cast(widened.get(c, have[c])).alias(c) for c in rows.columns]), table, parts)
    added = [f"`{name}` {kind}" for name, kind in wanted.items() if name not in have]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(added)})")
        spark.sql(f"REFRESH TABLE {table}")
    target = spark.table(table).schema.fields
    return batch.select(*[
        F.col(f"`{f.name}`") if f.name in wanted else F.lit(None).cast(f.dataType).alias(f.name) for f in target
    ])


# Types a text column may be promoted to, narrowest first.
PROMOTIONS = ("boolean", "bigint", "double", "timestamp")


def _text_as(col: Column, target: str) -> Column:
    if target == "timestamp":
        from farebox.functions.casts import parse_timestamp

        return parse_timestamp(col)
    if target == "boolean":
        return F.when(F.lower(col).isin("true", "false"), F.lower(col) == "true")
    if target == "bigint":
        from farebox.functions.casts import int_code

        return int_code(col)
    return col.try_cast(target)


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[DataFrame, dict[str, str]]:
    """Promote text columns to booleans, integers, doubles or timestamps where every value fits.

    One aggregate counts, per column and candidate type, the non-null values
    that fail to convert; a column takes the narrowest type with no failures
    and stays text otherwise.  Returns the converted frame and the chosen types.
    """
    text_cols = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and (columns is None or f.name in columns)]
    if not text_cols:
        return df, {}
    checks = []
    for i, c in enumerate(text_cols):
        col = F.col(f"`{c}`")
        for t in PROMOTIONS:
            checks.append(F.count_if(col.isNotNull() & _text_as(col, t).isNull()).alias(f"{i}_{t}"))
        checks.append(F.count(col).alias(f"{i}_n"))
    fails = df.agg(*checks).first()
    chosen = {}
    for i, c in enumerate(text_cols):
        if fails[f"{i}_n"] == 0:
            continue
        for t in PROMOTIONS:
            if fails[f"{i}_{t}"] == 0:
                chosen[c] = t
                break
    out = df.select(*[
        _text_as(F.col(f"`{f.name}`"), chosen[f.name]).alias(f.name) if f.name in chosen else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])
    return out, chosen
