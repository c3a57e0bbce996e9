"""Queries over metadata and inferred schemas, checked against independent computations."""

from __future__ import annotations

import json
import os
import re

from farebox.functions.text import snake_case
from farebox.plans import api_rides, trip_layouts
from farebox.session import shuffle_partitions_for
from farebox.sinks.fs import stored_bytes
from farebox.sources.files import read_table

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def _expected_type(values):
    present = [v for v in values if v is not None]
    if not present:
        return None
    if all(isinstance(v, str) and TS.match(v) for v in present):
        return "timestamp"
    if all((isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, str) and v.isdigit() and v.isascii()) for v in present):
        return "bigint"
    if all(isinstance(v, (int, float)) and not isinstance(v, bool) for v in present):
        return "double"
    return "string"


def test_ride_field_schema_matches_python_json(spark, sf0001):
    pages = read_table(spark, sf0001, "ride_pages")
    records = api_rides.listing_records(pages).select("record").collect()
    values: dict[str, list] = {}
    for r in records:
        # Integers keep their written form: json gives int for 3, float for 3.0.
        for k, v in json.loads(r["record"]).items():
            values.setdefault(k, []).append(v)
    got = {r["source_name"]: (r["name"], r["data_type"]) for r in api_rides.run_ride_field_schema(spark, sf0001).collect()}
    assert got == {k: (snake_case(k), _expected_type(v)) for k, v in values.items()}


def test_describe_dataset_round_trips_file_schemas(spark, sf0001):
    rows = trip_layouts.run_describe_trip_dataset(spark, sf0001).collect()
    by_table: dict[str, list] = {}
    for r in sorted(rows, key=lambda r: (r["table_name"], r["ordinal"])):
        by_table.setdefault(r["table_name"], []).append((r["column_name"], r["data_type"]))
    assert set(by_table) == set(trip_layouts.TRIP_DATASET_TABLES)
    for name, cols in by_table.items():
        schema = read_table(spark, sf0001, name).schema
        assert cols == [(f.name, f.dataType.simpleString()) for f in schema.fields]


def test_shuffle_sizing():
    assert shuffle_partitions_for(100 * 2**40, 8000) == 409600
    assert shuffle_partitions_for(1, 8) == 24


def test_stored_bytes_count_every_file_below_a_folder(spark, scratch):
    os.makedirs(f"{scratch}/a/b")
    for name, size in (("a/one", 10), ("a/b/two", 32)):
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(bytes(size))
    assert stored_bytes(spark, scratch) == 42
