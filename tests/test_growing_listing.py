"""Paged listings read from their pages, once and while they grow."""

from __future__ import annotations

import json
import os

import pytest

from farebox.sources.page_listing import PAGES_AT_ONCE, JsonPages
from farebox.streaming.growing_listing import load_new_pages, loaded_rides, pages_by_run


def offer(folder: str, feed: str, pages: dict[int, str]) -> None:
    """Made-up pages in place of an API."""
    os.makedirs(folder, exist_ok=True)
    for number, body in pages.items():
        with open(f"{folder}/{feed}-{number}.json", "w") as file:
            file.write(body)


def ride(fare: float) -> str:
    return json.dumps([{"Fare_Amt": fare}, {"Fare_Amt": None}])


def test_a_listing_ends_at_its_first_empty_page(spark, scratch):
    spark.dataSource.register(JsonPages)
    n = PAGES_AT_ONCE + 3
    offer(scratch, "a b", {**{i: ride(i) for i in range(1, n + 1)}, n + 1: " [ \n ] ", n + 2: ride(0)})
    offer(scratch, "c", {1: "[]"})
    reader = spark.read.format("json_pages").option("url", f"file://{scratch}/{{feed}}-{{page}}.json".replace("{feed}", "a%20b"))
    assert sorted(r["page_no"] for r in reader.load().collect()) == list(range(1, n + 1))
    assert spark.read.format("json_pages").options(url=f"{scratch}/{{feed}}-{{page}}.json", feeds='["c"]').load().count() == 0
    with pytest.raises(Exception, match="missing"):
        spark.read.format("json_pages").options(url=f"{scratch}/{{feed}}-{{page}}.json", feeds='["missing"]').load().count()


def test_runs_load_only_new_pages_and_a_failed_run_can_be_repeated(spark, scratch):
    pages, rides, progress = f"{scratch}/pages", f"{scratch}/rides", f"{scratch}/progress"
    url = f"{pages}/{{feed}}-{{page}}.json"
    run = lambda number: load_new_pages(spark, url, ["a", "b"], rides, progress, number)
    offer(pages, "a", {1: ride(1), 2: "[]"})
    offer(pages, "b", {1: "[]"})
    run(1)
    # A page once loaded is never opened again.
    os.remove(f"{pages}/a-1.json")
    # The start of page 3 is fine, the rest is deliberately damaged.
    offer(pages, "a", {2: ride(2), 3: '[{"Fare_Amt": 3', 4: "[]"})
    offer(pages, "b", {1: ride(7), 2: "[]"})
    with pytest.raises(Exception):
        run(2)
    offer(pages, "a", {3: ride(3), 4: ride(4), 5: "[]"})
    run(2)
    run(3)
    fares = [r["fare_amt"] for r in loaded_rides(spark, rides).where("fare_amt IS NOT NULL").collect()]
    assert sorted(fares) == [1, 2, 3, 4, 7]
    assert sorted(tuple(r) for r in pages_by_run(spark, rides, ["a", "b"], 3).collect()) == [
        (1, "a", 1, 2, 1), (1, "b", 0, 0, None), (2, "a", 3, 6, 4), (2, "b", 1, 2, 1), (3, "a", 0, 0, 4), (3, "b", 0, 0, 1)]
