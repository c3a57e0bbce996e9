"""Paged JSON listings: pages stored as fetched, turned into one row per record.

A listing is a feed's pages 1, 2, ... before its first empty page (``[]``).
The empty page and every later page are not part of the listing, a page stored
twice counts once, and a page whose body is not a JSON array fails the read.
Executors parse the pages; only per-feed end markers are aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sinks.tables import settled

# A body that is an empty JSON array.
EMPTY_PAGE_RE = r"^\s*\[\s*\]\s*$"


def is_empty_page(body) -> "F.Column":
    """True for a page body that is an empty JSON array (checked without parsing the body)."""
    return F.regexp_like(body, F.lit(EMPTY_PAGE_RE))


def unique_pages(pages: DataFrame, feed: str = "feed", page_no: str = "page_no", fetched_at: str = "fetched_at") -> DataFrame:
    """One stored copy per (feed, page number): the earliest fetched; exact repeats count once.

    Which pages are stored more than once is found from their numbers alone, in a job of its
    own.  Only the bodies of those pages are shuffled.
    """
    stored = pages.select(feed, page_no, fetched_at, "body")
    counted = pages.groupBy(F.col(feed).alias("__feed"), F.col(page_no).alias("__no")).count()
    repeated = settled(counted.where("count > 1").drop("count"), "repeated-pages")
    if repeated.isEmpty():
        return stored
    same = F.col(feed).eqNullSafe(F.col("__feed")) & F.col(page_no).eqNullSafe(F.col("__no"))
    packed = F.struct(F.col(fetched_at).alias("t"), F.col("body").alias("b"))
    earliest = stored.join(repeated, same, "left_semi").groupBy(feed, page_no).agg(F.min(packed).alias("__p")).select(
        feed, page_no, F.col("__p.t").alias(fetched_at), F.col("__p.b").alias("body")
    )
    return stored.join(repeated, same, "left_anti").union(earliest)


def listing_pages(pages: DataFrame, feed: str = "feed", page_no: str = "page_no", fetched_at: str = "fetched_at") -> DataFrame:
    """Pages of each feed's listing: unique pages numbered below the feed's first empty page.

    The end page of each feed comes from a regular expression test, without parsing, and is
    one written row per feed, so that Spark knows its size and need not move the pages to it.
    """
    unique = unique_pages(pages, feed, page_no, fetched_at)
    ends = settled(pages.where(is_empty_page(F.col("body"))).groupBy(feed).agg(F.min(page_no).alias("__end")), "listing-ends")
    joined = unique.join(ends, feed, "left")
    kept = joined.where(F.col("__end").isNull() | (F.col(page_no) < F.col("__end"))).drop("__end")
    return kept.where(~is_empty_page(F.col("body")))


def page_records(pages: DataFrame, feed: str = "feed", page_no: str = "page_no") -> DataFrame:
    """One row per record of each page: ``feed, page_no, record_idx, record`` (the record's JSON text).

    A body that is not a JSON array fails the job (``FAILFAST``).
    """
    arr = F.from_json(F.col("body"), "array<string>", {"mode": "FAILFAST"})
    return pages.select(feed, page_no, F.posexplode(arr).alias("record_idx", "record"))


def page_record_maps(pages: DataFrame, feed: str = "feed", page_no: str = "page_no") -> DataFrame:
    """One row per record with its fields as a text map: ``feed, page_no, record_idx, fields``.

    Each body is parsed once, straight into maps of field text (numbers keep
    their written form); a body that is not a JSON array fails the job.
    """
    arr = F.from_json(F.col("body"), "array<map<string,string>>", {"mode": "FAILFAST"})
    return pages.select(feed, page_no, F.posexplode(arr).alias("record_idx", "fields"))


def read_listing_records(pages: DataFrame) -> DataFrame:
    """Records of the listings in stored pages as JSON text, one row per record."""
    return page_records(listing_pages(pages))


def read_listing_record_maps(pages: DataFrame) -> DataFrame:
    """Records of the listings in stored pages as field maps, one row per record."""
    return page_record_maps(listing_pages(pages))
