"""Paged JSON listings as Spark data sources, read from an API or from storage.

``json_pages`` reads the pages of each feed up to its first empty one (``[]``)::

    spark.dataSource.register(JsonPages)
    spark.read.format("json_pages").option("url", "https://rides.example/{feed}?page={page}").option("feeds", '["a", "b"]').load()

``json_page_ranges`` is a stream of the page ranges that a growing listing has gained.  Its
position is kept in the query's checkpoint, so pages read before are never asked for again.

The end of a listing is found from the first characters of its pages, many at a time; whole
pages are fetched by executors, each range of pages in a task of its own.  A page that cannot
be opened, or is no JSON array, fails the read.
"""

from __future__ import annotations

import itertools
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition, SimpleDataSourceStreamReader

# Pages looked at together to find the end of a listing.
PAGES_AT_ONCE = 16
PAGES_PER_TASK = 8
TIMEOUT_SECONDS = 60


def open_page(url: str):
    """A page as a stream of bytes, from a web address or any storage that Arrow can open."""
    if url.startswith(("http://", "https://")):
        return urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS)
    if url.startswith("file:"):
        url = urllib.parse.unquote(urllib.parse.urlparse(url).path)
    storage, path = fs.FileSystem.from_uri(url)
    return storage.open_input_stream(path)


def is_end_page(url: str) -> bool:
    """Whether a page is an empty JSON array; only its start is read."""
    start = b""
    with open_page(url) as page:
        while len(start) < 2 and (more := page.read(256)):
            start = b"".join((start + more).split())
    if not start.startswith(b"["):
        raise ValueError(f"not a JSON array: {url}")
    return start.startswith(b"[]")


class _Listing:
    """The options shared by both sources."""

    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.feeds = json.loads(options.get("feeds", '[""]'))
        self.first_page = int(options.get("firstPage", "1"))

    def page_url(self, feed: str, page: int) -> str:
        return self.url.replace("{feed}", urllib.parse.quote(feed)).replace("{page}", str(page))

    def end_of(self, feed: str, first: int) -> int:
        """Number of the first empty page from ``first`` on."""
        with ThreadPoolExecutor(PAGES_AT_ONCE) as pool:
            for start in itertools.count(first, PAGES_AT_ONCE):
                looked_at = [pool.submit(is_end_page, self.page_url(feed, start + at)) for at in range(PAGES_AT_ONCE)]
                for page, ended in enumerate(looked_at, start):
                    # Pages after the end may not exist; their errors are never asked for.
                    if ended.result():
                        return page
        raise AssertionError("unreachable")


class JsonPages(DataSource):
    """Pages of each feed's listing as ``feed, page_no, body``.

    Options: ``url`` with ``{feed}`` and ``{page}``, ``feeds`` (a JSON array), ``firstPage``,
    and ``ranges`` (a JSON object from feed to first page and end) to read known pages only.
    """

    @classmethod
    def name(cls) -> str:
        return "json_pages"

    def schema(self) -> str:
        return "feed string, page_no bigint, body string"

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(dict(self.options.items()))


class _PageReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.listing = _Listing(options)
        self.ranges = json.loads(options["ranges"]) if "ranges" in options else None

    def partitions(self) -> list[InputPartition]:
        first = self.listing.first_page
        ranges = self.ranges if self.ranges is not None else {feed: (first, self.listing.end_of(feed, first)) for feed in self.listing.feeds}
        # Spark asks for at least one partition; an empty one reads nothing.
        return [
            InputPartition((feed, start, min(start + PAGES_PER_TASK, end)))
            for feed, (begin, end) in ranges.items() for start in range(begin, end, PAGES_PER_TASK)
        ] or [InputPartition(("", 0, 0))]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        feed, start, end = partition.value
        for page in range(start, end):
            with open_page(self.listing.page_url(feed, page)) as stream:
                yield feed, page, stream.read().decode()


class JsonPageRanges(DataSource):
    """A stream of new pages as ``feed, first_page, end_page`` (the end not included); options as for ``json_pages``."""

    @classmethod
    def name(cls) -> str:
        return "json_page_ranges"

    def schema(self) -> str:
        return "feed string, first_page bigint, end_page bigint"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _GrowingListing(dict(self.options.items()))


class _GrowingListing(SimpleDataSourceStreamReader):
    """Offsets hold the next page to read of each feed."""

    def __init__(self, options: dict[str, str]):
        self.listing = _Listing(options)

    def initialOffset(self) -> dict:
        return {feed: self.listing.first_page for feed in self.listing.feeds}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        end = start | {feed: self.listing.end_of(feed, start.get(feed, self.listing.first_page)) for feed in self.listing.feeds}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        first = self.listing.first_page
        return iter([(feed, start.get(feed, first), until) for feed, until in end.items() if until > start.get(feed, first)])
