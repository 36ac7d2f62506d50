"""A paged HTTP API as a Spark data source: ``spark.read.format("paged_api")``.

    spark.dataSource.register(paged_api_source(fetch))
    pages = (spark.read.format("paged_api").option("endpoint", "/api/employees")
             .option("branches", "tokyo,osaka").load())

Rows have the shape of the recorded ``api_pages`` table, one for each attempt. The first page of each
branch is fetched while the read is planned and says how many pages there are; ranges of pages are then
read by one task each. A lost task fetches its range again. Store the result before using it twice,
since every action calls the API.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.sources.paged_api import Fetch, attempts
from tidemark.sources.tables import SCHEMAS


@dataclass
class PageRange(InputPartition):
    """Pages ``first`` to ``last`` of a branch; None stands for an API without branches."""

    branch: str | None
    first: int
    last: int


class PagedReader(DataSourceReader):
    def __init__(self, fetch: Fetch, options: dict[str, str]) -> None:
        self.fetch, self.endpoint = fetch, options["endpoint"]
        self.branches = options["branches"].split(",") if options.get("branches") else [None]
        self.pages_per_task = int(options.get("pagesPerTask", 20))
        self.max_attempts, self.wait = int(options.get("maxAttempts", 3)), float(options.get("wait", 1.0))

    def responses(self, branch: str | None, page: int) -> list[tuple]:
        return attempts(self.fetch, self.endpoint, branch, page, self.max_attempts, self.wait)

    def partitions(self) -> list[PageRange]:
        ranges = []
        for branch in self.branches:
            *_, status, body = self.responses(branch, 1)[-1]
            pages = json.loads(body)["pagination"]["total_pages"] if status == 200 else 1
            ranges += [PageRange(branch, first, min(first + self.pages_per_task - 1, pages))
                       for first in range(1, max(pages, 1) + 1, self.pages_per_task)]
        return ranges

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for page in range(partition.first, max(partition.last, partition.first) + 1):
            for row in self.responses(partition.branch, page):
                key = blake2b(repr(row[:4]).encode(), digest_size=8).digest()
                yield int.from_bytes(key, "big", signed=True), *row


def paged_api_source(fetch: Fetch, name: str = "paged_api") -> type[DataSource]:
    """The data source ``name`` that calls ``fetch(endpoint, branch, page)``, which returns status and body.

    Options: ``endpoint``; ``branches``, separated by commas; ``pagesPerTask``; ``maxAttempts`` and
    ``wait`` in seconds between them.
    """

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return SCHEMAS["api_pages"]

        def reader(self, schema) -> DataSourceReader:
            return PagedReader(fetch, self.options)

    return PagedApi
