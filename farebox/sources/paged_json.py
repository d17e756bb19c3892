"""A Spark data source for a JSON endpoint paged by ``$limit`` and
``$offset``.

Instead of one client walking the pages in turn, the read is split into
``numPartitions`` input partitions: partition *i* fetches pages *i*,
*i + n*, *i + 2n*, ... and stops at its first page that comes back short or
empty, so executors download in parallel and every page before the end is
fetched exactly once. A failed request fails the task (and, after Spark's
retries, the job) rather than silently keeping a partial download.

Options: ``url`` (the endpoint; a URL containing ``{offset}`` and
``{limit}`` is used as a template instead of query parameters, which also
serves page files with ``file://``), ``pageSize`` (default 1000),
``numPartitions`` (default 4), ``timeout`` seconds (default 60) and an
optional ``order`` column sent as ``$order``.

Rows: ``page_offset bigint, record_index int, record string`` (each record
as a JSON object text); :func:`farebox.plans.feed.flatten_records` turns
them into a table.
"""

from __future__ import annotations

import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from farebox.functions.shipping import pickle_by_value

pickle_by_value(__name__)


def fetch_page(url: str, limit: int, offset: int, timeout: float, order: str | None = None) -> list:
    """One page of records; raises on HTTP errors and malformed pages."""
    if "{offset}" in url:
        target = url.format(offset=offset, limit=limit)
    else:
        params = {"$limit": limit, "$offset": offset}
        if order:
            params["$order"] = order
        target = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    with urllib.request.urlopen(target, timeout=timeout) as response:
        data = json.loads(response.read().decode("utf-8"))
    if not isinstance(data, list):
        raise ValueError(f"page at offset {offset} is not a JSON array")
    return data


class PagedJsonReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("pageSize", 1000))
        self.n = int(options.get("numPartitions", 4))
        self.timeout = float(options.get("timeout", 60))
        self.order = options.get("order")

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(self.n)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        page = partition.value
        while True:
            offset = page * self.page_size
            data = fetch_page(self.url, self.page_size, offset, self.timeout, self.order)
            for index, record in enumerate(data):
                yield (offset, index, json.dumps(record))
            if len(data) < self.page_size:
                return
            page += self.n


class PagedJsonDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paged_json"

    def schema(self) -> str:
        return "page_offset bigint, record_index int, record string"

    def reader(self, schema) -> DataSourceReader:
        return PagedJsonReader(self.options)


def read_paged_json(spark: SparkSession, url: str, page_size: int = 1000, partitions: int = 4,
                    timeout: float = 60.0):
    """Register the source and read the endpoint."""
    spark.dataSource.register(PagedJsonDataSource)
    return (spark.read.format("paged_json").option("url", url).option("pageSize", page_size)
            .option("numPartitions", partitions).option("timeout", timeout).load())
