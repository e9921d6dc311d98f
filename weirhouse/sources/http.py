"""Fetch URLs in parallel on the executors."""

from collections.abc import Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def fetch_urls(
    requests: DataFrame, connections: int = 16, timeout_seconds: float = 60
) -> DataFrame:
    """GET each row's `url`, adding `http_status` and `body`. Both are null if no readable response is received.

    At most `connections` requests run concurrently. Every action on the result resends the requests, so
    materialize it before reuse.
    """

    # Nested functions are serialized with the task, so executors do not need this package installed.
    def fetch_url(url: str) -> tuple[int | None, str | None]:
        try:
            with urlopen(url, timeout=timeout_seconds) as response:
                return response.status or 200, response.read().decode("utf-8")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException, UnicodeDecodeError):
            return None, None

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, url in enumerate(batch["url"].to_pylist()):
                status, body = fetch_url(url)
                row_with_status = batch.slice(index, 1).append_column(
                    "http_status", pa.array([status], pa.int32())
                )
                yield row_with_status.append_column(
                    "body", pa.array([body], pa.string())
                )

    response_fields = [
        StructField("http_status", IntegerType()),
        StructField("body", StringType()),
    ]
    return requests.repartition(connections, "url").mapInArrow(
        fetch_partition, StructType([*requests.schema, *response_fields])
    )
