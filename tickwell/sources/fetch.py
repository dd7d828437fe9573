"""Fetching price histories from the remote price service on executors.

Requests are spread over ``parallelism`` partitions, so the partition count
caps how many requests run at once; each partition calls the fetcher for its
requests in turn. The fetcher is any picklable callable taking a request
(a dict with ``path``, ``vs_currency``, ``from_s``, ``to_s`` and the other
request columns) and returning ``(status, body)``. Task retries repeat
requests, so fetchers must be read-only and bounded in time.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Executors may not have this package installed: ship the fetch code by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("coin_id", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("vs_currency", T.StringType()),
        T.StructField("from_s", T.LongType()),
        T.StructField("to_s", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

Fetcher = Callable[[dict], tuple[int, str]]


class HttpFetcher:
    """Fetches ``<base_url>/<path>?vs_currency=..&from=..&to=..`` over HTTP(S).

    Retries rate-limited (429) and server-error responses a bounded number of
    times with exponential backoff; every attempt has a timeout. The API key,
    if any, travels in a request header, never in a column.
    """

    def __init__(
        self,
        base_url: str,
        api_key: str | None = None,
        key_header: str = "x-api-key",
        timeout_s: float = 30.0,
        retries: int = 3,
        backoff_s: float = 2.0,
    ) -> None:
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.key_header = key_header
        self.timeout_s = timeout_s
        self.retries = retries
        self.backoff_s = backoff_s

    def url(self, request: dict) -> str:
        query = urllib.parse.urlencode(
            {"vs_currency": request["vs_currency"], "from": request["from_s"], "to": request["to_s"]}
        )
        return f"{self.base_url}/{request['path']}?{query}"

    def __call__(self, request: dict) -> tuple[int, str]:
        headers = {"accept": "application/json"}
        if self.api_key:
            headers[self.key_header] = self.api_key
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(
                    urllib.request.Request(self.url(request), headers=headers), timeout=self.timeout_s
                ) as response:
                    return response.status, response.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as error:
                status, body = error.code, error.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as error:
                status, body = 0, json.dumps({"error": str(error)})
            if attempt < self.retries:
                time.sleep(self.backoff_s * (2**attempt))
        return status, body


def fetch_histories(requests: DataFrame, fetcher: Fetcher, parallelism: int = 8) -> DataFrame:
    """One response row per request, fetched in parallel on executors.

    ``requests`` has ``run_id, coin_id, path, vs_currency, from_s, to_s``; the
    fetcher sees any further columns too. Returns those six columns plus
    ``status``, ``fetched_at`` and ``body``.
    """
    columns = ["run_id", "coin_id", "path", "vs_currency", "from_s", "to_s"]

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for request in batch.to_dict("records"):
                status, body = fetcher(request)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            out = batch[columns].copy()
            out["status"] = pd.Series(statuses, dtype="int32")
            out["fetched_at"] = pd.Series(times)
            out["body"] = bodies
            yield out

    return requests.repartition(parallelism).mapInPandas(fetch_partition, FETCHED_SCHEMA)
