"""Fan the watched tickers out to a news search, on the executors.

The search client is injected: a picklable callable
``fetcher(term, lang, region) -> list[dict]`` returning hit records. Terms
are spread over ``tasks`` partitions, so ``tasks`` sets how many searches
run at once (by default, one for each core). Each search's answer is kept as a JSON payload, exactly like a
stored search response, and fields are then bound by key name on the JVM
side.

A search is a side effect and Spark may evaluate a plan more than once:
land the output of :func:`fetch_responses` once (for instance with the
extract job's writers) and derive everything else from that copy.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from manchete.schemas import TEXT_COLUMNS
from manchete.sources import payloads

RESPONSES = (
    "stock string, lang string, region string, fetched_at timestamp_ntz, "
    "http_status int, payload string"
)


def fetch_responses(watch: DataFrame, fetcher: Callable, lang: str = "pt", region: str = "BR",
                    tasks: int | None = None) -> DataFrame:
    """One response row per distinct watched ticker, with the JSON payload.

    A search that raises gives status 500 and an error object, so one bad
    term does not fail the whole fan-out.
    """
    tasks = tasks or watch.sparkSession.sparkContext.defaultParallelism
    terms = watch.select("stock").distinct().repartition(tasks)

    def search(batches):
        import datetime
        import json

        import pandas as pd

        for frame in batches:
            rows = []
            for term in frame["stock"]:
                fetched_at = datetime.datetime.now()
                try:
                    status, body = 200, json.dumps(list(fetcher(term, lang, region)), ensure_ascii=False)
                except Exception as exc:
                    status, body = 500, json.dumps({"error": repr(exc)})
                rows.append((term, lang, region, fetched_at, status, body))
            yield pd.DataFrame(
                rows, columns=["stock", "lang", "region", "fetched_at", "http_status", "payload"]
            )

    return terms.mapInPandas(search, RESPONSES)


def fetch_news(watch: DataFrame, fetcher: Callable, lang: str = "pt", region: str = "BR",
               tasks: int | None = None) -> DataFrame:
    """Hits per watched ticker: stock, hit_rank and the six kept fields."""
    responses = fetch_responses(watch, fetcher, lang, region, tasks).where(F.col("http_status") == 200)
    elems = payloads.elements(responses, ["stock"])
    return payloads.bind_fields(elems, ["stock"]).select("stock", "hit_rank", *TEXT_COLUMNS)


def land_responses(responses: DataFrame, day, path: str) -> DataFrame:
    """Append fetched responses to a responses store, once, and read it back.

    Rows get the extract day and a ``response_id`` that is a 64-bit hash of
    the ticker, receipt time and settings of the search, so landing the same
    responses again yields the same ids (and identical repeated rows, which
    readers count once). Landing right after the fetch keeps the search from
    being repeated when the plan is evaluated again.
    """
    from manchete.schemas import SEARCH_RESPONSES
    from manchete.sources.tables import as_date

    landed = responses.select(
        F.xxhash64("stock", "fetched_at", "lang", "region").alias("response_id"),
        "stock",
        F.lit(as_date(day)).alias("extract_date"),
        "fetched_at", "lang", "region", "http_status", "payload",
    )
    landed.write.mode("append").partitionBy("extract_date").parquet(path)
    return responses.sparkSession.read.schema(SEARCH_RESPONSES).parquet(path)
