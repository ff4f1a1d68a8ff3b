"""Payload providers: where a run gets payloads for tickers the cache lacks.

Two providers share one interface, ``answers(tickers) -> (ticker, info_json,
failed)`` with one row per distinct ticker:

* ``StoredAnswers`` resolves tickers against a table of recorded provider
  responses with a join; the latest answer per ticker wins.
* ``FunctionLookup`` calls a user function per ticker inside
  ``mapInPandas`` tasks; the number of partitions bounds the concurrency.
  ``UrlLookup`` is such a function for a service that answers one ticker
  per URL.

A failed, empty or unusable answer becomes ``'{}'`` and never fails the job.

Asking a live service costs time and quota.  ``lookup_batches`` therefore splits
the tickers of such a provider, and callers commit each batch's answers before
they ask for the next.  A task that fails repeats its share of one batch at most,
and a run that was stopped goes on from the answers it has.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerscreen.functions.payloads import is_json_object
from peerscreen.session import materialize, ship_module_by_value
from peerscreen.sources.versions import open_folder

EMPTY_PAYLOAD = "{}"
ANSWER_SCHEMA = "ticker string, info_json string, failed boolean"

ship_module_by_value(__name__)


def latest_responses(responses: DataFrame) -> DataFrame:
    """The latest provider response per ticker (greatest requested_at, then request_id)."""
    latest = F.max(F.struct("requested_at", "request_id", "body", "error")).alias("r")
    return responses.groupBy("ticker").agg(latest).select(
        "ticker",
        F.col("r.requested_at").alias("requested_at"),
        F.col("r.body").alias("body"),
        F.col("r.error").alias("error"),
    )


@dataclass(frozen=True)
class StoredAnswers:
    """Provider backed by a table of recorded responses, which can be asked for any number of tickers at once."""

    responses: DataFrame
    batch_size: int | None = None

    def answers(self, tickers: DataFrame) -> DataFrame:
        wanted = tickers.select("ticker").distinct()
        latest = latest_responses(self.responses)
        joined = wanted.join(latest, "ticker", "left")
        usable = F.col("error").isNull() & is_json_object(F.col("body"))
        return joined.select(
            "ticker",
            F.when(usable, F.col("body")).otherwise(F.lit(EMPTY_PAYLOAD)).alias("info_json"),
            (~usable).alias("failed"),
        )


def _answer_text(answer) -> str | None:
    """Normalise a lookup result to object JSON text, or None when unusable."""
    if answer is None:
        return None
    if isinstance(answer, dict):
        return json.dumps(answer, default=str) if answer else None
    if isinstance(answer, str):
        try:
            parsed = json.loads(answer)
        except ValueError:
            return None
        return answer if isinstance(parsed, dict) and parsed else None
    return None


@dataclass(frozen=True)
class FunctionLookup:
    """Provider that calls ``lookup(ticker)`` on executors.

    ``lookup`` returns a dict or JSON text, or raises; it must be importable
    or picklable by value.  ``concurrency`` is the number of tasks issuing
    lookups at once, ``batch_size`` the most tickers looked up between commits.
    """

    lookup: Callable[[str], object]
    concurrency: int = 8
    batch_size: int | None = 500

    def answers(self, tickers: DataFrame) -> DataFrame:
        lookup = self.lookup

        def fetch(batches):
            for batch in batches:
                texts, failed = [], []
                for ticker in batch["ticker"]:
                    try:
                        text = _answer_text(lookup(ticker))
                    except Exception:  # a failed lookup stores an empty payload
                        text = None
                    texts.append(text if text is not None else EMPTY_PAYLOAD)
                    failed.append(text is None)
                yield pd.DataFrame({"ticker": batch["ticker"], "info_json": texts, "failed": failed})

        wanted = tickers.select("ticker").distinct().repartition(self.concurrency, "ticker")
        return wanted.mapInPandas(fetch, ANSWER_SCHEMA)


def lookup_batches(provider, tickers: DataFrame) -> Iterator[DataFrame]:
    """The distinct ``tickers`` in the portions in which ``provider`` is to be asked, each of ``batch_size`` at most."""
    wanted = tickers.select("ticker").distinct()
    if provider.batch_size is None:
        yield wanted
        return
    shares = min(provider.concurrency, provider.batch_size)
    wanted = wanted.withColumn("share", F.pmod(F.xxhash64("ticker"), F.lit(shares)))
    place = F.row_number().over(Window.partitionBy("share").orderBy("ticker")) - 1
    # Stored, so that answers committed meanwhile don't change what is left to ask.
    wanted = materialize(wanted.withColumn("batch", F.floor(place / (provider.batch_size // shares))), "wanted")
    last = wanted.agg(F.max("batch")).first()[0]
    for batch in range(0 if last is None else last + 1):
        yield wanted.where(F.col("batch") == batch).select("ticker")


def store_answers(provider, tickers: DataFrame, path: str) -> DataFrame:
    """Answers for the distinct ``tickers``, kept at ``path``; tickers that it already holds are not asked for again."""
    spark = tickers.sparkSession
    open_folder(spark, path, ANSWER_SCHEMA)
    known = spark.read.schema(ANSWER_SCHEMA).parquet(path)
    for batch in lookup_batches(provider, tickers.join(known.select("ticker"), "ticker", "left_anti")):
        provider.answers(batch).write.mode("append").parquet(path)
    return spark.read.schema(ANSWER_SCHEMA).parquet(path)


@dataclass(frozen=True)
class UrlLookup:
    """A lookup function that reads one ticker's payload from a URL.

    ``url_template`` holds ``{ticker}``, filled with the percent-encoded
    ticker.  Use it as ``FunctionLookup(UrlLookup(...), concurrency=p)``:
    each of the ``p`` tasks issues one request at a time, so ``p`` bounds the
    load on the service.  A request that fails or times out raises, which
    the provider stores as an empty payload.
    """

    url_template: str
    timeout_seconds: float = 30.0
    headers: tuple[tuple[str, str], ...] = ()

    def __call__(self, ticker: str) -> str:
        from urllib.parse import quote
        from urllib.request import Request, urlopen

        url = self.url_template.format(ticker=quote(ticker, safe=""))
        with urlopen(Request(url, headers=dict(self.headers)), timeout=self.timeout_seconds) as response:
            return response.read().decode("utf-8")


# The same summary in SQL over the provider_responses table, for cross-checking in another engine.
LOOKUP_ERROR_SUMMARY_SQL = """
SELECT "error",
       count(*) AS requests,
       count(DISTINCT ticker) AS tickers,
       max(requested_at) AS last_requested_at
FROM provider_responses
WHERE "error" IS NOT NULL
GROUP BY "error"
ORDER BY requests DESC, "error" ASC
"""


def lookup_error_summary(responses: DataFrame) -> DataFrame:
    """Provider failures by message: requests, distinct tickers and the latest request time."""
    return (
        responses.where(F.col("error").isNotNull())
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ticker").alias("tickers"),
            F.max("requested_at").alias("last_requested_at"),
        )
        .orderBy(F.desc("requests"), F.asc("error"))
    )
