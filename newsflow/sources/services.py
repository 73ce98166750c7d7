"""Feed services as Spark data sources: news requests as a batch, screener polls as a stream.

How a service is reached is a function that runs on the executors: ``fetch`` and ``poll`` below. It
returns an ``Answer``, raises on a broken connection, or returns None when the service has nothing more to
say. ``http_answer`` makes one from a web address; tests pass recorded answers.

What a service answers can't be asked for again. A task that is repeated asks anew, so store
the answers once before anything else reads them, as the jobs in ``newsflow.plans.live_jobs`` do.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from newsflow.session import ship_package

OK_STATUS = 200


class Answer(NamedTuple):
    status: int | None
    body: str | None
    number: int | None = None  # the service's own number of the answer, if it has one
    content_type: str | None = None


Fetch = Callable[[str, dt.date, dt.date, int], Answer | None]
Poll = Callable[[str, int], Answer | None]


def http_answer(url: str, headers: dict[str, str] | None = None, timeout: float = 30.0) -> Answer:
    """Get ``url``; error statuses are answers like any other."""
    request = urllib.request.Request(url, headers=headers or {})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return Answer(response.status, response.read().decode("utf-8", "replace"), None, response.headers.get_content_type())
    except urllib.error.HTTPError as error:
        return Answer(error.code, error.read().decode("utf-8", "replace"), None, error.headers.get_content_type())


def is_article_list(answer: Answer) -> bool:
    """Whether an answer is a success: status 200 and a body that is exactly one JSON array."""
    if answer.status != OK_STATUS or answer.body is None:
        return False

    def refuse(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    try:
        return isinstance(json.loads(answer.body, parse_constant=refuse), list)
    except (ValueError, RecursionError):
        return False


class _Request(InputPartition):
    def __init__(self, symbol: str, day: dt.date):
        self.symbol, self.day = symbol, day


def news_requests(
    spark: SparkSession,
    fetch: Fetch,
    symbols: tuple[str, ...],
    days: list[dt.date],
    most_attempts: int | None = 5,
    pause: float = 1.0,
) -> DataFrame:
    """The last answer to one request per symbol and day, each made by a task of its own.

    A request for day D asks for the news of D - 1 and D: ``fetch(symbol, D - 1, D, attempt)``. It is made again after
    a failure, with twice the ``pause`` (seconds) each time, until it succeeds, ``fetch`` returns None, or
    ``most_attempts`` are made (None: no limit). A failed request is a row like any other.

    Columns: ``symbol, date_from, date_to, attempt`` (0: nothing was answered), ``succeeded, status, body, number,
    error`` (of the last attempt, where it raised).
    """
    ship_package(spark)
    planned = [_Request(symbol, day) for day in days for symbol in symbols]

    class Reader(DataSourceReader):
        def partitions(self) -> list[InputPartition]:
            return planned

        def read(self, request: _Request) -> Iterator[tuple]:
            before = request.day - dt.timedelta(days=1)
            attempt, answer, error, good = 0, Answer(None, None), None, False
            while not good and (most_attempts is None or attempt < most_attempts):
                if attempt and pause:
                    time.sleep(pause * 2 ** min(attempt - 1, 6))
                try:
                    next_answer, failure = fetch(request.symbol, before, request.day, attempt + 1), None
                except Exception as problem:  # one failed request must not stop the others
                    next_answer, failure = Answer(None, None), f"{type(problem).__name__}: {problem}"
                if next_answer is None:
                    break
                attempt, answer, error = attempt + 1, next_answer, failure
                good = is_article_list(answer)
            yield request.symbol, before, request.day, attempt, good, answer.status, answer.body, answer.number, error

    class NewsRequests(DataSource):
        @classmethod
        def name(cls) -> str:
            return "news_requests"

        def schema(self) -> str:
            return "symbol string, date_from date, date_to date, attempt int, succeeded boolean, status int, body string, number long, error string"

        def reader(self, schema: object) -> DataSourceReader:
            return Reader()

    spark.dataSource.register(NewsRequests)
    return spark.read.format("news_requests").load()


class _Polls(InputPartition):
    def __init__(self, name: str, first: int, last: int):
        self.name, self.first, self.last = name, first, last


def screener_polls(
    spark: SparkSession,
    poll: Poll,
    lists: tuple[str, ...],
    interval: float = 15.0,
    pause: float = 0.0667,
    due: Callable[[], int] | None = None,
    polls_per_task: int = 500,
) -> DataFrame:
    """Stream the answers to polls of screener lists: ``list, poll, polled_at, status, content_type, body``.

    Polls are numbered, and the number reached is the stream's offset, kept in the query's checkpoint: a
    restarted query goes on with the next number. On a live service, numbers follow the clock, one per
    ``interval`` seconds; polls missed since the last batch can't be made up for, so only the newest is made. A
    service that can answer for the past says with ``due`` how many polls there are so far, and all are made,
    by tasks of up to ``polls_per_task`` polls. ``pause`` is the wait after each answer, in seconds.
    """
    ship_package(spark)

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            # Spark may ask for the latest offset first, just before the clock reaches the next number.
            return {"polls": 0 if due else int(time.time() / interval) - 2}

        def latestOffset(self) -> dict:
            return {"polls": due() if due else int(time.time() / interval)}

        def partitions(self, start: dict, end: dict) -> list[InputPartition]:
            first, last = start["polls"] + 1, end["polls"]
            if not due:
                first = max(first, last)
            starts = range(first, last + 1, polls_per_task)
            return [_Polls(name, i, min(i + polls_per_task - 1, last)) for i in starts for name in lists]

        def read(self, polls: _Polls) -> Iterator[tuple]:
            for number in range(polls.first, polls.last + 1):
                try:
                    answer = poll(polls.name, number)
                except Exception:  # the next poll may work
                    answer = Answer(None, None)
                if answer is not None:
                    yield polls.name, number, dt.datetime.now(dt.timezone.utc), answer.status, answer.content_type, answer.body
                    time.sleep(pause)

    class ScreenerPolls(DataSource):
        @classmethod
        def name(cls) -> str:
            return "live_screener_polls"

        def schema(self) -> str:
            return "list string, poll long, polled_at timestamp, status int, content_type string, body string"

        def streamReader(self, schema: object) -> DataSourceStreamReader:
            return Reader()

    spark.dataSource.register(ScreenerPolls)
    return spark.readStream.format("live_screener_polls").load()
