"""Missing days, changed labels and rising phrases, compared with plain-Python versions of their rules."""

import json
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest

from newsflow.plans import fetch_reports
from newsflow.plans.common import WATCHED_SYMBOLS

DAY = timedelta(days=1)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(tables, name):
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def _result(df):
    return Counter(map(tuple, df.collect()))


def _articles(tables):
    """``day, text`` of the first stored copy of every dated article."""
    first, out = {}, []
    for r in sorted(_rows(tables, "news_docs"), key=lambda r: (r["ingested_at"], r["_id"])):
        if r["id"] is None or first.setdefault(r["id"], r) is r:
            out.append(r)
    day = lambda r: datetime.fromtimestamp(r["datetime"], timezone.utc).date()
    return [(day(r), " ".join(t for t in (r["headline"], r["summary"]) if t is not None)) for r in out if (r["datetime"] or 0) > 0]


def _is_array(text):
    def reject(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject), list)
    except (TypeError, ValueError):
        return False


def _as_date(value):
    return value if isinstance(value, date) else date.fromisoformat(value)


def test_missing_news_ranges(spark, tables):
    covered = set()
    for r in _rows(tables, "news_fetches"):
        if r["status"] == 200 and _is_array(r["body"]):
            day = _as_date(r["date_from"])
            while day <= _as_date(r["date_to"]):
                if r["requested_at"].date() > day:
                    covered.add((r["symbol"], day))
                day += DAY
    for first, last in ((date(2024, 1, 1), date(2024, 1, 31)), (date(2023, 12, 30), date(2024, 1, 12))):
        want = Counter()
        for symbol in (*WATCHED_SYMBOLS, "NOSUCH"):
            start = None
            for n in range((last - first).days + 2):
                day = first + n * DAY
                if day <= last and (symbol, day) not in covered:
                    start = start or day
                elif start:
                    want[symbol, start, day - DAY] += 1
                    start = None
        assert _result(fetch_reports.missing_news_ranges(spark, tables, (*WATCHED_SYMBOLS, "NOSUCH"), first, last)) == want
        assert want["NOSUCH", first, last] == 1
