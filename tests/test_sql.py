"""Jobs whose result plain SQL states, checked against the same SQL run by DuckDB."""

from __future__ import annotations

import glob
import os

import duckdb
import pytest

from peerscreen import jobs
from peerscreen.jobs import CAP_UNIVERSE_SQL
from peerscreen.plans.runs_summary import RUN_HISTORY_SUMMARY_SQL
from peerscreen.plans.screens import SCREEN_SPECS_CHECK_SQL
from peerscreen.sources.listing import (
    CONFORM_LISTING_SQL,
    LISTING_FILE_CHECK_SQL,
    REPEATED_LISTING_TICKERS_SQL,
    SCAN_LISTING_CSV_SQL,
)
from peerscreen.sources.provider import LOOKUP_ERROR_SUMMARY_SQL
from peerscreen.sources.snapshot import SNAPSHOT_MISSES_SQL, UNLISTED_SNAPSHOT_TICKERS_SQL
from tests.compare import assert_same_rows

FOLDERS = ["small", "medium", "odd"]

CASES = [
    (jobs.run_history_summary, RUN_HISTORY_SUMMARY_SQL),
    (jobs.screen_specs_check, SCREEN_SPECS_CHECK_SQL),
    (jobs.lookup_error_summary, LOOKUP_ERROR_SUMMARY_SQL),
    (jobs.scan_listing_csv, SCAN_LISTING_CSV_SQL),
    (jobs.conform_listing, CONFORM_LISTING_SQL),
    (jobs.cap_universe, CAP_UNIVERSE_SQL),
    (jobs.listing_file_check, LISTING_FILE_CHECK_SQL),
    (jobs.repeated_listing_tickers, REPEATED_LISTING_TICKERS_SQL),
    (jobs.snapshot_misses, SNAPSHOT_MISSES_SQL),
    (jobs.unlisted_snapshot_tickers, UNLISTED_SNAPSHOT_TICKERS_SQL),
]


@pytest.fixture(params=FOLDERS)
def folder(request):
    return request.getfixturevalue(request.param)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for path in glob.glob(os.path.join(folder, "*", "")):
        name = os.path.basename(path.rstrip("/"))
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}**/*.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    actual = job(spark, folder)
    con = duck(folder)
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = [dict(zip(columns, row)) for row in result.fetchall()]
    assert columns == actual.columns
    assert_same_rows(actual.collect(), expected, columns)
