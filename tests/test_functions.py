"""Column functions: dates, payload verdicts, coin lists, request paths, names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tickwell.functions.dates import (
    epoch_seconds_of_date,
    lookback_range,
    millis_of_date_text,
    parse_run_date,
    utc_date_of_millis,
)
from tickwell.functions.names import normalize_text, normalized_name
from tickwell.functions.payloads import with_payload_verdict
from tickwell.functions.requests import history_path


def test_run_dates_parse_unpadded_and_reject_bad_text(spark):
    texts = ["2024-06-01", "2024-6-1", "2024-13-01", "2024-02-30", "", "01/06/2024", "yesterday", " 2024-06-01", "2024-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "mydate string")
    got = {
        r.mydate: r.epoch_s
        for r in df.select("mydate", epoch_seconds_of_date(parse_run_date(F.col("mydate"))).alias("epoch_s")).collect()
    }
    assert got["2024-06-01"] == 1717200000
    assert got["2024-6-1"] == 1717200000
    assert got["2024-02-29"] == 1709164800
    for bad in ["2024-13-01", "2024-02-30", "", "01/06/2024", "yesterday", " 2024-06-01"]:
        assert got[bad] is None


def test_utc_date_ignores_the_session_zone(spark):
    # The test session runs in America/Los_Angeles on purpose.
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    df = spark.createDataFrame([(1717200000000,), (1717199999999,), (-1,)], "ts_ms bigint")
    got = [r[0] for r in df.select(utc_date_of_millis(F.col("ts_ms"))).collect()]
    assert got == [dt.date(2024, 6, 1), dt.date(2024, 5, 31), dt.date(1969, 12, 31)]


def test_lookback_range_counts_leap_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d date")
    start, end = lookback_range(F.col("d"))
    row = df.select(start.alias("a"), end.alias("b")).first()
    assert (row.a, row.b) == (dt.date(2024, 2, 28), dt.date(2024, 3, 2))


def test_parameter_dates_fail_loudly():
    assert millis_of_date_text("2024-6-1") == 1717200000000
    with pytest.raises(ValueError):
        millis_of_date_text("2024-13-01")
    with pytest.raises(ValueError):
        millis_of_date_text("June 1")


def test_payload_verdicts(spark):
    # Response bodies made up for the test, covering each verdict.
    cases = [
        (200, '{"prices":[[1717200000123,100],[1717203600000,1.5e-7],[1717207200000,null]],"x":1}', None, 3),
        (200, '{\n  "market_caps": [],\n  "prices": [[1717200000123, 2]]\n}', None, 1),
        (200, '{"prices":[]}', None, 0),
        (200, '{"error":"x"}', "no_prices", 0),
        (200, "<html>bad gateway</html>", "no_prices", 0),
        (200, '{"prices":"abc"}', "no_prices", 0),
        (200, '[{"prices":[[1,2]]}]', "no_prices", 0),
        (200, '{"prices":[[1717200000123]]}', "short_pair", 0),
        (200, '{"prices":[5,[1,2]]}', "short_pair", 0),
        (200, '{"prices":[null,[1,2]]}', "short_pair", 0),
        (429, '{"status":{"error_code":429}}', "status", 0),
        (404, '{"prices":[[1,2]]}', "status", 0),
    ]
    df = spark.createDataFrame([(i, s, b) for i, (s, b, _, _) in enumerate(cases)], "i int, status int, body string")
    judged = with_payload_verdict(df).select("i", "reason", F.coalesce(F.size("_pairs"), F.lit(0)).alias("n")).collect()
    got = {r.i: (r.reason, r.n if r.reason is None else 0) for r in judged}
    for i, (_, _, reason, pairs) in enumerate(cases):
        assert got[i] == (reason, pairs), cases[i]


def test_history_paths_percent_encode(spark):
    df = spark.createDataFrame([("aurelion",), ("a b*c~d/é",)], "c string")
    got = [r[0] for r in df.select(history_path(F.col("c"))).collect()]
    assert got == ["coins/aurelion/market_chart/range", "coins/a%20b%2Ac~d%2F%C3%A9/market_chart/range"]


def test_name_normalisation(spark):
    decomposed = "Aurélion"
    assert normalize_text(" Aurélion ") == normalize_text(decomposed.upper()) == "aurélion"
    assert normalize_text("   ") is None
    df = spark.createDataFrame([(decomposed,), (None,)], "n string")
    assert [r[0] for r in df.select(normalized_name(F.col("n"))).collect()] == ["aurélion", None]
