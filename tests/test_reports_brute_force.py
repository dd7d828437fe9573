"""Jobs without DuckDB SQL, checked against small brute-force versions in Python."""

from __future__ import annotations

import json
import math
import os
import re
import unicodedata
import urllib.parse

import duckdb
import pytest
from pyspark.sql import functions as F

from tickwell.plans import loads, runs
from tickwell.sources.fetch import fetch_histories

from .conftest import data_root

LIST_RE = re.compile(r"""\[\s*(?:(?:'[^']*'|"[^"]*")(?:\s*,\s*(?:'[^']*'|"[^"]*"))*)?\s*\]""")


def _table(data_dir, name):
    con = duckdb.connect()
    return con.sql(f"SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')").fetchall(), [
        d[0] for d in con.sql(f"DESCRIBE SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')").fetchall()
    ]


def _dicts(data_dir, name):
    rows, cols = _table(data_dir, name)
    return [dict(zip(cols, r)) for r in rows]


def _entries(text):
    if text is None or not LIST_RE.fullmatch(text):
        return None
    return [m[1:-1] for m in re.findall(r"""'[^']*'|"[^"]*\"""", text)]


def _run_date(text):
    import datetime as dt

    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text or ""):
        return None
    try:
        return dt.date(*(int(p) for p in text.split("-")))
    except ValueError:
        return None


def _good(status, body):
    if status != 200:
        return "status"
    try:
        parsed = json.loads(body)
    except ValueError:
        return "no_prices"
    if not isinstance(parsed, dict) or not isinstance(parsed.get("prices"), list):
        return "no_prices"
    if any(not isinstance(p, list) or len(p) < 2 for p in parsed["prices"]):
        return "short_pair"
    return None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(data_root(), request.param)


def test_parse_coin_list(spark, data_dir):
    want = sorted(
        (r["run_id"], i + 1, c) for r in _dicts(data_dir, "load_runs") for i, c in enumerate(_entries(r["coin_list"]) or [])
    )
    got = sorted(tuple(r) for r in runs.parse_coin_list(spark, data_dir).collect())
    assert got == want


def test_build_requests(spark, data_dir):
    want = []
    for r in _dicts(data_dir, "load_runs"):
        day, coins = _run_date(r["mydate"]), _entries(r["coin_list"])
        if day is None or coins is None:
            continue
        epoch = (day.toordinal() - 719163) * 86400
        for coin in coins:
            path = "coins/" + urllib.parse.quote(coin, safe="-_.~") + "/market_chart/range"
            want.append((r["run_id"], coin, path, "USD", epoch - 2 * 86400, epoch + 86400))
    got = sorted(tuple(r) for r in runs.build_requests(spark, data_dir).collect())
    assert got == sorted(want)


def test_payload_rejects_and_final_attempts(spark, data_dir):
    payloads = _dicts(data_dir, "price_payloads")
    want = sorted(
        (p["payload_id"], p["run_id"], p["coin_id"], p["status"], _good(p["status"], p["body"]))
        for p in payloads
        if _good(p["status"], p["body"])
    )
    got = sorted(tuple(r) for r in loads.payload_rejects(spark, data_dir).collect())
    assert got == want
    requests = {}
    for p in payloads:
        requests.setdefault((p["run_id"], p["coin_id"]), {})[p["payload_id"]] = p
    want_final = []
    for (run_id, coin_id), attempts in requests.items():
        last = max(attempts.values(), key=lambda p: (p["fetched_at"], p["payload_id"]))
        ok = _good(last["status"], last["body"]) is None
        want_final.append((run_id, coin_id, len(attempts), last["payload_id"], last["status"], ok))
    got_final = sorted(tuple(r) for r in loads.payload_retry_dedup(spark, data_dir).collect())
    assert got_final == sorted(want_final)


def test_run_validation_and_delivery(spark, data_dir):
    pages = _dicts(data_dir, "catalog_pages")
    known = set()
    for page in pages:
        if page["status"] == 200 and page["body"].lstrip().startswith("["):
            known |= {e.get("id") for e in json.loads(page["body"]) if isinstance(e, dict) and e.get("id") is not None}
    report = {r.run_id: r for r in runs.run_validation(spark, data_dir).collect()}
    delivery = {r.run_id: r for r in runs.run_delivery_report(spark, data_dir).collect()}
    bronze = _dicts(data_dir, "bronze_ticks")
    payloads = _dicts(data_dir, "price_payloads")
    for run in _dicts(data_dir, "load_runs"):
        coins = _entries(run["coin_list"])
        got = report[run["run_id"]]
        date_ok, list_ok = _run_date(run["mydate"]) is not None, coins is not None
        entries = len(coins or [])
        status = "bad_date" if not date_ok else "bad_list" if not list_ok else "empty" if entries == 0 else "ok"
        assert (got.date_ok, got.list_ok, got.entries, got.distinct_entries, got.status) == (
            date_ok, list_ok, entries, len(set(coins or [])), status
        )
        assert got.unknown == len({c for c in coins or [] if c not in known})
        d = delivery[run["run_id"]]
        mine = [b for b in bronze if b["run_id"] == run["run_id"]]
        good = {p["payload_id"] for p in payloads if p["run_id"] == run["run_id"] and _good(p["status"], p["body"]) is None}
        bad = {p["payload_id"] for p in payloads if p["run_id"] == run["run_id"] and _good(p["status"], p["body"]) is not None}
        assert (d.requested, d.landed_coins, d.landed_rows, d.good_payloads, d.rejected_payloads) == (
            len(set(coins or [])), len({b["coin_id"] for b in mine}), len(mine), len(good), len(bad)
        )


def _catalog_latest(data_dir):
    pages = _dicts(data_dir, "catalog_pages")
    latest = max(p["snapshot_id"] for p in pages if p["status"] == 200)
    entries = {}
    for page in pages:
        if page["status"] != 200 or page["snapshot_id"] != latest or not page["body"].lstrip().startswith("["):
            continue
        for e in json.loads(page["body"]):
            if isinstance(e, dict) and isinstance(e.get("id"), str):
                entries[e["id"]] = e.get("name")
    return entries


def _norm(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower() or None


def test_fetch_runs_every_request_once(spark, data_dir):
    # A stand-in fetcher made up for the test: it answers every request with an empty history.
    def fetcher(request):
        return 200, json.dumps({"prices": [], "echo": request["path"]})

    requested = runs.build_requests(spark, data_dir)
    fetched = fetch_histories(requested, fetcher, parallelism=4)
    assert fetched.count() == requested.count()
    assert fetched.where("status = 200").count() == requested.count()


def test_fetcher_sees_every_column_of_a_request(spark, data_dir):
    # The answers are made up for the test.
    requested = runs.build_requests(spark, data_dir).withColumn("answer", F.concat("coin_id", F.lit(" "), "run_id"))
    fetched = fetch_histories(requested, lambda request: (200, request["answer"]), parallelism=4)
    assert "answer" not in fetched.columns
    assert fetched.where(F.col("body") == F.concat("coin_id", F.lit(" "), "run_id")).count() == requested.count()


def test_http_fetcher_builds_urls_and_retries_rate_limits(monkeypatch):
    import io
    import urllib.error

    from tickwell.sources import fetch

    calls = []

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(request, timeout):
        calls.append((request.full_url, dict(request.header_items())))
        if len(calls) == 1:
            # A rate-limit answer made up for the test.
            raise urllib.error.HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO(b'{"status":{}}'))
        return Response(b'{"prices":[]}')

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setattr(fetch.time, "sleep", lambda s: None)
    # The key below is a placeholder made up for the test.
    fetcher = fetch.HttpFetcher("https://prices.example/api/v3/", api_key="test-key", retries=2)
    request = {"path": "coins/aurelion/market_chart/range", "vs_currency": "USD", "from_s": 1, "to_s": 2}
    assert fetcher(request) == (200, '{"prices":[]}')
    assert calls[0][0] == "https://prices.example/api/v3/coins/aurelion/market_chart/range?vs_currency=USD&from=1&to=2"
    assert len(calls) == 2 and calls[1][1].get("X-api-key") == "test-key"
