"""Verdicts on odd responses, catalog ids and run arguments. All inputs are made up for the test."""

from __future__ import annotations

from tickwell.functions.payloads import with_payload_verdict

BODIES = {
    '{"prices":[[1,2.5],[3,null]]}': (None, [[1.0, 2.5], [3.0, None]]),
    '{"prices":[[1,"5.5"],[3,"x"]]}\n': (None, [[1.0, 5.5], [3.0, None]]),
    '{"prices":[[1,2],[3]]}': ("short_pair", None),
    '{"prices":[[1,2],7]}': ("short_pair", None),
    '{"prices":[[1,2]]} and more': ("no_prices", None),
    '{"prices":[[1,2]]} {"x":1}': ("no_prices", None),
    '{"prices":[[1,2]]} junk }': ("no_prices", None),
    '{"prices":[[1,2]]},{"x":1}': ("no_prices", None),
    '{"prices":[[1,NaN]]}': ("no_prices", None),
    '{"other":1}': ("no_prices", None),
}


def test_response_verdicts(spark):
    rows = with_payload_verdict(spark.createDataFrame([(b, 200) for b in BODIES], "body string, status int")).collect()
    assert {r["body"]: (r["reason"], None if r["reason"] else r["_pairs"]) for r in rows} == BODIES
