"""Approximate stay profiles against exact brute-force answers from DuckDB."""

from __future__ import annotations

from classkit.plans import stay_queries as q
from classkit.plans.stay_sql import LATEST_CTE, _codes
from tests.compare import duck


def test_distinct_codes_within_five_percent(spark, sf001):
    got = {r["list_name"]: r["distinct_estimate"] for r in q.approx_distinct_codes(spark, sf001).collect()}
    for name in ["diag_pri", "diag_sec", "proc_pri", "proc_sec", "ext_causes"]:
        exact = duck(sf001, f"SELECT count(DISTINCT c) FROM (SELECT unnest({_codes(name)}) AS c FROM stays)")[1][0][0]
        assert abs(got[name] - exact) <= 0.05 * exact, (name, got[name], exact)


def test_lab_quantiles_within_rank_error(spark, sf001):
    rows = q.approx_lab_quantiles(spark, sf001).collect()
    assert len(rows) == 15
    for r in rows:
        m = r["measurement"]
        values = duck(sf001, f"WITH {LATEST_CTE.strip()} SELECT {m} FROM latest WHERE {m} IS NOT NULL AND NOT isnan({m})")[1]
        vals = [v[0] for v in values]
        n = len(vals)
        assert r["n"] == n
        v, p = r["value"], r["p"]
        assert v in vals
        assert sum(1 for x in vals if x < v) <= (p + 0.01) * n
        assert sum(1 for x in vals if x <= v) >= (p - 0.01) * n


def test_code_frequencies_bounds(spark, sf001):
    got = {r["code"]: r["est_share"] for r in q.approx_code_frequencies(spark, sf001).collect()}
    counts = duck(sf001, f"WITH {LATEST_CTE.strip()} SELECT c, count(*) FROM (SELECT unnest({_codes('diag_pri')}) AS c "
                         "FROM latest) GROUP BY c")[1]
    total = sum(n for _, n in counts)
    for code, n in counts:
        share = n / total
        if share >= 0.02:
            assert code in got and abs(got[code] - share) <= 0.005
        if share < 0.01:
            assert code not in got
