"""The skew-safe percentile operator equals brute-force interpolated percentiles."""

import random

import numpy as np
import pytest

from deskmetrics.functions.percentiles import exact_percentiles


def brute(values, p):
    return float(np.percentile(np.array(values, dtype=float), p * 100, method="linear"))


def _rows(seed):
    rnd = random.Random(seed)
    rows = []
    # One hot group holding most rows, with repeated values and a long tail.
    for _ in range(30000):
        rows.append(("hot", float(rnd.choice([rnd.random() * 100, 1.0, 2.5, rnd.expovariate(0.01)]))))
    for g in ("a", "b", "c"):
        for _ in range(rnd.randint(1, 40)):
            rows.append((g, float(rnd.randint(-5, 5))))
    rows.append(("single", 7.0))
    rows.append((None, 3.0))
    rows.append((None, 5.0))
    rows.append(("nulls_only", None))
    return rows


def test_matches_brute_force(spark):
    rows = _rows(7)
    df = spark.createDataFrame(rows, "g string, v double")
    got = exact_percentiles(df, ["g"], "v", [0.5, 0.9], ["p50", "p90"]).collect()
    got = {r["g"]: (r["p50"], r["p90"]) for r in got}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert got[g][0] == pytest.approx(brute(values, 0.5), rel=1e-12, abs=1e-12)
        assert got[g][1] == pytest.approx(brute(values, 0.9), rel=1e-12, abs=1e-12)


def test_whole_table(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    got = exact_percentiles(df, [], "v", [0.5, 0.9], ["m", "p"]).collect()[0]
    assert got["m"] == pytest.approx(2.5)
    assert got["p"] == pytest.approx(7.9)


@pytest.mark.parametrize("keys", [[], ["g"]])
def test_plan_pairs_no_rows_without_a_key(spark, keys):
    df = spark.createDataFrame([("a", 1.0)], "g string, v double")
    plan = exact_percentiles(df, keys, "v", [0.5], ["m"])._jdf.queryExecution().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
