"""Drift of request fields against a plain computation, and labels of live scores."""

import pytest

from impressa.plans.drift import distribution_drift
from impressa.schema import REQUEST_FIELDS, REQUEST_STRING_FIELDS

SCHEMA = ", ".join(f"{n} {'string' if n in REQUEST_STRING_FIELDS else 'double'}" for n in REQUEST_FIELDS)


def _rows(spark, values):
    # Made-up rows: the same text and number in all fields.
    return spark.createDataFrame([tuple(t if n in REQUEST_STRING_FIELDS else x for n in REQUEST_FIELDS) for t, x in values], SCHEMA)


def test_drift_equals_plain_distances(spark):
    a, b = [("x", 1.0), ("x", 2.0), (None, 2.0), ("y", 5.0)], [("x", 2.0), ("z", 9.0)]
    got = {r.feature: r for r in distribution_drift(_rows(spark, a), _rows(spark, b)).collect()}
    below = lambda rows, x: sum(v <= x for _, v in rows) / len(rows)
    numbers = max(abs(below(a, x) - below(b, x)) for x in (1.0, 2.0, 5.0, 9.0))
    for n in REQUEST_FIELDS:
        assert got[n].drift == pytest.approx(0.5 if n in REQUEST_STRING_FIELDS else numbers)
        assert (got[n].training_rows, got[n].serving_rows) == (4, 2)


def test_equal_and_empty_sides(spark):
    rows = _rows(spark, [("x", 1.0), (None, 3.0), ("y", 3.0)])
    assert {r.drift for r in distribution_drift(rows, rows.unionByName(rows)).collect()} == {0.0}
    empty = distribution_drift(rows, rows.limit(0)).collect()
    assert len(empty) == 9 and {(r.drift, r.training_rows, r.serving_rows) for r in empty} == {(None, 3, 0)}
