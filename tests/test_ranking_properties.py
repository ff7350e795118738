"""Property test: running totals equal a brute-force count for any data."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from impressa.operators.ranking import count_beyond

values = st.sampled_from([-2.0, -0.5, 0.0, 0.0, 0.0, 1 / 3, 0.25, 0.5, 1.0, 7.5])
rows = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), values, st.integers(0, 5)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, descending=st.booleans())
def test_count_beyond_is_exact(spark, data, descending):
    df = spark.createDataFrame([(i, p, v, w) for i, (p, v, w) in enumerate(data)], "id int, part string, v double, w long")
    ranked = count_beyond(df, "v", weight="w", partition_by=["part"], descending=descending)
    got = {r.id: r.beyond for r in ranked.collect()}
    assert len(got) == len(data)
    for i, (p, v, _) in enumerate(data):
        want = sum(w for q, u, w in data if q == p and ((u > v) if descending else (u < v)))
        assert got[i] == want
