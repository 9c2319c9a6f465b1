"""Properties: split running aggregates equal a brute-force fold for any bucket size."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators import scan

ROWS = st.lists(
    st.tuples(st.sampled_from(["hot", "Hot", " hot", "x", None]),
              st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([-2**31, 2**31 - 1]))),
    min_size=1, max_size=60)


def _brute(data):
    state, out = {}, {}
    for seq, (key, value) in enumerate(data, start=1):
        s = state.setdefault(key, {"n": 0, "sum": None, "min": None, "first": None,
                                   "lo": None, "hi": None})
        s["n"] += 1
        if s["n"] == 1:
            s["first"] = f"t{seq}"
        if value is not None:
            s["sum"] = value if s["sum"] is None else s["sum"] + value
            s["min"] = value if s["min"] is None else min(s["min"], value)
            if s["lo"] is None or value < s["lo"][0]:
                s["lo"] = (value, seq)
            if s["hi"] is None or value > s["hi"][0]:
                s["hi"] = (value, seq)
        out[seq] = (s["n"], s["sum"], s["min"], s["first"],
                    s["lo"][1] if s["lo"] else None, s["hi"][1] if s["hi"] else None)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=ROWS, bucket_rows=st.integers(1, 40))
def test_split_running_aggregates_match_brute_force(spark, data, bucket_rows):
    df = spark.createDataFrame([(i, k, v, f"t{i}") for i, (k, v) in enumerate(data, start=1)],
                               "seq long, key string, value int, tag string")
    out = scan.running(df, ["key"], ["seq"], [
        scan.count("n"), scan.total("value", "s"), scan.minimum("value", "mn"),
        scan.first("tag", "f"), scan.min_by("value", ["seq"], "lo"),
        scan.max_by("value", ["seq"], "hi")], bucket_rows=bucket_rows)
    got = {r.seq: (r.n, r.s, r.mn, r.f, r.lo_seq, r.hi_seq) for r in out.collect()}
    assert got == _brute(data)
