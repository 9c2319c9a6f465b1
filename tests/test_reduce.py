"""Running fold with a caller's associative function, against a plain Python fold."""

import pytest

from clickflow.operators.reduce import running_reduce


def _expected(data, fn):
    acc, out = {}, {}
    for seq, key, value in sorted(data, key=lambda r: r[0]):
        if value is not None:
            acc[key] = fn(acc[key], value) if key in acc else value
        out[seq] = acc.get(key)
    return out


@pytest.mark.parametrize("bucket_rows", [10**9, 23])
def test_concatenation_keeps_arrival_order(spark, bucket_rows):
    # Concatenation is associative but not commutative, so any reordering shows.
    data = [(i, ["hot", "hot", "hot", "b", None][i % 5], None if i % 13 == 0 else f"{i};")
            for i in range(1, 300)]
    df = spark.createDataFrame(data, "seq long, key string, v string")
    out = running_reduce(df, ["key"], ["seq"], "v", lambda a, b: a + b, "acc",
                         bucket_rows=bucket_rows)
    got = {r.seq: r.acc for r in out.collect()}
    assert got == _expected(data, lambda a, b: a + b)


def test_clicks_per_user_as_a_fold_of_ones(spark):
    users = ["Mary", "Bob", "Alice", "Alice", "Bob", "Alice", "Bob", "Bob", "Bob"]
    df = spark.createDataFrame([(i + 1, u, 1) for i, u in enumerate(users)],
                               "seq long, user string, one int")
    out = running_reduce(df, ["user"], ["seq"], "one", lambda a, b: a + b, "n", bucket_rows=2)
    assert [r.n for r in out.orderBy("seq").collect()] == [1, 1, 1, 2, 2, 3, 3, 4, 5]
