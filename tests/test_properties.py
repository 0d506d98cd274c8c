"""Property tests: operators against brute-force Python models on generated rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailflow.operators.dedup import keep_first
from retailflow.operators.keys import upsert

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

keys = st.tuples(st.integers(0, 4), st.integers(0, 3))
rows = st.dictionaries(keys, st.one_of(st.none(), st.text(alphabet="ab ", max_size=3)), max_size=8)


@SETTINGS
@given(target=rows, batch=rows)
def test_upsert_matches_dict_model_and_is_idempotent(spark, target, batch):
    schema = "o int, v int, x string"
    t = spark.createDataFrame([(o, v, x) for (o, v), x in target.items()], schema)
    b = spark.createDataFrame([(o, v, x) for (o, v), x in batch.items()], schema)
    once = upsert(t, b, ["o", "v"])
    twice = upsert(once, b, ["o", "v"])
    expected = sorted((o, v, x) for (o, v), x in {**target, **batch}.items())
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected


@SETTINGS
@given(
    data=st.lists(
        st.tuples(st.integers(0, 2), st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.text("xy", max_size=2))),
        max_size=15,
    )
)
def test_keep_first_matches_sorted_model(spark, data):
    df = spark.createDataFrame(data, "k int, q int, s string")
    got = sorted(map(tuple, keep_first(df, ["k"], [("q", "desc"), ("s", "desc")]).collect()), key=str)

    # Descending with NULLs last: negate numbers and code points (a terminator
    # makes a prefix sort after its extensions); NULL sorts after any value.
    best = {}
    for row in data:
        flipped = tuple(
            (v is None, -v if isinstance(v, int) else tuple(-ord(c) for c in v) + (1,) if v is not None else 0)
            for v in row[1:]
        )
        if row[0] not in best or flipped < best[row[0]][0]:
            best[row[0]] = (flipped, row)
    assert got == sorted((r for _, r in best.values()), key=str)
