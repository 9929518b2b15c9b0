import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from featureflow import Feature, Op
from featureflow.operators.offline import offline_features

START, AS_OF = dt.date(2024, 3, 1), dt.date(2024, 3, 10)
FEATURES = [
    Feature("s3", "v", Op.SUM, 3),
    Feature("a3", "v", Op.AVG, 3),
    Feature("m7", "v", Op.MIN, 7),
    Feature("x1", "v", Op.MAX, 1),
    Feature("all", "v", Op.SUM),
]

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=-2, max_value=14)),
        st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.25, 10.0])),
        st.integers(min_value=0, max_value=86399),
    ),
    min_size=1,
    max_size=30,
)


def expected(data, zero_fill):
    out = {}
    for key, day, v, _ in data:
        if day is None:
            continue
        d = START + dt.timedelta(days=day)
        if not (START < d <= AS_OF):
            continue
        out.setdefault(key, []).append((d, v))
    result = {}
    for key, items in out.items():
        def period(n):
            vals = []
            for d, v in items:
                inside = d >= AS_OF - dt.timedelta(days=n - 1)
                if inside and v is not None:
                    vals.append(v)
                elif not inside and zero_fill:
                    vals.append(0.0)
            return vals

        s3, m7, x1 = period(3), period(7), period(1)
        everything = [v for _, v in items if v is not None]
        result[key] = {
            "s3": sum(s3) if s3 else 0.0,
            "a3": sum(s3) / len(s3) if s3 else None,
            "m7": min(m7) if m7 else None,
            "x1": max(x1) if x1 else None,
            "all": sum(everything) if everything else None,
        }
    return result


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=20, deadline=None)
@given(rows, st.booleans())
def test_features_match_a_direct_computation(spark, data, zero_fill):
    frame = [
        (k, None if d is None else dt.datetime.combine(START, dt.time()) + dt.timedelta(days=d, seconds=s), v)
        for k, d, v, s in data
    ]
    df = spark.createDataFrame(frame, "k string, t timestamp, v double")
    got = {r.k: r.asDict() for r in offline_features(df, "k", "t", START, AS_OF, FEATURES, zero_fill=zero_fill).collect()}
    want = expected(data, zero_fill)
    assert set(got) == set(want)
    for key, values in want.items():
        for name, value in values.items():
            assert close(got[key][name], value), (key, name, got[key][name], value)
