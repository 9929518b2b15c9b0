import datetime as dt

from hypothesis import example, given, settings
from hypothesis import strategies as st

from featureflow.operators.sessions import sessions

T0 = dt.datetime(2024, 1, 1)


def brute_force(rows, gap):
    out = []
    for key in {r[0] for r in rows}:
        times = sorted(((r[1], r[2]) for r in rows if r[0] == key and r[1] is not None), key=lambda x: x[0])
        current = None
        for t, a in times:
            if current and t - current["last"] < gap:
                current["last"] = t
                current["n"] += 1
                current["a"] = a if current["a"] is None else (current["a"] + a if a is not None else current["a"])
            else:
                if current:
                    out.append(current)
                current = {"k": key, "first": t, "last": t, "n": 1, "a": a}
        if current:
            out.append(current)
    return sorted((s["k"] or "", s["first"], s["last"] + gap, s["n"], s["a"]) for s in out)


events = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", None]),
        st.one_of(st.none(), st.integers(min_value=0, max_value=60 * 60 * 8)),
        st.one_of(st.none(), st.sampled_from([1.0, 2.5, -4.0])),
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=15, deadline=None)
@given(events)
@example([("b", 0, None), ("b", 0, 1.0)])
def test_sessions_match_a_sequential_scan(spark, rows):
    data = [(k, None if s is None else T0 + dt.timedelta(seconds=s), a) for k, s, a in rows]
    df = spark.createDataFrame(data, "k string, t timestamp, a double")
    got = sessions(df, "k", "t", "a", gap_minutes=30, bucket_hours=1).collect()
    have = sorted((r.k or "", r.session_start, r.session_end, r.order_count, r.amount_sum) for r in got)
    assert have == brute_force(data, dt.timedelta(minutes=30))
