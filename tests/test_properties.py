"""Randomized checks of the keyed operators against plain-Python versions."""

from __future__ import annotations

import datetime as _dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from obsflow.operators import gaps, keyed

T0 = _dt.datetime(2023, 3, 1)
KEYS = st.sampled_from(["A", "B", "b", "A ", None])
ROWS = st.lists(
    st.tuples(KEYS, KEYS, st.integers(0, 5), st.integers(-3, 3)), min_size=0, max_size=25,
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _versions(rows):
    # Distinct message ids; publish times repeat on purpose to exercise ties.
    return [(k1, k2, T0 + _dt.timedelta(minutes=t), f"m{i:03d}", v) for i, (k1, k2, t, v) in enumerate(rows)]


def _newest(rows):
    best = {}
    for k1, k2, pt, mid, v in rows:
        cur = best.get((k1, k2))
        if cur is None or (pt, mid) > (cur[2], cur[3]):
            best[(k1, k2)] = (k1, k2, pt, mid, v)
    return sorted(best.values(), key=repr)


SCHEMA = "k1 string, k2 string, publish_time timestamp, message_id string, v int"


@SETTINGS
@given(ROWS, st.integers(1, 4))
def test_latest_per_key_matches_python(spark, rows, parts):
    data = _versions(rows)
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = sorted((tuple(r) for r in keyed.latest_per_key(df, ["k1", "k2"]).collect()), key=repr)
    assert got == _newest(data)


@SETTINGS
@given(ROWS, ROWS)
def test_upsert_matches_python(spark, target_rows, source_rows):
    target = _versions(target_rows)
    source = _newest(_versions(source_rows))
    got = keyed.upsert(spark.createDataFrame(target, SCHEMA), spark.createDataFrame(source, SCHEMA), ["k1", "k2"])
    source_keys = {(r[0], r[1]) for r in source if r[0] is not None and r[1] is not None}
    want = [r for r in target if (r[0], r[1]) not in source_keys] + source
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted(want, key=repr)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["S1", "S2", "S3"]), st.integers(0, 7)), max_size=20))
def test_gap_ranges_match_python(spark, missing):
    rows = sorted({(T0.date() + _dt.timedelta(days=d), s) for s, d in missing})
    df = spark.createDataFrame(rows, "day_ date, station_id string")
    got = {r["station_id"]: (r["first_day"], r["last_day"], r["missing_days"])
           for r in gaps.gap_ranges(df).collect()}
    want = {}
    for day, s in rows:
        lo, hi, n = want.get(s, (day, day, 0))
        want[s] = (min(lo, day), max(hi, day), n + 1)
    assert got == want
