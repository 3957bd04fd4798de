import datetime as dt

import pytest
from pyspark.sql import functions as F

from playlog.operators import sessions as S
from playlog.plans.tables import table
from playlog.schemas import MEDIA_KEY
from tests.conftest import at, snapshots
from tests.helpers import assert_same_rows


# (seconds, position, duration, media_type, app) -> (session_id, num_entries, watch, completion)
CASES = {
    "gap equal to threshold": (
        [(0, 10, 200, "Music", "A"), (600, 110, 200, "Music", "A")], [(1, 2, 100, 55.0)]),
    "one microsecond over": (
        [(0, 10, 200, "Music", "A"), (600.000001, 110, 200, "Music", "A")], [(1, 1, 200, 5.0), (2, 1, 200, 55.0)]),
    "video allows thirty minutes": (
        [(0, 0, 3600, "Video", "A"), (1800, 1800, 3600, "Video", "A")], [(1, 2, 1800, 50.0)]),
    "later row widens the gap": (
        [(0, None, None, "Video", "A"), (2700, None, None, "Video", "YouTube TV")], [(1, 2, 2700, None)]),
    "later row narrows the gap": (
        [(0, None, None, "Video", "YouTube TV"), (2700, None, None, "Video", "A")], []),
    "single row takes the duration": ([(0, 2, 200, "Music", "A")], [(1, 1, 200, 1.0)]),
    "one known position": ([(0, None, 200, "Music", "A"), (180, 90, 200, "Music", "A")], []),
    "29 s dropped, 30 s kept, id hole": (
        [(0, 0, 200, "Music", "A"), (60, 29, 200, "Music", "A"), (5000, 0, 200, "Music", "A"),
         (5060, 30, 200, "Music", "A")], [(2, 2, 30, 15.0)]),
    "type change shares an id": (
        [(0, 10, 200, "Unknown", "A"), (60, 70, 200, "Music", "A")], [(1, 1, 200, 5.0), (1, 1, 200, 35.0)]),
    "completion over 100": ([(0, 100, 200, "Music", "A"), (60, 250, 200, "Music", "A")], [(1, 2, 150, 125.0)]),
    "zero duration": ([(0, 0, 0, "Music", "A"), (60, 60, 0, "Music", "A")], [(1, 2, 60, None)]),
    "equal timestamps": ([(0, 0, 200, "Music", "A"), (0, 40, 200, "Music", "A")], [(1, 2, 40, 20.0)]),
}


def _case_rows(rows):
    return [
        {"ts": s, "device_name": "D", "title": "T", "state": "Playing", "position": p, "duration": d,
         "media_type": m, "app": a}
        for s, p, d, m, a in rows
    ]


@pytest.mark.parametrize("name", list(CASES))
@pytest.mark.parametrize("bucket_minutes", [1, 60])
def test_hand_worked_cases(spark, name, bucket_minutes):
    rows, expected = CASES[name]
    out = S.sessionize(snapshots(spark, _case_rows(rows)), bucket_minutes=bucket_minutes)
    got = sorted((r.session_id, r.num_entries, r.watch_time_seconds, r.completion_pct) for r in out.collect())
    assert got == sorted((a, b, float(c), d) for a, b, c, d in expected)


def test_sessions_are_per_media_key(spark):
    rows = [{"ts": i * 60, "device_name": "D", "title": t, "state": "Playing", "position": 10.0 * i,
             "duration": 500.0, "media_type": "Music", "app": "A"} for i, t in enumerate("ABA")]
    out = {r.title: r.num_entries for r in S.sessionize(snapshots(spark, rows), min_watch_seconds=None).collect()}
    assert out == {"A": 2, "B": 1}


def test_latest_non_null_attribute(spark):
    rows = [{"ts": i * 60, "device_name": "D", "title": "T", "state": "Playing", "position": 100.0 * i,
             "duration": 500.0, "media_type": "Music", "app": a} for i, a in enumerate(["X", "Y", None])]
    (row,) = S.sessionize(snapshots(spark, rows)).collect()
    assert row.app == "Y"


def test_null_key_parts_group_together(spark):
    rows = [{"ts": i * 60, "device_name": None, "title": None, "state": "Paused", "position": 30.0 * i}
            for i in range(3)]
    (row,) = S.sessionize(snapshots(spark, rows)).collect()
    assert (row.device_name, row.num_entries, row.watch_time_seconds) == (None, 3, 60.0)


def test_sessions_span_buckets(spark):
    # One row a minute for five hours: one session whatever the bucket width.
    rows = [{"ts": i * 60, "device_name": "D", "title": "Live", "state": "Playing", "media_type": "Video"}
            for i in range(300)]
    for width in (1, 7, 60, 100000):
        (row,) = S.sessionize(snapshots(spark, rows), bucket_minutes=width).collect()
        assert (row.session_id, row.num_entries, row.watch_time_seconds) == (1, 300, 299 * 60.0)


def sessions_by_hand(rows) -> set[tuple]:
    """Walk each media key's rows in time order; keeps sessions of any watch time."""
    minutes = lambda r: 45 if r.app == "YouTube TV" else 30 if r.media_type == "Video" else 10
    keys, out = {}, set()
    for r in rows:
        if r.state in ("Playing", "Paused"):
            keys.setdefault(tuple(r[c] for c in MEDIA_KEY), {}).setdefault(r.ts, []).append(r)
    for key, times in keys.items():
        number, before, found = 0, None, {}
        for ts in sorted(times):
            if before is None or ts - before > dt.timedelta(minutes=min(map(minutes, times[ts]))):
                number += 1
            before = ts
            for r in times[ts]:
                found.setdefault((r.media_type, number), []).append(r)
        for (media_type, number), own in found.items():
            places = [r.position for r in own if r.position is not None]
            lengths = [r.duration for r in own if r.duration is not None]
            start, end = min(r.ts for r in own), max(r.ts for r in own)
            watched = (end - start).total_seconds()
            if len(own) == 1 and lengths:
                watched = lengths[0]
            elif places:
                watched = max(places) - min(places)
            latest = []
            for name in ("app", "user_name", "address", "device_model"):
                known = [(r.ts, r[name]) for r in own if r[name] is not None]
                latest.append(max(known)[1] if known else None)
            out.add((*key, media_type, number, start, end, len(own), max(places, default=None),
                     max(lengths, default=None), round(watched, 6), *latest))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_match_a_walk_over_the_rows(spark, request, folder):
    log = table(spark, request.getfixturevalue(folder), "now_playing")
    expected = sessions_by_hand(log.collect())
    columns = [*MEDIA_KEY, "media_type", "session_id", "session_start", "session_end", "num_entries",
               "max_position_reached", "media_duration", "watch_time_seconds", "app", "user_name", "address",
               "device_model"]
    got = S.session_metrics(log).select(*columns[:-5], F.round("watch_time_seconds", 6), *columns[-4:]).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected
    kept = {e for e in expected if e[-5] >= 30}
    sessions = S.sessionize(log).select(*columns[:-5], F.round("watch_time_seconds", 6), *columns[-4:]).collect()
    assert {tuple(r) for r in sessions} == kept


def test_bucket_width_does_not_change_sessions(spark, odd):
    log = table(spark, odd, "now_playing")
    assert_same_rows(S.sessionize(log, bucket_minutes=7), S.sessionize(log, bucket_minutes=60).toPandas())


def test_entries_sum_to_active_rows(spark, odd):
    log = table(spark, odd, "now_playing")
    total = S.sessionize(log, min_watch_seconds=None).agg(F.sum("num_entries")).first()[0]
    assert total == S.filter_active(log).count()


def test_row_level_stages_agree_with_rollup(spark, odd):
    log = table(spark, odd, "now_playing")
    ids = S.session_ids(log)
    assert ids.count() == S.filter_active(log).count()
    firsts = ids.groupBy(*S.MEDIA_KEY).agg(F.min("session_id").alias("m")).where(F.col("m") != 1)
    assert firsts.count() == 0
    per_session = ids.groupBy(*S.MEDIA_KEY, "media_type", "session_id").count()
    rollup = S.session_rollup(log).select(*S.MEDIA_KEY, "media_type", "session_id", F.col("num_entries"))
    assert_same_rows(per_session, rollup.toPandas())


def test_gap_and_break_columns(spark):
    rows = [{"ts": s, "device_name": "D", "title": "T", "state": "Playing", "media_type": "Music", "app": "A"}
            for s in (0, 600, 1201)]
    out = sorted(S.session_breaks(snapshots(spark, rows), bucket_minutes=5).collect(), key=lambda r: r.ts)
    assert [r.prev_ts for r in out] == [None, at(0), at(600)]
    assert [r.gap_minutes for r in out] == [None, 10.0, 601 / 60]
    assert [r.is_new_session for r in out] == [1, 0, 1]
    assert [r.threshold_minutes for r in out] == [10, 10, 10]


def test_refresh_merges_and_renumbers(spark):
    from playlog.sources.session_store import SessionStore
    from playlog.sources.storage import new_work_dir

    def row(s, title="T"):
        return {"ts": s, "device_name": "D", "title": title, "state": "Playing", "position": float(s),
                "duration": 9000.0, "media_type": "Music", "app": "A"}

    old = snapshots(spark, [row(0), row(60), row(1200), row(1260), row(4000, "U"), row(4100, "U")])
    store = SessionStore(spark, new_work_dir(spark, "test_refresh"))
    before = store.rebuild(old)
    assert sorted((r.title, r.session_id) for r in before.collect()) == [("T", 1), ("T", 2), ("U", 1)]
    late = snapshots(spark, [row(600)])
    after = store.refresh(old.unionByName(late), late)
    assert sorted((r.title, r.session_id, r.num_entries) for r in after.collect()) == [("T", 1, 5), ("U", 1, 2)]
    assert_same_rows(after, S.sessionize(old.unionByName(late)).toPandas())


def test_breaks_next_to_bins_and_before_1970(spark):
    # Gaps of just over and exactly the threshold, within and across stretches of ten minutes.
    times = [-601, 0, 599, 600, 1200, 1800.000001, 2400.000001, 3000.000002]
    for start in (0, 301, -(at(0) - dt.datetime(1970, 1, 1)).total_seconds()):
        rows = [{"ts": start + s, "device_name": "D", "title": "T", "state": "Playing", "app": "A"} for s in times]
        for width in (7, 60):
            found = S.session_metrics(snapshots(spark, rows), bucket_minutes=width).collect()
            assert sorted((r.session_id, r.num_entries) for r in found) == [(1, 1), (2, 4), (3, 2), (4, 1)]


def test_metrics_from_rollup_equal_session_metrics(spark, odd):
    log = table(spark, odd, "now_playing")
    assert_same_rows(S.metrics_from_rollup(S.session_rollup(log)), S.session_metrics(log).toPandas())


def test_sessions_do_not_depend_on_row_order_or_partitions(spark, odd):
    log = table(spark, odd, "now_playing")
    expected = S.sessionize(log).toPandas()
    shuffled = log.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        assert_same_rows(S.sessionize(shuffled), expected)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
