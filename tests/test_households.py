"""Household operators against plain walks over the rows of the odd tables."""

import datetime as dt
from collections import defaultdict

import pytest

from playlog.operators import households as H
from playlog.operators.sessions import sessionize
from playlog.plans.tables import table

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def log(spark, odd):
    return table(spark, odd, "household_playing").cache()


@pytest.fixture(scope="module")
def sessions(log):
    return H.household_sessions(log).cache()


def test_household_sessions_are_those_of_each_household_alone(log, sessions):
    assert sessions.columns[:3] == ["household_id", "device_name", "title"]
    busiest = [r[0] for r in log.groupBy("household_id").count().orderBy("count", ascending=False).take(3)]
    for household in {*busiest, None}:
        mine = lambda df: df.where(df.household_id.eqNullSafe(household)).drop("household_id")
        assert sorted(map(repr, mine(sessions).collect())) == sorted(map(repr, sessionize(mine(log)).collect()))


def test_double_logged_sessions_match_a_comparison_of_all_pairs(sessions):
    by_music = defaultdict(lambda: ([], []))
    for r in sessions.collect():
        if None not in (r.household_id, r.title, r.artist):
            by_music[r.household_id, r.title, r.artist][r.user_name is None].append(r)
    slack = dt.timedelta(minutes=10)
    expected = [
        (*music, a.user_name, a.device_name, a.session_start, a.watch_time_seconds, d.device_name, d.session_start,
         d.watch_time_seconds)
        for music, (accounts, devices) in by_music.items() for a in accounts for d in devices
        if a.session_start <= d.session_end + slack and d.session_start <= a.session_end + slack
    ]
    got = [tuple(r) for r in H.double_logged_sessions(sessions).collect()]
    assert expected and sorted(map(repr, got)) == sorted(map(repr, expected))


def threshold(row) -> dt.timedelta:
    return dt.timedelta(minutes=45 if row.app == "YouTube TV" else 30 if row.media_type == "Video" else 10)


def uses(rows) -> list[list[dt.datetime]]:
    """Start and end of every stretch that one device is in use."""
    allowed = {}
    for r in rows:
        allowed[r.ts] = min(threshold(r), allowed.get(r.ts, DAY))
    out = []
    for ts in sorted(allowed):
        if out and ts - out[-1][1] <= allowed[ts]:
            out[-1][1] = ts
        else:
            out.append([ts, ts])
    return out


def test_active_hours_match_a_sweep_over_each_day(log):
    devices, days = defaultdict(list), defaultdict(list)
    for r in log.where("state IN ('Playing', 'Paused')").collect():
        devices[r.household_id, r.device_name].append(r)
    for (household, _), rows in devices.items():
        for start, end in uses(rows):
            day = dt.datetime.combine(start.date(), dt.time())
            while day <= end:
                days[household, day.date()].append((max(start, day), min(end, day + DAY)))
                day += DAY
    expected = {}
    for key, parts in days.items():
        total, reached = dt.timedelta(), dt.datetime.min
        for start, end in sorted(parts):
            total += max(dt.timedelta(), end - max(start, reached))
            reached = max(reached, end)
        expected[key] = total / dt.timedelta(hours=1), max(sum(a <= s <= b for a, b in parts) for s, _ in parts)
    got = {(r.household_id, r.date): r for r in H.household_active_hours(log).collect()}
    assert got.keys() == expected.keys()
    for key, (hours, peak) in expected.items():
        assert abs(got[key].active_hours - hours) <= 0.00501 and got[key].peak_devices == peak, key


def test_outages_match_a_walk_over_the_polls(spark, odd):
    outcomes = table(spark, odd, "household_outcomes")
    polls, outages = defaultdict(list), defaultdict(list)
    for r in sorted(outcomes.where("kind = 'device'").collect(), key=lambda r: (r.ts, not r.ok)):
        polls[r.household_id, r.device_name].append(r)
    for (household, device), rows in polls.items():
        run = []
        for r in [*rows, None]:
            if r is not None and not r.ok:
                run.append(r)
                continue
            if len(run) >= 3:
                error = max(((f.ts, f.error) for f in run if f.error is not None), default=(None, None))[1]
                outages[household].append((device, run[0].ts, run[-1].ts, r and r.ts, len(run), error))
            run = []
    expected = [
        (household, *o, len({p[0] for p in found if p[1] <= o[2] and p[2] >= o[1]}), sum(h == household for h, _ in polls))
        for household, found in outages.items() for o in found
    ]
    got = [tuple(r) for r in H.device_outages(outcomes).collect()]
    assert expected and sorted(map(repr, got)) == sorted(map(repr, expected))
