import datetime as dt

import pytest

from playlog.operators import alerts as A
from playlog.plans.tables import table
from playlog.schemas import POLL_OUTCOME_SCHEMA

T0 = dt.datetime(2024, 4, 1, 8, 0)


def _outcomes(spark, failures, successes=(), undelivered=(), device="Room 1"):
    rows = [(T0 + dt.timedelta(minutes=m), device, "device", False, "boom", False if m in undelivered else None)
            for m in failures]
    rows += [(T0 + dt.timedelta(minutes=m), device, "device", True, None, None) for m in successes]
    return spark.createDataFrame(rows, POLL_OUTCOME_SCHEMA)


@pytest.mark.parametrize(
    "failures, successes, undelivered, expected",
    [
        ([0, 3, 9, 12], [6], [], []),
        ([0, 3, 6, 9, 65, 66], [], [], [(6, 3, True), (66, 6, True)]),
        ([0, 3, 6, 12, 15, 18, 70], [9], [], [(6, 3, True), (70, 4, True)]),
        ([0, 3, 6, 9, 12], [], [6], [(6, 3, False), (9, 4, True)]),
    ],
)
def test_cooldown_cases(spark, failures, successes, undelivered, expected):
    out = A.device_alerts(_outcomes(spark, failures, successes, undelivered)).collect()
    got = sorted((int((r.ts - T0).total_seconds() // 60), r.consecutive_failures, r.delivered) for r in out)
    assert got == expected
    assert all(r.subject == "Device Error: Room 1" for r in out)


def test_success_then_failure_at_same_time_restarts_at_one(spark):
    rows = [(T0, "R", "device", False, "e", None), (T0 + dt.timedelta(minutes=1), "R", "device", True, None, None),
            (T0 + dt.timedelta(minutes=1), "R", "device", False, "e", None)]
    out = A.failure_streaks(spark.createDataFrame(rows, POLL_OUTCOME_SCHEMA)).collect()
    assert sorted((r.ts, r.ok, r.consecutive_failures) for r in out)[1:] == [
        (T0 + dt.timedelta(minutes=1), False, 1), (T0 + dt.timedelta(minutes=1), True, 0)]


def test_script_failures_alert_at_once(spark):
    rows = [(T0, "backup.sh", "script", False, "trace", None), (T0, "x", None, False, "e", None)]
    (row,) = A.device_alerts(spark.createDataFrame(rows, POLL_OUTCOME_SCHEMA)).collect()
    assert (row.subject, row.consecutive_failures, row.delivered) == ("Script Error: backup.sh", None, True)


def _brute_force(pdf, threshold=3, cooldown=dt.timedelta(minutes=60)):
    """Poll-by-poll statement of streaks and alerts, in the documented order."""
    pdf = pdf[pdf.kind == "device"].copy()
    pdf["_nok"] = ~pdf.ok.astype(bool)
    pdf["_e"] = pdf.error.fillna("")
    pdf["_en"] = pdf.error.notna()
    pdf["_d"] = pdf.delivered.map(lambda v: 0 if v is None or v != v else (2 if v else 1))
    pdf = pdf.sort_values(["device_name", "ts", "_nok", "_en", "_e", "_d"], kind="stable")
    streaks, alerts, state = [], [], {}
    for r in pdf.itertuples():
        streak, last = state.get(r.device_name, (0, None))
        streak = 0 if r.ok else streak + 1
        if not r.ok and streak >= threshold and (last is None or r.ts - last >= cooldown):
            delivered = True if r.delivered is None or r.delivered != r.delivered else bool(r.delivered)
            alerts.append((r.device_name, r.ts.to_pydatetime(), streak, delivered))
            if delivered:
                last = r.ts
        state[r.device_name] = (streak, last)
        streaks.append((r.device_name, r.ts.to_pydatetime(), bool(r.ok), streak))
    return sorted(streaks), sorted(alerts), state


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_streaks_and_alerts_match_brute_force(spark, request, folder):
    outcomes = table(spark, request.getfixturevalue(folder), "poll_outcomes")
    streaks, alerts, state = _brute_force(outcomes.toPandas())
    got_streaks = sorted(tuple(r) for r in A.failure_streaks(outcomes).select(
        "device_name", "ts", "ok", "consecutive_failures").collect())
    assert got_streaks == streaks
    got_alerts = sorted(
        (r.device_name, r.ts, r.consecutive_failures, r.delivered)
        for r in A.device_alerts(outcomes).where("consecutive_failures is not null").collect())
    assert got_alerts == alerts
    saved = {r.device_name: (r.consecutive_failures, r.last_notified) for r in A.alert_state(outcomes).collect()}
    assert saved == {k: (s, last.to_pydatetime() if last is not None else None) for k, (s, last) in state.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_failure_streaks_match_sql_statement(spark, request, folder):
    from tests.helpers import assert_same_rows, duck

    data_dir = request.getfixturevalue(folder)
    expected = duck(data_dir, ["poll_outcomes"]).execute(A.FAILURE_STREAKS_SQL).df()
    got = A.failure_streaks(table(spark, data_dir, "poll_outcomes")).select(
        "device_name", "ts", "ok", "consecutive_failures")
    assert_same_rows(got, expected, got.columns)


def test_long_failure_burst_matches_brute_force(spark):
    # A device failing for 40 hours: polls every 7 minutes, a success every 97
    # minutes, and every fifth alert mail failing; made up for the test.
    rows = []
    for m in range(0, 40 * 60, 7):
        ok = m % 97 < 7
        rows.append((T0 + dt.timedelta(minutes=m), "Room 9", "device", ok, None if ok else "timeout",
                     None if ok else (False if m % 5 == 0 else None)))
    outcomes = spark.createDataFrame(rows, POLL_OUTCOME_SCHEMA)
    _, alerts, _ = _brute_force(outcomes.toPandas())
    got = sorted((r.device_name, r.ts, r.consecutive_failures, r.delivered) for r in A.device_alerts(outcomes).collect())
    assert got == alerts and len(alerts) > 30


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_alerts_and_state_match_sql_statement(spark, request, folder):
    from tests.helpers import assert_same_rows, duck

    data_dir = request.getfixturevalue(folder)
    outcomes = table(spark, data_dir, "poll_outcomes")
    con = duck(data_dir, ["poll_outcomes"])
    assert_same_rows(A.device_alerts(outcomes), con.execute(A.DEVICE_ALERTS_SQL).df(), A.ALERT_COLUMNS)
    assert_same_rows(A.alert_state(outcomes), con.execute(A.ALERT_STATE_SQL).df(),
                     ["device_name", "consecutive_failures", "last_notified"])
