from collections import defaultdict

from playlog.operators.alerts import device_availability
from playlog.operators.sessions import sessionize
from playlog.plans.tables import table


def test_availability_matches_a_walk_over_the_polls(spark, odd):
    outcomes = table(spark, odd, "household_outcomes")
    days, run = defaultdict(lambda: [0, 0, 0]), defaultdict(int)
    for r in sorted(outcomes.where("kind = 'device'").collect(), key=lambda r: (r.ts, not r.ok)):
        device = r.household_id, r.device_name
        run[device] = 0 if r.ok else run[device] + 1
        day = days[(*device, r.ts.date())]
        day[:] = day[0] + 1, day[1] + (not r.ok), max(day[2], run[device])
    got = device_availability(outcomes).collect()
    assert {(r.household_id, r.device_name, r.date): [r.polls, r.failed_polls, r.longest_failure_run] for r in got} == days
    assert len(got) == len(days)
    assert all(abs(r.success_pct - 100 * (r.polls - r.failed_polls) / r.polls) <= 0.00501 for r in got)
    assert [r.success_pct for r in got] == sorted(r.success_pct for r in got)
