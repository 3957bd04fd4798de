"""Physical plans keep the shape the operators are designed for."""

import re

from playlog.operators import ingest as I
from playlog.operators import quality as Q
from playlog.operators import sessions as S
from playlog.plans.tables import table
from tests.conftest import snapshots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sessionize_shuffles_rows_once_and_pushes_the_state_filter(spark, odd):
    plan = _plan(S.sessionize(table(spark, odd, "now_playing")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # Raw rows by (media key, bucket), then partial sessions by media key; the
    # final rollup reuses the second partitioning.
    assert len(exchanges) == 2
    assert "PushedFilters: [In(state, [Paused,Playing])]" in plan


def test_log_rows_are_summed_up_by_hash_before_anything_is_sorted(spark):
    log = snapshots(spark, [{"ts": s, "device_name": "D", "title": "T", "state": "Playing"} for s in (0, 60)])
    plan = _plan(S.bucket_partials(log))
    # The plan lists the last step first.
    assert re.search(r"Window.*Sort.*HashAggregate.*Exchange", plan, re.DOTALL)
    assert "Sort" not in plan[plan.rindex("HashAggregate"):]


def test_report_reads_only_its_column(spark, odd):
    plan = _plan(Q.media_share(table(spark, odd, "now_playing")))
    assert "ReadSchema: struct<media_type:string>" in plan


def test_newest_row_combines_map_side(spark, odd):
    plan = _plan(I.latest_snapshot(table(spark, odd, "now_playing")))
    assert "partial_max" in plan and "Window" not in plan
