"""Tables in parts, and the session store that keeps to the parts a batch touches."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playlog.operators import sessions as S
from playlog.plans.tables import table
from playlog.sources.parts import PartTable
from playlog.sources.session_store import SessionStore
from playlog.sources.storage import has_data_files, list_matching, new_work_dir, passing_stages, stage
from tests.helpers import assert_same_rows

SCHEMA = StructType([StructField("k", LongType()), StructField("v", StringType())])


def rows(spark, *pairs):
    return spark.createDataFrame([*pairs], "k long, v string").withColumn("part", (F.col("k") % 3).cast("string"))


def held(df):
    return sorted((r.k, r.v) for r in df.collect())


def test_replacing_parts(spark):
    t = PartTable(spark, new_work_dir(spark, "test_parts"), SCHEMA)
    assert held(t.read()) == []
    first = t.replace(rows(spark, (0, "a"), (1, "b"), (2, "c"), (3, "d")))
    folders = t.parts()
    second = t.replace(rows(spark, (1, "B"), (4, "e")), ["1"], version="z1")
    assert held(t.read()) == [(0, "a"), (1, "B"), (2, "c"), (3, "d"), (4, "e")]
    assert held(t.read(first)) == [(0, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert held(t.read(only=["1", "7"])) == [(1, "B"), (4, "e")]
    assert t.parts()["0"] == folders["0"] and t.parts()["1"] != folders["1"]
    # A part without rows is gone; a version that exists is not written again.
    t.replace(rows(spark), ["0"], version="z2")
    t.replace(rows(spark, (0, "again")), ["0"], version="z2")
    assert held(t.read()) == [(1, "B"), (2, "c"), (4, "e")]
    t.replace(rows(spark, (5, "f")), ["2"], version="z3", base=second)
    assert held(t.read()) == [(0, "a"), (1, "B"), (3, "d"), (4, "e"), (5, "f")]


def test_cleaning_keeps_what_others_wrote_and_two_versions_use(spark):
    root = new_work_dir(spark, "test_clean")
    PartTable(spark, root, SCHEMA).replace(rows(spark, (0, "a"), (1, "b")), version="a0")
    t = PartTable(spark, root, SCHEMA)
    for n in range(5):
        t.replace(rows(spark, (1, f"b{n}")), ["1"], version=f"b{n}")
        t.clean()
    assert t.versions() == ["a0", "b3", "b4"]
    assert held(t.read("b3")) == [(0, "a"), (1, "b3")] and held(t.read("a0")) == [(0, "a"), (1, "b")]
    assert len(list_matching(spark, root, "part=1/attempt=*")) == 3


def test_passing_stages_leave_nothing(spark):
    with passing_stages(spark):
        staged = stage(spark.range(5))
        folder = staged.inputFiles()[0].rpartition("/")[0]
        assert staged.count() == 5
    assert not has_data_files(spark, folder)


def test_refresh_writes_only_parts_that_change(spark, data_root):
    log = table(spark, f"{data_root}/sf0.001", "now_playing")
    cut = log.agg(F.expr("percentile(unix_timestamp(ts), 0.97)")).first()[0]
    late = F.unix_timestamp("ts") >= cut
    store = SessionStore(spark, new_work_dir(spark, "test_store"))
    store.rebuild(log.where(~late))
    partials, sessions = store.partial_table.parts(), store.session_table.parts()
    refreshed = store.refresh(log, log.where(late))
    assert_same_rows(refreshed, S.sessionize(log).toPandas())
    for before, after in ((partials, store.partial_table.parts()), (sessions, store.session_table.parts())):
        same = [p for p in before if after.get(p) == before[p]]
        assert len(same) > len(before) * 0.7
    # Rows that are there already change nothing, so no session is written.
    before = store.session_table.parts()
    store.refresh(log, log.where(late))
    assert store.session_table.parts() == before
    # One old row among many: its media key's parts alone can change.
    old = log.where("state = 'Playing' AND title IS NOT NULL").orderBy("ts", "device_name", "title").limit(1)
    store.refresh(log.unionByName(old), old)
    assert_same_rows(store.sessions(), S.sessionize(log.unionByName(old)).toPandas())
    changed = {p.split("-")[0] for p, folder in store.session_table.parts().items() if before.get(p) != folder}
    assert len(changed) <= 1


def test_written_rows_count_from_their_commit_on(spark):
    t = PartTable(spark, new_work_dir(spark, "test_written"), SCHEMA)
    t.replace(rows(spark, (0, "a"), (1, "b")))
    folders = t.write(rows(spark, (1, "B"), (4, "e")))
    assert sorted((r.k, r.v, r.part) for r in t.written(folders).collect()) == [(1, "B", "1"), (4, "e", "1")]
    assert held(t.read()) == [(0, "a"), (1, "b")]
    t.commit(folders, ["1"])
    assert held(t.read()) == [(0, "a"), (1, "B"), (4, "e")]


def test_sessions_are_stored_without_a_staged_copy(spark, odd, monkeypatch):
    monkeypatch.setattr("playlog.sources.session_store.stage", lambda df: pytest.fail("a copy was staged"))
    log = table(spark, odd, "now_playing")
    assert_same_rows(SessionStore(spark, new_work_dir(spark, "test_store")).rebuild(log), S.sessionize(log).toPandas())
