import pytest

from playlog.sources import snapshots as store
from playlog.sources.snapshots import append_snapshots, compact_snapshots, read_batch, read_store
from playlog.sources.storage import new_work_dir, write_text_file
from tests.conftest import snapshots


@pytest.fixture
def log(spark):
    path = new_work_dir(spark, "test_compaction")
    for n in range(3):
        append(spark, path, n)
    return path


def append(spark, path, n):
    append_snapshots(snapshots(spark, [{"ts": n, "title": f"t{n}"}, {"ts": 90_000, "title": "repeat"}]), path, f"b{n}")


def titles(df):
    return sorted(r.title for r in df.collect())


def expected(count):
    return sorted([f"t{n}" for n in range(count)] + ["repeat"] * count)


def test_rows_batches_and_reruns_survive_compaction(spark, log):
    compact_snapshots(spark, log)
    assert len(store.live_attempts(spark, log)) == 1
    assert titles(read_store(spark, log)) == expected(3)
    assert titles(read_batch(spark, log, "b1")) == ["repeat", "t1"]
    append(spark, log, 1)
    compact_snapshots(spark, log)
    assert titles(read_store(spark, log)) == expected(3)
    append(spark, log, 3)
    append(spark, log, 4)
    compact_snapshots(spark, log)
    assert len(store.live_attempts(spark, log)) == 2
    assert titles(read_store(spark, log)) == expected(5)


def test_rows_appended_during_a_merge_and_a_failed_merge(spark, log, monkeypatch):
    def fail(spark, path, text):
        if "_batches" in path:
            raise OSError("lost")
        write_text_file(spark, path, text)

    monkeypatch.setattr(store, "write_text_file", fail)
    with pytest.raises(OSError):
        compact_snapshots(spark, log)
    assert titles(read_store(spark, log)) == expected(3)

    def append_first(spark, path, text):
        monkeypatch.undo()
        append(spark, log, 3)
        write_text_file(spark, path, text)

    monkeypatch.setattr(store, "write_text_file", append_first)
    compact_snapshots(spark, log)
    assert titles(read_store(spark, log)) == expected(4)


def test_merges_that_race_count_once(spark, log, monkeypatch):
    before = store.live_attempts(spark, log)
    compact_snapshots(spark, log)
    with monkeypatch.context() as m:
        m.setattr(store, "live_attempts", lambda *_: before)
        compact_snapshots(spark, log)
    assert titles(read_store(spark, log)) == expected(3)
