"""Reports from stored sums, and the newest row per device without reading old days."""

import datetime as dt
import pathlib

import pytest

from playlog.operators import ingest as I
from playlog.plans.tables import table
from playlog.sources.log import SnapshotLog
from playlog.sources.storage import new_work_dir
from tests.conftest import snapshots
from tests.helpers import assert_same_rows

AS_OF = dt.date(2024, 5, 20)


def test_latest_rows_of_a_log(spark, odd):
    log = SnapshotLog(spark, new_work_dir(spark, "test_latest"))
    assert log.latest().count() == 0
    rows = table(spark, odd, "now_playing")
    log.append(rows, "a")
    assert_same_rows(log.latest(), I.latest_snapshot(rows).toPandas())


def test_latest_rows_read_only_days_on_which_devices_were_last_seen(spark):
    log = SnapshotLog(spark, new_work_dir(spark, "test_latest"))
    day = 86400
    log.append(snapshots(spark, [{"ts": n * day, "device_name": d, "state": "Playing"} for n in range(6) for d in "AB"]), "a")
    log.append(snapshots(spark, [{"ts": 2 * day, "device_name": "C", "state": "Paused"}]), "b")
    log.newest()
    # Days that must not be read are made unreadable.
    for n in (1, 2, 4, 5):
        for file in pathlib.Path(log.store.removeprefix("file:")).glob(f"day=2024-04-0{n}/*/*.parquet"):
            file.write_bytes(b"unreadable")
    assert {r.device_name: r.ts.day for r in log.latest().collect()} == {"A": 6, "B": 6, "C": 3}
    with pytest.raises(Exception, match="(?i)parquet|checksum"):
        log.read().collect()
