"""Streaming jobs.

Each job reads landed tables as file streams with declared schemas, keeps its
state and progress below its output folder and appends to a sink, so a restart
neither loses nor repeats output. What a micro-batch stages on its way is removed
with it, and so are states that no restart can need. ``run_until_caught_up`` drives a
query with an ``availableNow`` trigger and returns when it has read
everything that is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playlog.operators import alerts as A
from playlog.operators import ingest as I
from playlog.operators.alerts import DEFAULT_COOLDOWN_MINUTES, DEFAULT_THRESHOLD
from playlog.operators.report_sums import watch_time_by_device
from playlog.schemas import (
    ACCOUNT_POLL_SCHEMA,
    ALERT_SCHEMA,
    DEVICE_POLL_SCHEMA,
    POLL_OUTCOME_SCHEMA,
    SESSION_SCHEMA,
    SNAPSHOT_COLUMNS,
    SNAPSHOT_SCHEMA,
)
from playlog.sources.session_store import SessionStore
from playlog.sources.snapshots import (
    append_batch,
    append_snapshots,
    conform,
    read_batch,
    read_batches,
    read_store,
)
from playlog.sources.storage import passing_stages, stage
from playlog.streaming import failures as FS
from playlog.streaming import pauses as PS
from playlog.streaming.state import DeviceState


def stream_source(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: the folder itself, or a glob naming exactly one file."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(stream_source(spark, path))


def run_until_caught_up(writer) -> None:
    """Start a stream writer with an ``availableNow`` trigger and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_stream_ingest(
    spark: SparkSession,
    device_polls: str,
    account_polls: str,
    devices: DataFrame,
    log_rows: DataFrame,
    out: str,
    max_files: int | None = None,
) -> DataFrame:
    """Continuous poll ingest into a log segment at ``out/log``; returns that segment.

    Every micro-batch runs the operators of batch ingest, with the state that
    the batch before it left (:mod:`playlog.streaming.pauses`). Its rows and its
    state are committed under its number, so a batch that is replayed after a
    restart starts from the same state and adds nothing twice.
    """
    segment = f"{out}/log"
    first = PS.first_state(log_rows)
    state = DeviceState(spark, f"{out}/state", first.schema)
    if not state.table.versions():
        state.save(first, -1)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        with passing_stages(spark):
            rows = stage(batch)
            parts = state.parts_of(rows)
            kept, after = PS.suppress_batch(rows, state.after(batch_id - 1, parts))
            append_snapshots(kept, segment, str(batch_id))
            state.save(after, batch_id, parts)

    device = I.device_rows(read_stream(spark, device_polls, DEVICE_POLL_SCHEMA, max_files), devices)
    account = I.account_rows(read_stream(spark, account_polls, ACCOUNT_POLL_SCHEMA, max_files))
    merged = device.withColumn("_device", F.lit(True)).unionByName(account.withColumn("_device", F.lit(False)))
    run_until_caught_up(
        merged.writeStream.foreachBatch(ingest).option("checkpointLocation", f"{out}/checkpoint")
    )
    return conform(read_store(spark, segment))


def device_alert_stream(
    spark: SparkSession,
    outcomes: str,
    out: str,
    threshold: int = DEFAULT_THRESHOLD,
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
    max_files: int | None = None,
) -> DataFrame:
    """Continuous alert decisions appended to ``out/alerts``; returns the alert table.

    Every micro-batch runs the batch operators with the state that the batch
    before it left (:mod:`playlog.streaming.failures`); alerts and state are
    committed under its number.
    """

    state = failure_state(spark, out)

    def decide(batch: DataFrame, batch_id: int) -> None:
        with passing_stages(spark):
            rows = stage(batch)
            parts = state.parts_of(rows)
            before = state.after(batch_id - 1, parts)
            streaks = stage(FS.continued_streaks(rows, before))
            in_time = FS.without_late_scripts(rows, before)
            alerts = stage(A.device_alerts(in_time, threshold, cooldown_minutes, streaks, before))
            append_batch(alerts, f"{out}/alerts", str(batch_id))
            state.save(FS.next_state(before, streaks, alerts, in_time), batch_id, parts)

    run_until_caught_up(
        read_stream(spark, outcomes, POLL_OUTCOME_SCHEMA, max_files)
        .writeStream.foreachBatch(decide)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return read_batches(spark, f"{out}/alerts", StructType([*ALERT_SCHEMA.fields, StructField("batch", StringType())])).drop("batch")


def failure_state(spark: SparkSession, out: str) -> DeviceState:
    return DeviceState(spark, f"{out}/state", StructType.fromDDL(FS.STATE_DDL))


def failure_streak_stream(spark: SparkSession, outcomes: str, out: str, max_files: int | None = None) -> DataFrame:
    """Current streak per device, kept up to date; returns one row per device.

    Every micro-batch counts on from the streaks that the batch before it left
    and commits the new ones under its number; the newest are the current table.
    """

    state = failure_state(spark, out)

    def count(batch: DataFrame, batch_id: int) -> None:
        with passing_stages(spark):
            rows = stage(batch)
            parts = state.parts_of(rows)
            before = state.after(batch_id - 1, parts)
            state.save(FS.next_state(before, FS.continued_streaks(rows, before)), batch_id, parts)

    run_until_caught_up(
        read_stream(spark, outcomes, POLL_OUTCOME_SCHEMA, max_files)
        .writeStream.foreachBatch(count)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return state.newest().where("last_ts IS NOT NULL").select("device_name", "last_ts", "consecutive_failures")


def latest_snapshot_stream(spark: SparkSession, log: str, out: str, max_files: int | None = None) -> DataFrame:
    """A live board of the newest row per device; returns the board.

    Every micro-batch is reduced to the newest row per device and merged into
    the parts of the board that hold these devices.
    """
    state = DeviceState(spark, f"{out}/board", SNAPSHOT_SCHEMA)

    def update(batch: DataFrame, batch_id: int) -> None:
        with passing_stages(spark):
            newest = stage(I.latest_snapshot(batch))
            parts = state.parts_of(newest)
            state.save(newest_per_device(state.after(batch_id - 1, parts).unionByName(newest)), batch_id, parts)

    run_until_caught_up(
        read_stream(spark, log, SNAPSHOT_SCHEMA, max_files)
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    return state.newest()


def newest_per_device(rows: DataFrame) -> DataFrame:
    """The newest log row of every device; of several at one time the greatest by the other columns."""
    newest = F.max(F.struct(*[c for c in SNAPSHOT_COLUMNS if c != "device_name"])).alias("_row")
    return rows.groupBy("device_name").agg(newest).select("device_name", "_row.*").select(*SNAPSHOT_COLUMNS)


def session_stream(
    spark: SparkSession, log: str, out: str, max_files: int | None = None, with_device_report: bool = False
) -> DataFrame:
    """Keep the session table current as log rows arrive, late rows included.

    Every micro-batch is appended to a log segment under its batch id; the
    session store then rebuilds the buckets and renumbers the media keys that
    the batch touches. A batch replayed after a restart is found in the
    segment and not added twice, and the refresh gives the same table again.
    Returns the sessions or, ``with_device_report``, watch hours per device,
    which come from the store's sums without reading sessions.
    """
    segment = f"{out}/log"
    store = SessionStore(spark, f"{out}/store")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        with passing_stages(spark):
            append_snapshots(batch, segment, f"{batch_id:012d}")
            new_rows = read_batch(spark, segment, f"{batch_id:012d}")
            store.refresh(conform(read_store(spark, segment)), new_rows)
        store.clean()

    run_until_caught_up(
        read_stream(spark, log, SNAPSHOT_SCHEMA, max_files)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", f"{out}/checkpoint")
    )
    if with_device_report:
        return watch_time_by_device(store.sums())
    return store.sessions() if store.exists() else spark.createDataFrame([], SESSION_SCHEMA)
