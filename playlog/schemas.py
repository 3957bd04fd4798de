"""Schemas of the snapshot log, its older generations, the landing tables and the session table."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()
_TS_NTZ, _TS = T.TimestampNTZType(), T.TimestampType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The current snapshot log: 16 columns, all nullable, always bound by name.
SNAPSHOT_SCHEMA = _struct([
    ("ts", _TS_NTZ), ("device_name", _S), ("address", _S), ("device_model", _S), ("state", _S),
    ("app", _S), ("title", _S), ("artist", _S), ("album", _S), ("series_name", _S),
    ("season", _I), ("episode", _I), ("media_type", _S), ("position", _D), ("duration", _D),
    ("user_name", _S),
])
SNAPSHOT_COLUMNS = SNAPSHOT_SCHEMA.fieldNames()

# First generation (14 columns: no device_model, no user_name).
V1_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c not in ("device_model", "user_name")]
V1_SCHEMA = T.StructType([SNAPSHOT_SCHEMA[c] for c in V1_COLUMNS])
# Second generation (15 columns: no user_name; stored with device_model last).
V2_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "user_name"]
V2_SCHEMA = T.StructType([SNAPSHOT_SCHEMA[c] for c in V2_COLUMNS])

# Media key: a session belongs to one device playing one piece of media.
MEDIA_KEY = ["device_name", "title", "series_name", "season", "episode", "artist", "album"]

DEVICE_POLL_SCHEMA = _struct([
    ("ts", _TS_NTZ), ("device_name", _S), ("address", _S), ("model", _S), ("device_state", _S),
    ("app_name", _S), ("title", _S), ("artist", _S), ("album", _S), ("series_name", _S),
    ("season_number", _I), ("episode_number", _I), ("media_type", _S), ("position", _D),
    ("total_time", _D),
])
DEVICE_POLL_COLUMNS = DEVICE_POLL_SCHEMA.fieldNames()

ACCOUNT_POLL_SCHEMA = _struct([("ts", _TS_NTZ), ("user_name", _S), ("payload", _S)])

# The parts of a streaming-account reply that the log keeps. Millisecond fields
# are read as double so that integral and fractional JSON numbers both parse.
PAYLOAD_SCHEMA = _struct([
    ("is_playing", _B),
    ("progress_ms", _D),
    ("device", _struct([("name", _S), ("type", _S)])),
    ("item", _struct([
        ("name", _S),
        ("duration_ms", _D),
        ("album", _struct([("name", _S)])),
        ("artists", T.ArrayType(_struct([("name", _S)]), True)),
    ])),
])

DEVICE_SCHEMA = _struct([("device_name", _S), ("identifier", _S), ("model", _S)])
DEVICE_MAPPING_SCHEMA = _struct([("device_name", _S), ("device_model", _S)])
POLL_OUTCOME_SCHEMA = _struct([
    ("ts", _TS_NTZ), ("device_name", _S), ("kind", _S), ("ok", _B), ("error", _S), ("delivered", _B),
])

# The snapshot log with the household of the device, where known.
HOUSEHOLD_SNAPSHOT_SCHEMA = T.StructType(
    [SNAPSHOT_SCHEMA["ts"], T.StructField("household_id", _L), *SNAPSHOT_SCHEMA.fields[1:]]
)
# Poll outcomes with the household that the device belongs to, where known.
HOUSEHOLD_OUTCOME_SCHEMA = _struct([
    ("ts", _TS_NTZ), ("household_id", _L), ("device_name", _S), ("kind", _S), ("ok", _B), ("error", _S),
    ("delivered", _B),
])

SESSION_SCHEMA = _struct([
    ("device_name", _S), ("title", _S), ("artist", _S), ("album", _S), ("series_name", _S),
    ("season", _I), ("episode", _I), ("media_type", _S), ("app", _S), ("user_name", _S),
    ("address", _S), ("device_model", _S), ("session_start", _TS_NTZ), ("session_end", _TS_NTZ),
    ("max_position_reached", _D), ("media_duration", _D), ("watch_time_seconds", _D),
    ("completion_pct", _D), ("num_entries", _L), ("session_id", _L),
])
SESSION_COLUMNS = SESSION_SCHEMA.fieldNames()
# A session row is identified by its media key, media type and number.
SESSION_KEY = MEDIA_KEY + ["media_type", "session_id"]

ALERT_SCHEMA = _struct([
    ("device_name", _S), ("ts", _TS_NTZ), ("consecutive_failures", _L), ("error", _S),
    ("subject", _S), ("delivered", _B),
])
ALERT_COLUMNS = ALERT_SCHEMA.fieldNames()

MANIFEST_SCHEMA = _struct([("generated_at", _TS)])
