"""Ingest operators: landed device and account polls become snapshot-log rows.

Device polls: keep known devices, map fields to log columns, keep active
states, infer a missing media type, drop repeated pauses. Account polls: parse
the JSON reply, flatten it, give generic phone and tablet names their owner,
drop repeated pauses per device and user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.functions.expressions import strip_prefix
from playlog.functions.ordered import with_previous
from playlog.operators.repair import ACCOUNT_APP, disambiguate_devices
from playlog.operators.sessions import filter_active
from playlog.schemas import PAYLOAD_SCHEMA, SNAPSHOT_COLUMNS

# What the row-level ingest steps return, stated over the landing tables;
# the tests compare the operators with them.
FILTER_KNOWN_DEVICES_SQL = """
SELECT * FROM device_polls
WHERE device_name IN (SELECT device_name FROM devices WHERE model IS NOT NULL AND model <> 'Unknown')
"""
NORMALIZE_DEVICE_POLLS_SQL = """
SELECT ts, device_name, address, model AS device_model,
       CASE WHEN starts_with(device_state, 'DeviceState.') THEN substr(device_state, 13) ELSE device_state END AS state,
       app_name AS app, title, artist, album, series_name, season_number AS season, episode_number AS episode,
       CASE WHEN starts_with(media_type, 'MediaType.') THEN substr(media_type, 11) ELSE media_type END AS media_type,
       position, total_time AS duration, CAST(NULL AS VARCHAR) AS user_name
FROM device_polls
"""
INFER_MEDIA_TYPE_SQL = """
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, CASE WHEN media_type IS NULL OR media_type = 'Unknown' THEN CASE WHEN contains(device_model, 'HomePod') THEN 'Music' WHEN contains(device_model, 'AppleTV') THEN 'Video' ELSE media_type END ELSE media_type END AS media_type, position, duration, user_name
FROM now_playing
"""


UNKNOWN_MODEL = "Unknown"
STATE_ENUM_PREFIX = "DeviceState."
MEDIA_TYPE_ENUM_PREFIX = "MediaType."
UNKNOWN_DEVICE_NAME = "Unknown Device"
# Fields compared by the pause rule of each feed.
DEVICE_PAUSE_IDENTITY = ["app", "title", "series_name", "season", "episode", "media_type"]
ACCOUNT_PAUSE_IDENTITY = ["title", "artist", "album"]


# The pause rules stated with one window per key over ``now_playing``; the
# tests compare the operators with them.
SUPPRESS_PAUSED_DEVICE_SQL = """
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM (SELECT *, LAG(state) OVER w AS prev_state, LAG(app) OVER w AS prev_app, LAG(title) OVER w AS prev_title, LAG(series_name) OVER w AS prev_series_name, LAG(season) OVER w AS prev_season, LAG(episode) OVER w AS prev_episode, LAG(media_type) OVER w AS prev_media_type
      FROM now_playing
      WINDOW w AS (PARTITION BY device_name ORDER BY ts, address NULLS FIRST, device_model NULLS FIRST, state NULLS FIRST, app NULLS FIRST, title NULLS FIRST, artist NULLS FIRST, album NULLS FIRST, series_name NULLS FIRST, season NULLS FIRST, episode NULLS FIRST, media_type NULLS FIRST, position NULLS FIRST, duration NULLS FIRST, user_name NULLS FIRST))
WHERE NOT COALESCE(state = 'Paused' AND prev_state = 'Paused' AND app IS NOT DISTINCT FROM prev_app AND title IS NOT DISTINCT FROM prev_title AND series_name IS NOT DISTINCT FROM prev_series_name AND season IS NOT DISTINCT FROM prev_season AND episode IS NOT DISTINCT FROM prev_episode AND media_type IS NOT DISTINCT FROM prev_media_type, FALSE)
"""
SUPPRESS_PAUSED_ACCOUNT_SQL = """
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM (SELECT *, LAG(state) OVER w AS prev_state, LAG(title) OVER w AS prev_title, LAG(artist) OVER w AS prev_artist, LAG(album) OVER w AS prev_album
      FROM now_playing
      WHERE user_name IS NOT NULL
      WINDOW w AS (PARTITION BY device_name, user_name ORDER BY ts, address NULLS FIRST, device_model NULLS FIRST, state NULLS FIRST, app NULLS FIRST, title NULLS FIRST, artist NULLS FIRST, album NULLS FIRST, series_name NULLS FIRST, season NULLS FIRST, episode NULLS FIRST, media_type NULLS FIRST, position NULLS FIRST, duration NULLS FIRST))
WHERE NOT COALESCE(state = 'Paused' AND prev_state = 'Paused' AND title IS NOT DISTINCT FROM prev_title AND artist IS NOT DISTINCT FROM prev_artist AND album IS NOT DISTINCT FROM prev_album, FALSE)
UNION ALL
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name FROM now_playing WHERE user_name IS NULL
"""


def known_devices(devices: DataFrame) -> DataFrame:
    """Distinct device names that some inventory listing gives a real model."""
    return (
        devices.where(F.col("model").isNotNull() & (F.col("model") != UNKNOWN_MODEL))
        .where(F.col("device_name").isNotNull())
        .select("device_name")
        .distinct()
    )


def filter_known_devices(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Keep polls of devices the inventory lists with a model that is neither NULL nor ``Unknown``.

    A semi join: a device listed several times never multiplies polls.
    """
    return polls.join(known_devices(devices), "device_name", "left_semi")


def normalize_device_polls(polls: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Map raw device-poll fields to the 16 log columns; enum class prefixes are removed.

    Columns named in ``keep`` are passed through after the log columns.
    """
    return polls.select(
        F.col("ts"),
        F.col("device_name"),
        F.col("address"),
        F.col("model").alias("device_model"),
        strip_prefix("device_state", STATE_ENUM_PREFIX).alias("state"),
        F.col("app_name").alias("app"),
        F.col("title"),
        F.col("artist"),
        F.col("album"),
        F.col("series_name"),
        F.col("season_number").cast("int").alias("season"),
        F.col("episode_number").cast("int").alias("episode"),
        strip_prefix("media_type", MEDIA_TYPE_ENUM_PREFIX).alias("media_type"),
        F.col("position").cast("double"),
        F.col("total_time").cast("double").alias("duration"),
        F.lit(None).cast("string").alias("user_name"),
        *[F.col(c) for c in keep],
    )


def infer_media_type(df: DataFrame) -> DataFrame:
    """Guess an ``Unknown`` or NULL media type from the model: speakers music, TV boxes video."""
    unknown = F.col("media_type").isNull() | (F.col("media_type") == "Unknown")
    guess = (
        F.when(F.col("device_model").contains("HomePod"), F.lit("Music"))
        .when(F.col("device_model").contains("AppleTV"), F.lit("Video"))
        .otherwise(F.col("media_type"))
    )
    value = F.when(unknown, guess).otherwise(F.col("media_type"))
    return df.select(*[value.alias(c) if c == "media_type" else F.col(c) for c in df.columns])


def json_text(payload: Column) -> Column:
    """The payload without surrounding JSON whitespace (blank, tab, line feed, carriage return)."""
    return F.regexp_replace(payload, r"^[ \t\n\r]+|[ \t\n\r]+$", "")


#: Well-formed JSON and nothing else.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_alone(payload: Column, schema: str) -> Column:
    """The payload as ``schema``; NULL unless it is one well-formed JSON object, in which names may repeat.

    It is read as the only element of an array: the parser stops at the end of the
    first value, so the closing bracket stands where a second value or other text would be.
    """
    text = json_text(payload)
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{schema}>", STRICT_JSON)
    return F.when(text.startswith("{") & text.endswith("}") & (F.size(parsed) == 1), F.get(parsed, F.lit(0)))


def payload_is_object(payload: Column) -> Column:
    """True when the text is one well-formed JSON object (surrounding whitespace allowed)."""
    return read_alone(payload, "map<string,string>").isNotNull()


def payload_has_item(payload: Column) -> Column:
    """True when the reply's ``item``, the last if repeated, is a JSON object with at least one key."""
    return F.coalesce(F.size(read_alone(payload, "struct<item:map<string,string>>")["item"]) > 0, F.lit(False))


def malformed_account_payloads(raw: DataFrame) -> DataFrame:
    """Account polls that become no log row, with the reason, repeats kept."""
    reason = (
        F.when(F.col("payload").isNull(), F.lit("missing"))
        .when(~payload_is_object(F.col("payload")), F.lit("invalid_json"))
        .when(~payload_has_item(F.col("payload")), F.lit("no_item"))
    )
    return raw.select("ts", "user_name", "payload", reason.alias("reason")).where(F.col("reason").isNotNull())


def normalize_account_polls(raw: DataFrame) -> DataFrame:
    """Flatten account JSON replies into log rows; replies with nothing playing give no row.

    A progress or duration of 0 counts as missing; JSON null counts as missing;
    an empty artist list gives a NULL artist.
    """
    ok = F.col("payload").isNotNull() & payload_is_object(F.col("payload")) & payload_has_item(F.col("payload"))
    p = F.col("_p")
    artists = F.filter(p["item"]["artists"]["name"], lambda x: x.isNotNull())
    rows = raw.where(ok).withColumn("_p", F.from_json(json_text(F.col("payload")), PAYLOAD_SCHEMA))
    return rows.select(
        F.col("ts"),
        F.coalesce(p["device"]["name"], F.lit(UNKNOWN_DEVICE_NAME)).alias("device_name"),
        F.lit(None).cast("string").alias("address"),
        F.coalesce(p["device"]["type"], F.lit(UNKNOWN_MODEL)).alias("device_model"),
        F.when(p["is_playing"], F.lit("Playing")).otherwise(F.lit("Paused")).alias("state"),
        F.lit(ACCOUNT_APP).alias("app"),
        p["item"]["name"].alias("title"),
        F.when(F.size(artists) > 0, F.array_join(artists, ", ")).alias("artist"),
        p["item"]["album"]["name"].alias("album"),
        F.lit(None).cast("string").alias("series_name"),
        F.lit(None).cast("int").alias("season"),
        F.lit(None).cast("int").alias("episode"),
        F.lit("Music").alias("media_type"),
        _seconds_from_ms(p["progress_ms"]).alias("position"),
        _seconds_from_ms(p["item"]["duration_ms"]).alias("duration"),
        F.col("user_name"),
    )


def _seconds_from_ms(ms: Column) -> Column:
    """Milliseconds to seconds; 0 and missing both become NULL."""
    return F.when(ms != 0, ms / F.lit(1000.0)).cast("double")


def _tiebreak(key: list[str]) -> list[str]:
    return [c for c in SNAPSHOT_COLUMNS if c not in key and c != "ts"]


def _repeated_pause(identity: list[str]) -> Column:
    same = F.lit(True)
    for c in identity:
        same = same & F.col(c).eqNullSafe(F.col(f"_prev.{c}"))
    return (F.col("state") == "Paused") & (F.col("_prev.state") == "Paused") & same


def suppress_paused_device(
    df: DataFrame, seeds: DataFrame | None = None, identity: list[str] = DEVICE_PAUSE_IDENTITY
) -> DataFrame:
    """Drop a ``Paused`` row when the device's previous row is ``Paused`` with the same media.

    The previous row is the preceding input row of the same ``device_name``
    (NULL is a group) in time order, ties by the other columns ascending with
    NULLs first, whether or not it was dropped itself. ``seeds`` (log rows, at
    most one per device) stand before each device's first row.
    """
    return _suppress(df, ["device_name"], identity, seeds)


def suppress_paused_account(df: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Drop repeated pauses per ``(device_name, user_name)`` comparing title, artist and album.

    Rows without a user pass through unchanged.
    """
    with_user = df.where(F.col("user_name").isNotNull())
    without_user = df.where(F.col("user_name").isNull())
    kept = _suppress(with_user, ["device_name", "user_name"], ACCOUNT_PAUSE_IDENTITY, seeds)
    return kept.unionByName(without_user.select(*kept.columns))


def mark_repeated_pauses(
    df: DataFrame, key: list[str], identity: list[str], seeds: DataFrame | None = None
) -> DataFrame:
    """Add boolean ``repeated_pause``: the row is ``Paused`` like its key's previous row."""
    cols = df.columns
    carry = ["state"] + identity
    prev = with_previous(df, key, _tiebreak(key), carry, seeds=seeds)
    flag = F.coalesce(_repeated_pause(identity), F.lit(False)).alias("repeated_pause")
    return prev.select(*cols, flag)


def _suppress(df: DataFrame, key: list[str], identity: list[str], seeds: DataFrame | None) -> DataFrame:
    marked = mark_repeated_pauses(df, key, identity, seeds)
    return marked.where(~F.col("repeated_pause")).drop("repeated_pause")


def suppress_paused_merged(
    df: DataFrame, droppable: str, seeds: DataFrame | None = None
) -> DataFrame:
    """The device pause rule over a merged device and account feed.

    All rows of a ``device_name`` are ordered together, but only rows whose
    boolean column ``droppable`` is true may be dropped.
    """
    cols = df.columns
    carry = ["state"] + DEVICE_PAUSE_IDENTITY
    prev = with_previous(df, ["device_name"], _tiebreak(["device_name"]) + [droppable], carry, seeds)
    drop = F.col(droppable) & F.coalesce(_repeated_pause(DEVICE_PAUSE_IDENTITY), F.lit(False))
    return prev.where(~drop).select(*cols)


def without_old_rows(df: DataFrame, keys: list[str], groups: int = 1 << 20) -> DataFrame:
    """The rows of ``df`` that may be the newest of their key: those, and few others.

    Spark compares whole rows by sorting them, but times in a hash table that
    holds one per key. So the times go first: keys are dealt to ``groups``, and
    rows older than the newest of every key in their group are dropped. Each
    task gets one time per group, however many keys there are.
    """
    group = F.pmod(F.xxhash64(*keys), F.lit(groups))
    newest = df.groupBy(*keys).agg(F.max("ts").alias("_newest"))
    since = newest.groupBy(group.alias("_group")).agg(F.min("_newest").alias("_since"))
    recent = F.col("ts").isNull() | (F.col("ts") >= F.col("_since"))
    return df.withColumn("_group", group).join(F.broadcast(since), "_group").where(recent).select(*df.columns)


def latest_snapshot(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Newest row per key (default ``device_name``; NULL is a group), all columns as stored.

    A partial-then-final ``max`` over ``struct(ts, ...)`` of the rows that
    :func:`without_old_rows` leaves: no task ever holds or sorts all rows of a
    hot key. Among rows sharing the newest ``ts`` the one with the greatest
    remaining columns is returned.
    """
    keys = keys or ["device_name"]
    rest = [c for c in SNAPSHOT_COLUMNS if c not in keys]
    newest = without_old_rows(df, keys).groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in rest])).alias("_row"))
    return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in SNAPSHOT_COLUMNS])


def latest_account_snapshot(df: DataFrame) -> DataFrame:
    """Newest row per ``(device_name, user_name)`` among rows with a user."""
    return latest_snapshot(df.where(F.col("user_name").isNotNull()), ["device_name", "user_name"])


def device_rows(polls: DataFrame, devices: DataFrame) -> DataFrame:
    """Device polls up to the pause rule: known, normalized, active, media type inferred."""
    return (
        filter_known_devices(polls, devices)
        .transform(normalize_device_polls)
        .transform(filter_active)
        .transform(infer_media_type)
    )


def account_rows(raw: DataFrame) -> DataFrame:
    """Account polls up to the pause rule: parsed, flattened, generic names disambiguated."""
    return normalize_account_polls(raw).transform(disambiguate_devices)

