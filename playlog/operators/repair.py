"""Repairs and migrations of stored log rows.

Each repair is a projection that keeps every row; chaining them with
``DataFrame.transform`` fuses them into one pass over the log. Matching is
exact and case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.functions.expressions import strip_prefix
from playlog.schemas import SNAPSHOT_COLUMNS

# What the repairs return, stated over a ``now_playing`` relation (and
# ``device_mapping``); the tests compare the operators with them.
EXTRACT_USER_NAME_SQL = """
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, CASE WHEN app = 'Spotify' AND user_name IS NULL AND device_name LIKE 'Spotify (%):%' THEN regexp_extract(device_name, 'Spotify \\(([^)]+)\\):', 1) ELSE user_name END AS user_name
FROM now_playing
"""
STRIP_DEVICE_PREFIX_SQL = """
SELECT ts, CASE WHEN device_name LIKE 'Spotify (%):%' THEN regexp_replace(device_name, '^Spotify \\([^)]+\\): ', '') ELSE device_name END AS device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM now_playing
"""
STRIP_MODEL_PREFIX_SQL = """
SELECT ts, device_name, address, CASE WHEN starts_with(device_model, 'Spotify-') THEN substr(device_model, 9) ELSE device_model END AS device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM now_playing
"""
DISAMBIGUATE_DEVICES_SQL = """
SELECT ts, CASE WHEN device_name IN ('iPhone', 'iPad') AND user_name IS NOT NULL THEN device_name || ' (' || user_name || ')' ELSE device_name END AS device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM now_playing
"""
BACKFILL_DEVICE_MODEL_SQL = """
SELECT n.ts, n.device_name, address, CASE WHEN n.device_model IS NOT NULL THEN n.device_model WHEN contains(n.device_name, 'HomePod') THEN 'HomePodMini' ELSE m.mapped END AS device_model, state, app, title, artist, album, series_name, season, episode, media_type, position, duration, user_name
FROM now_playing n
LEFT JOIN (SELECT device_name, max(device_model) AS mapped FROM device_mapping
           WHERE device_model IS NOT NULL GROUP BY device_name) m ON n.device_name = m.device_name
"""
REPAIR_MEDIA_TYPE_SQL = """
SELECT ts, device_name, address, device_model, state, app, title, artist, album, series_name, season, episode, CASE WHEN media_type = 'Unknown' THEN CASE WHEN contains(device_model, 'HomePod') THEN 'Music' WHEN artist IS NOT NULL THEN 'Music' WHEN series_name IS NOT NULL THEN 'Video' ELSE media_type END ELSE media_type END AS media_type, position, duration, user_name
FROM now_playing
"""


# Legacy account rows were named 'Spotify (<user>): <device>'.
LEGACY_ACCOUNT_LIKE = "Spotify (%):%"
LEGACY_USER_PATTERN = r"Spotify \(([^)]+)\):"
LEGACY_PREFIX_PATTERN = r"^Spotify \([^)]+\): "
LEGACY_MODEL_PREFIX = "Spotify-"
ACCOUNT_APP = "Spotify"
# Generic account device names that get their owner appended.
GENERIC_DEVICE_NAMES = ("iPhone", "iPad")
SPEAKER_NAME_PART = "HomePod"
SPEAKER_MODEL = "HomePodMini"


def _replace(df: DataFrame, column: str, value) -> DataFrame:
    return df.select(*[value.alias(c) if c == column else F.col(c) for c in df.columns])


def extract_user_name(df: DataFrame) -> DataFrame:
    """Take the owner of legacy account rows from a ``Spotify (<user>):`` name.

    Only rows of app ``Spotify`` without a user change. A name that matches the
    legacy shape but has no user inside the parentheses gives ``''``.
    """
    legacy = (
        (F.col("app") == ACCOUNT_APP)
        & F.col("user_name").isNull()
        & F.col("device_name").like(LEGACY_ACCOUNT_LIKE)
    )
    value = F.when(legacy, F.regexp_extract("device_name", LEGACY_USER_PATTERN, 1)).otherwise(F.col("user_name"))
    return _replace(df, "user_name", value)


def strip_device_prefix(df: DataFrame) -> DataFrame:
    """Remove a leading ``Spotify (<user>): `` from device names, whatever the app."""
    value = F.when(
        F.col("device_name").like(LEGACY_ACCOUNT_LIKE),
        F.regexp_replace("device_name", LEGACY_PREFIX_PATTERN, ""),
    ).otherwise(F.col("device_name"))
    return _replace(df, "device_name", value)


def strip_model_prefix(df: DataFrame) -> DataFrame:
    """Remove one leading ``Spotify-`` from device models."""
    return _replace(df, "device_model", strip_prefix("device_model", LEGACY_MODEL_PREFIX))


def disambiguate_devices(df: DataFrame, names: tuple[str, ...] = GENERIC_DEVICE_NAMES) -> DataFrame:
    """Rename generic account devices (exactly ``iPhone``/``iPad``) to ``<name> (<user>)``."""
    value = F.when(
        F.col("device_name").isin(*names) & F.col("user_name").isNotNull(),
        F.concat(F.col("device_name"), F.lit(" ("), F.col("user_name"), F.lit(")")),
    ).otherwise(F.col("device_name"))
    return _replace(df, "device_name", value)


def model_mapping(mapping: DataFrame) -> DataFrame:
    """Operator-supplied models per exact device name, one row per name, NULL models dropped."""
    return (
        mapping.where(F.col("device_name").isNotNull() & F.col("device_model").isNotNull())
        .groupBy("device_name")
        .agg(F.max("device_model").alias("_mapped_model"))
    )


def backfill_device_model(
    df: DataFrame, mapping: DataFrame, keep_extra: bool = False
) -> DataFrame:
    """Fill only NULL models: speaker-like names get ``HomePodMini``, else the mapping's model.

    The mapping is joined by exact name. With ``keep_extra``
    columns beyond the 16 log columns are passed through.
    """
    joined = df.join(model_mapping(mapping), "device_name", "left")
    value = (
        F.when(F.col("device_model").isNotNull(), F.col("device_model"))
        .when(F.col("device_name").contains(SPEAKER_NAME_PART), F.lit(SPEAKER_MODEL))
        .otherwise(F.col("_mapped_model"))
    )
    extra = [c for c in df.columns if c not in SNAPSHOT_COLUMNS] if keep_extra else []
    return joined.select(*[value.alias(c) if c == "device_model" else F.col(c) for c in SNAPSHOT_COLUMNS + extra])


def repair_media_type(df: DataFrame) -> DataFrame:
    """Resolve ``Unknown`` media types: speaker model or an artist means music, a series video."""
    resolved = (
        F.when(F.col("device_model").contains(SPEAKER_NAME_PART), F.lit("Music"))
        .when(F.col("artist").isNotNull(), F.lit("Music"))
        .when(F.col("series_name").isNotNull(), F.lit("Video"))
        .otherwise(F.col("media_type"))
    )
    value = F.when(F.col("media_type") == "Unknown", resolved).otherwise(F.col("media_type"))
    return _replace(df, "media_type", value)


def repair_chain(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """All log repairs in their required order.

    The user is read from a legacy name before the name is stripped, and media
    types are resolved from the models that the backfill fills in.
    """
    return (
        df.select(*SNAPSHOT_COLUMNS)
        .transform(extract_user_name)
        .transform(strip_device_prefix)
        .transform(strip_model_prefix)
        .transform(disambiguate_devices)
        .transform(lambda d: backfill_device_model(d, mapping))
        .transform(repair_media_type)
    )


def user_name_migration(df: DataFrame) -> DataFrame:
    """Move the account owner out of legacy names and strip the name and model prefixes."""
    return (
        df.select(*SNAPSHOT_COLUMNS)
        .transform(extract_user_name)
        .transform(strip_device_prefix)
        .transform(strip_model_prefix)
    )


def device_info_backfill(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Fill missing models from the mapping and speaker names, then resolve ``Unknown`` types."""
    return df.select(*SNAPSHOT_COLUMNS).transform(lambda d: backfill_device_model(d, mapping)).transform(
        repair_media_type
    )
