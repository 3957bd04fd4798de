"""Data-quality reports over the snapshot log, as shown after repairs and migrations."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import rounded_ratio
from playlog.operators.repair import (
    ACCOUNT_APP,
    GENERIC_DEVICE_NAMES,
    LEGACY_ACCOUNT_LIKE,
    LEGACY_MODEL_PREFIX,
    SPEAKER_MODEL,
    SPEAKER_NAME_PART,
    backfill_device_model,
    disambiguate_devices,
    extract_user_name,
    model_mapping,
    repair_media_type,
    strip_device_prefix,
    strip_model_prefix,
)
from playlog.schemas import SNAPSHOT_COLUMNS


# What the quality reports return over a ``now_playing`` relation; the
# tests compare the operators with them.
MEDIA_SHARE_SQL = """
SELECT media_type, count(*) AS count,
       CAST(round(CAST(count(*) AS DECIMAL(38, 6)) * 100 / CAST(sum(count(*)) OVER () AS DECIMAL(38, 6)), 2)
            AS DOUBLE) AS percentage
FROM now_playing
GROUP BY media_type
"""
GENERIC_DEVICE_COUNTS_SQL = """
SELECT 'before' AS phase, device_name, user_name, count(*) AS cnt
FROM now_playing
WHERE device_name IN ('iPhone', 'iPad') AND user_name IS NOT NULL
GROUP BY device_name, user_name
UNION ALL
SELECT 'after' AS phase, name AS device_name, user_name, count(*) AS cnt
FROM (SELECT CASE WHEN device_name IN ('iPhone', 'iPad') AND user_name IS NOT NULL
                  THEN device_name || ' (' || user_name || ')' ELSE device_name END AS name, user_name
      FROM now_playing)
WHERE starts_with(name, 'iPhone') OR starts_with(name, 'iPad')
GROUP BY name, user_name
"""


def media_distribution(df: DataFrame) -> DataFrame:
    """Rows per ``(device_name, device_model, media_type)``; NULLs are their own groups."""
    return (
        df.groupBy("device_name", "device_model", "media_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(
            F.col("device_name").asc_nulls_last(),
            F.col("media_type").asc_nulls_last(),
            F.col("device_model").asc_nulls_last(),
        )
    )


def media_share(df: DataFrame) -> DataFrame:
    """Rows and percentage of all rows per media type (NULL is a group), count descending.

    The total is a window over the small per-type aggregate, never over rows.
    """
    counts = df.groupBy("media_type").agg(F.count(F.lit(1)).alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return counts.withColumn("percentage", rounded_ratio(F.col("count") * 100, total, 2)).orderBy(
        F.col("count").desc(), F.col("media_type").asc_nulls_last()
    )


def migration_rules() -> dict[str, Column]:
    """What the name and model steps of the migration match, in their order."""
    return {
        "extract_user_name": (F.col("app") == ACCOUNT_APP) & F.col("user_name").isNull(),
        "strip_device_prefix": F.col("device_name").like(LEGACY_ACCOUNT_LIKE),
        "strip_model_prefix": F.col("device_model").startswith(LEGACY_MODEL_PREFIX),
    }


def repair_audit(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Counts each repair rule reports while the repair chain runs over ``df``.

    The four name and model rules count the rows that match before their own
    step. ``device_model:<name>`` counts rows with that name and its filled
    model after the backfill, for every mapped name and every speaker-like name.
    The three media rules count rows that carry their outcome after the chain.
    Counts are matches, not changes.

    One pass: each rule's match is a flag computed where the chain reaches it,
    and a single aggregate per ``(device_name, device_model)`` after the chain
    yields both the global counts and the per-name counts.
    """
    flags = migration_rules()
    flagged = df.select(*SNAPSHOT_COLUMNS, *[F.coalesce(c, F.lit(False)).alias(f"_f_{n}") for n, c in flags.items()])
    step3 = flagged.transform(extract_user_name).transform(strip_device_prefix).transform(strip_model_prefix)
    generic = F.col("device_name").isin(*GENERIC_DEVICE_NAMES) & F.col("user_name").isNotNull()
    step4 = disambiguate_devices(step3.withColumn("_f_disambiguate_devices", F.coalesce(generic, F.lit(False))))
    repaired = repair_media_type(backfill_device_model(step4, mapping, keep_extra=True))
    media = {
        "music_from_homepod": (F.col("media_type") == "Music") & F.col("device_model").contains(SPEAKER_NAME_PART),
        "music_from_artist": (F.col("media_type") == "Music") & F.col("artist").isNotNull(),
        "video_from_series": (F.col("media_type") == "Video") & F.col("series_name").isNotNull(),
    }
    rules = list(flags) + ["disambiguate_devices"] + list(media)
    per_model = (
        repaired.select(
            "device_name", "device_model",
            *[F.col(f"_f_{n}") for n in list(flags) + ["disambiguate_devices"]],
            *[F.coalesce(c, F.lit(False)).alias(f"_f_{n}") for n, c in media.items()],
        )
        .groupBy("device_name", "device_model")
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(f"_f_{n}")).alias(n) for n in rules])
    )
    totals = per_model.agg(*[F.sum(n).alias(n) for n in rules])
    stack = ", ".join(f"'{n}', {n}" for n in rules)
    fixed = totals.select(F.expr(f"stack({len(rules)}, {stack}) as (rule, rows)"))
    speakers = (
        per_model.where(F.col("device_name").contains(SPEAKER_NAME_PART))
        .groupBy("device_name")
        .agg(F.sum(F.when(F.col("device_model") == SPEAKER_MODEL, F.col("n")).otherwise(0)).alias("rows"))
    )
    mapped = (
        model_mapping(mapping)
        .where(~F.col("device_name").contains(SPEAKER_NAME_PART))
        .join(per_model.select("device_name", F.col("device_model").alias("_mapped_model"), "n"),
              ["device_name", "_mapped_model"], "left")
        .groupBy("device_name")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"))
    )
    names = speakers.unionByName(mapped).select(
        F.concat(F.lit("device_model:"), F.col("device_name")).alias("rule"), F.col("rows")
    )
    return fixed.unionByName(names).select("rule", F.col("rows").cast("long").alias("rows"))


def migration_matches(df: DataFrame) -> DataFrame:
    """Rows that each step of the user-name migration matches: ``rule`` and ``rows``."""
    flags = {rule: F.count_if(matches) for rule, matches in migration_rules().items()}
    stack = ", ".join(f"'{n}', {n}" for n in flags)
    counts = df.agg(*[c.alias(n) for n, c in flags.items()])
    return counts.select(F.expr(f"stack({len(flags)}, {stack}) as (rule, rows)"))


def generic_names_before(df: DataFrame) -> DataFrame:
    """Rows per generic iPhone/iPad name and user in a log that is yet to be renamed."""
    rows = df.where(F.col("device_name").isin(*GENERIC_DEVICE_NAMES) & F.col("user_name").isNotNull())
    return _name_counts(rows, "before")


def generic_names_after(renamed: DataFrame) -> DataFrame:
    """Rows per name that starts with a generic one, and user, in a renamed log."""
    starts = reduce(or_, [F.col("device_name").startswith(name) for name in GENERIC_DEVICE_NAMES])
    return _name_counts(renamed.where(starts), "after")


def _name_counts(rows: DataFrame, phase: str) -> DataFrame:
    counts = rows.groupBy("device_name", "user_name").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.lit(phase).alias("phase"), "device_name", "user_name", "cnt")


def generic_device_counts(df: DataFrame) -> DataFrame:
    """Rows per generic iPhone/iPad name and user, before and after the renaming."""
    return generic_names_before(df).unionByName(generic_names_after(disambiguate_devices(df)))


def recent_app_snapshots(df: DataFrame, app: str = ACCOUNT_APP, limit: int = 5) -> DataFrame:
    """The newest ``limit`` rows of one app, newest first."""
    return (
        df.where(F.col("app") == app)
        .orderBy(F.col("ts").desc())
        .limit(limit)
        .select("user_name", "device_name", "device_model", "app", "title")
    )
