import pytest
from pyspark.sql import functions as F

from playlog.operators import quality as Q
from playlog.operators import repair as M
from playlog.plans.tables import table
from tests.conftest import snapshots


@pytest.mark.parametrize(
    "name, app, new_name, user",
    [
        ("Spotify (u1): iPhone", "Spotify", "iPhone (u1)", "u1"),
        ("Spotify (u1): iPhone", "TV", "iPhone", None),
        ("Spotify (u1):Desk", "Spotify", "Spotify (u1):Desk", "u1"),
        ("Spotify (): Desk", "Spotify", "Spotify (): Desk", ""),
        ("iPad", "Spotify", "iPad", None),
    ],
)
def test_name_migration_chain(spark, name, app, new_name, user):
    df = snapshots(spark, [{"device_name": name, "app": app}])
    out = df.transform(M.extract_user_name).transform(M.strip_device_prefix).transform(M.disambiguate_devices)
    (row,) = out.collect()
    assert (row.device_name, row.user_name) == (new_name, user)


@pytest.mark.parametrize(
    "media_type, model, artist, series, repaired",
    [
        (None, "HomePodMini", None, None, None),
        ("Unknown", "AppleTV4K", None, None, "Unknown"),
        ("Unknown", "AppleTV4K", "A", "S", "Music"),
        ("Unknown", None, None, "S", "Video"),
        ("Video", "HomePodMini", "A", None, "Video"),
    ],
)
def test_repair_media_type(spark, media_type, model, artist, series, repaired):
    row = {"media_type": media_type, "device_model": model, "artist": artist, "series_name": series}
    (out,) = M.repair_media_type(snapshots(spark, [row])).collect()
    assert out.media_type == repaired


def test_backfill_fills_only_missing_models(spark):
    mapping = spark.createDataFrame([("Basement", "AppleTV"), ("Den", None)], "device_name string, device_model string")
    rows = [
        {"device_name": "Basement"}, {"device_name": "Basement", "device_model": "X"},
        {"device_name": "Kitchen HomePod"}, {"device_name": "Den"}, {"device_name": None},
        {"device_name": "basement"},
    ]
    out = [r.device_model for r in M.backfill_device_model(snapshots(spark, rows), mapping).collect()]
    assert sorted(out, key=repr) == sorted(["AppleTV", "X", "HomePodMini", None, None, None], key=repr)


def test_model_prefix(spark):
    rows = [{"device_model": m} for m in ("Spotify-Smartphone", "Smartphone", None, "X Spotify-")]
    out = sorted((r.device_model for r in M.strip_model_prefix(snapshots(spark, rows)).collect()), key=repr)
    assert out == sorted(["Smartphone", "Smartphone", None, "X Spotify-"], key=repr)


def test_repairs_keep_every_row_and_are_idempotent(spark, odd):
    log, mapping = table(spark, odd, "now_playing"), table(spark, odd, "device_mapping")
    once = M.repair_chain(log, mapping)
    assert once.count() == log.count()
    twice = M.repair_chain(once, mapping)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_repair_audit_counts(spark, odd):
    log, mapping = table(spark, odd, "now_playing"), table(spark, odd, "device_mapping")
    audit = {r.rule: r.rows for r in Q.repair_audit(log, mapping).collect()}
    pdf = log.toPandas()
    assert audit["extract_user_name"] == ((pdf.app == "Spotify") & pdf.user_name.isna()).sum()
    assert audit["strip_model_prefix"] == pdf.device_model.fillna("").str.startswith("Spotify-").sum()
    repaired = M.repair_chain(log, mapping)
    assert audit["video_from_series"] == repaired.where(
        (F.col("media_type") == "Video") & F.col("series_name").isNotNull()).count()
    for name, model in [(r.device_name, r.device_model) for r in mapping.collect() if r.device_model]:
        if "HomePod" not in name:
            expected = repaired.where((F.col("device_name") == name) & (F.col("device_model") == model)).count()
            assert audit[f"device_model:{name}"] == expected


def test_generic_device_counts(spark):
    rows = [{"device_name": "iPhone", "user_name": "u"}, {"device_name": "iPhone", "user_name": None},
            {"device_name": "iPad ", "user_name": "v"}]
    got = sorted((tuple(r) for r in Q.generic_device_counts(snapshots(spark, rows)).collect()), key=repr)
    assert got == sorted([("before", "iPhone", "u", 1), ("after", "iPhone (u)", "u", 1),
                          ("after", "iPhone", None, 1), ("after", "iPad ", "v", 1)], key=repr)


def test_media_share_sums_to_hundred(spark, odd):
    rows = Q.media_share(table(spark, odd, "now_playing")).collect()
    assert abs(sum(r.percentage for r in rows) - 100) < 0.05
    assert [r["count"] for r in rows] == sorted((r["count"] for r in rows), reverse=True)
