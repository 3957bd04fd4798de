"""Row-level operators against their SQL statements, on whole tables."""

import pytest

from playlog.operators import ingest as I
from playlog.operators import quality as Q
from playlog.operators import repair as M
from playlog.plans.tables import table
from tests.helpers import assert_same_rows, duck

TABLES = ["now_playing", "device_polls", "devices", "device_mapping"]

CASES = {
    "extract_user_name": (lambda t: M.extract_user_name(t("now_playing")), M.EXTRACT_USER_NAME_SQL),
    "strip_device_prefix": (lambda t: M.strip_device_prefix(t("now_playing")), M.STRIP_DEVICE_PREFIX_SQL),
    "strip_model_prefix": (lambda t: M.strip_model_prefix(t("now_playing")), M.STRIP_MODEL_PREFIX_SQL),
    "disambiguate_devices": (lambda t: M.disambiguate_devices(t("now_playing")), M.DISAMBIGUATE_DEVICES_SQL),
    "backfill_device_model": (
        lambda t: M.backfill_device_model(t("now_playing"), t("device_mapping")), M.BACKFILL_DEVICE_MODEL_SQL),
    "repair_media_type": (lambda t: M.repair_media_type(t("now_playing")), M.REPAIR_MEDIA_TYPE_SQL),
    "filter_known_devices": (
        lambda t: I.filter_known_devices(t("device_polls"), t("devices")), I.FILTER_KNOWN_DEVICES_SQL),
    "normalize_device_polls": (lambda t: I.normalize_device_polls(t("device_polls")), I.NORMALIZE_DEVICE_POLLS_SQL),
    "infer_media_type": (lambda t: I.infer_media_type(t("now_playing")), I.INFER_MEDIA_TYPE_SQL),
    "suppress_paused_device": (lambda t: I.suppress_paused_device(t("now_playing")), I.SUPPRESS_PAUSED_DEVICE_SQL),
    "suppress_paused_account": (
        lambda t: I.suppress_paused_account(t("now_playing")), I.SUPPRESS_PAUSED_ACCOUNT_SQL),
    "media_share": (lambda t: Q.media_share(t("now_playing")), Q.MEDIA_SHARE_SQL),
    "generic_device_counts": (lambda t: Q.generic_device_counts(t("now_playing")), Q.GENERIC_DEVICE_COUNTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_operator_matches_sql_statement(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    build, sql = CASES[name]
    got = build(lambda n: table(spark, data_dir, n))
    expected = duck(data_dir, TABLES).execute(sql).df()
    assert sorted(expected.columns) == sorted(got.columns)
    assert_same_rows(got, expected, got.columns)
