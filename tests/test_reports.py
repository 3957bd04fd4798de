import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from playlog.functions.expressions import hours_from_seconds, minutes_from_seconds, rounded_ratio
from playlog.operators import sessions as S
from playlog.plans.tables import table


def _half_up(value: Decimal, digits: int) -> float:
    return float(value.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@pytest.fixture(scope="module")
def sessions(spark, odd):
    return S.sessionize(table(spark, odd, "now_playing")).cache()


@pytest.fixture(scope="module")
def pdf(sessions):
    return sessions.toPandas()


def _hours(values) -> float:
    return _half_up(sum((Decimal(repr(v)).quantize(Decimal("0.000001")) for v in values), Decimal(0)) / 3600, 2)


def test_hours_and_shares_round_once(spark):
    row = spark.sql("SELECT 17.999D AS a, 18.0D AS b, 3D AS c").select(
        hours_from_seconds(F.col("a")), hours_from_seconds(F.col("b")), minutes_from_seconds(F.col("c")),
        rounded_ratio(F.lit(1_999_800), F.lit(19_999), 2),
    ).first()
    assert tuple(row) == (0.0, 0.01, 0.1, 99.99)
