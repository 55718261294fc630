"""Very long fields, unusual numbers and times, other session zones, and streams over several files."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from candleflow.functions import payload
from candleflow.functions.lineproto import float_text
from candleflow.operators.decode import canonical_ticks
from candleflow.operators.serving import avg_price_by_symbol

LOG = "partition int, offset bigint, key binary, value binary, timestamp timestamp"


@pytest.mark.parametrize("x", [0.00012345678901234567, 1.5e-300, 1e7, 12345678.9, 1.7976931348623157e308, -2.5e-5, -1e22, 0.0, 5e-324, 123456789012345680.0])
def test_line_protocol_numbers_read_back(spark, x):
    text = spark.range(1).select(float_text(F.lit(x))).first()[0]
    assert float(text) == x and "E" not in text


def test_a_clock_time_is_no_event_time(spark):
    rows = spark.createDataFrame([("12:30:45",), ("7:5",), ("2025-06-01 12:30:45",), ("2025-06-01T12:30:45+02:00",)], "t string")
    assert [r[0] is not None for r in rows.select(payload.iso_timestamp("t")).collect()] == [False, False, True, True]


def _segments(spark, folder, minutes):
    """One file per tick in the given order; every tick is exported twice, in files far apart."""
    start = datetime(2025, 6, 1, 10, 0)
    rows = [(0, i, None, f'{{"close":{m},"symbol":"S","timestamp":"{start + timedelta(minutes=m)}"}}'.encode(), start + timedelta(days=i)) for i, m in enumerate(minutes)]
    for row in [*rows, *rows]:
        spark.createDataFrame([row], LOG).coalesce(1).write.mode("append").parquet(folder)
    return rows


def test_dashboard_range_reaches_the_scan(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/bar_docs.parquet")
    plan = avg_price_by_symbol(docs, "2025-06-02 00:00:00", "2025-06-02 01:00:00", "15 minutes")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(window_start,2025-06-02T00:00:00)" in plan
