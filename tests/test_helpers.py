import datetime as dt

import pytest
from pyspark.sql import functions as F

from candleflow.functions.times import duration_micros, floor_time, iso_text, parse_iso_text
from candleflow.sources.kafka import starting_offsets


def test_durations():
    assert duration_micros("1 minute") == 60_000_000
    assert duration_micros("2 minutes") == 120_000_000
    assert duration_micros("1 day") == 86_400_000_000
    for bad in ("", "minute", "1 month", "0 seconds", "-1 hour"):
        with pytest.raises(ValueError):
            duration_micros(bad)


def test_store_text_is_utc_whatever_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            iso_text(F.timestamp_seconds(F.lit(1704067260))).alias("text"),
            F.unix_seconds(parse_iso_text(F.lit("2024-01-01T00:01:00"))).alias("secs"),
            F.unix_seconds(floor_time(F.timestamp_seconds(F.lit(1704070799)), "1 hour")).alias("hour"),
            parse_iso_text(F.lit("2024-01-01 00:01:00")).alias("bad"),
        ).first()
        assert row.text == "2024-01-01T00:01:00"
        assert row.secs == 1704067260
        assert row.hour == 1704067200
        assert row.bad is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_starting_offsets():
    assert starting_offsets("EARLIEST") == "earliest"
    assert starting_offsets(" Latest ") == "latest"
    assert starting_offsets(None) == "latest"
    per_partition = '{"crypto-topic": {"0": 5}}'
    assert starting_offsets(per_partition) == per_partition
