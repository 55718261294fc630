"""Results must not depend on ANSI mode: every parse uses try_* forms."""

import pytest

import brute
from candleflow.operators import decode as D
from candleflow.operators import feed as FD
from candleflow.operators.bars import aggregate_bars
from candleflow.operators.log import late_ticks
from candleflow.sources.tables import feed_lines, message_log


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_decode_and_bars_under_both_modes(spark, odd, ansi):
    log = message_log(spark, odd)
    rows = [(r.partition, r.offset, r.key, r.value) for r in log.collect()]
    expected = brute.canonical(rows)
    got = {(r.partition, r.offset): r for r in D.canonical_ticks(log).collect()}
    assert set(got) == set(expected)
    assert sum(1 for k, (ts, c, v, s) in expected.items() if got[k].symbol != s) == 0
    assert aggregate_bars(D.canonical_ticks(log)).count() == len(brute.minute_bars(expected))
    late_ticks(log).count()


def test_feed_under_both_modes(spark, odd, ansi):
    lines = feed_lines(spark, odd)
    kinds = FD.classify_lines(lines).groupBy("kind").count().collect()
    assert sum(r["count"] for r in kinds) == FD.scan_lines(lines).count()
    FD.encode_messages(lines, clock=0).count()
    FD.layout_mix(lines).count()
