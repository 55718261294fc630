"""Remaining catalog jobs against plain-Python versions over the real tables."""

import bisect
import datetime as dt
from collections import defaultdict

import pytest

import brute
from candleflow.plans import catalog
from candleflow.sources.tables import bar_docs, message_log

UTC = dt.timezone.utc


def _utc(ts):
    return None if ts is None else (ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC))


@pytest.fixture(scope="module")
def decoded(spark, data_root):
    log = message_log(spark, f"{data_root}/sf0.01")
    rows = {}
    for r in log.collect():
        rows.setdefault((r.partition, r.offset), r)
    ticks = brute.canonical([(p, o, r.key, r.value) for (p, o), r in rows.items()])
    return rows, ticks


def test_topic_peek(spark, sf001, decoded):
    rows, _ = decoded
    first = sorted(rows.values(), key=lambda r: (_utc(r.timestamp), r.partition, r.offset))[:10]
    got = catalog.topic_peek(spark, sf001).collect()
    assert [(r.partition, r.offset) for r in got] == [(r.partition, r.offset) for r in first]
    for g, r in zip(got, first):
        assert g.json_ok == (brute.json_kind(r.value) in ("object", "not_object"))
        assert g.payload == (None if r.value is None else r.value.decode("utf-8", errors="replace"))


def test_symbol_activity(spark, sf001, decoded):
    _, ticks = decoded
    acc = defaultdict(lambda: [None, None, 0, 0, None])
    for ts, close, vol, sym in ticks.values():
        a = acc[sym]
        if ts is not None:
            a[0] = ts if a[0] is None else min(a[0], ts)
            a[1] = ts if a[1] is None else max(a[1], ts)
        a[2] += 1
        a[3] += close is not None
        if vol is not None:
            a[4] = vol if a[4] is None else a[4] + vol
    got = {r.symbol: r for r in catalog.symbol_activity(spark, sf001).collect()}
    assert set(got) == set(acc)
    for sym, (first, last, n, priced, vol) in acc.items():
        r = got[sym]
        assert (_utc(r.first_ts), _utc(r.last_ts), r.messages, r.priced) == (first, last, n, priced)
        assert (r.total_volume is None and vol is None) or abs(r.total_volume - vol) <= 1e-9 * abs(vol)


def test_hourly_and_daily_bars(spark, sf001, decoded):
    _, ticks = decoded
    for job, width in ((catalog.hourly_bars, 3600), (catalog.daily_bars, 86400)):
        expected = brute.minute_bars(ticks, width)
        got = {(int(_utc(r.window_start).timestamp()), r.symbol): r for r in job(spark, sf001).collect()}
        assert set(got) == set(expected)
        for key, (avg, mx, mn, vol, n) in expected.items():
            r = got[key]
            assert (r.max_price, r.min_price, r.count_trades) == (mx, mn, n)
            assert (avg is None and r.avg_price is None) or abs(r.avg_price - avg) <= 1e-9 * abs(avg)


def test_approximate_distinct_and_price_quantiles(spark, sf001, decoded):
    _, ticks = decoded
    per_hour = defaultdict(set)
    prices = defaultdict(list)
    for ts, close, _, sym in ticks.values():
        if ts is not None and sym is not None:
            per_hour[ts.replace(minute=0, second=0, microsecond=0)].add(sym)
        if ts is not None and close is not None:
            prices[(ts.date(), sym)].append(close)
    got = {_utc(r.hour): r.symbols for r in catalog.approx_distinct_symbols(spark, sf001).collect()}
    assert set(got) == set(per_hour)
    assert all(abs(got[h] - len(s)) <= 0.05 * len(s) for h, s in per_hour.items())
    rows = catalog.approx_price_quantiles(spark, sf001).collect()
    assert {(r.day, r.symbol) for r in rows} == set(prices)
    for r in rows:
        vals = sorted(prices[(r.day, r.symbol)])
        assert r.ticks == len(vals)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_late_corrections_and_late_drop(spark, sf001, decoded):
    _, ticks = decoded
    late = {(r.partition, r.offset): r for r in catalog.late_ticks(spark, sf001).collect()}
    windows = {((int(_utc(r.event_ts).timestamp()) // 60) * 60, r.symbol) for r in late.values()}
    minute = brute.minute_bars(ticks)
    got = {(int(_utc(r.window_start).timestamp()), r.symbol): r.count_trades
           for r in catalog.late_bar_corrections(spark, sf001).collect()}
    assert got == {k: minute[k][4] for k in windows}
    kept = catalog.watermark_late_drop(spark, sf001).collect()
    timed = {k for k, t in ticks.items() if t[0] is not None}
    assert {(r.partition, r.offset) for r in kept} == timed - set(late)


def test_point_export_covers_the_store(spark, sf001):
    lines = [r.line for r in catalog.timeseries_sink(spark, sf001).collect()]
    docs = bar_docs(spark, sf001).collect()
    assert len(lines) == len(docs)
    for line in lines:
        head, fields, ns = line.rsplit(" ", 2)
        assert head.startswith("crypto_agg,symbol=") and int(ns) % 60_000_000_000 == 0
        assert fields.split(",")[-1].startswith("count_trades=") and fields.endswith("i")


def test_stamp_and_late_drop_report(spark, sf001):
    stamps = catalog.stamp_ingest_time(spark, sf001).select("timestamp").distinct().collect()
    assert len(stamps) == 1 and isinstance(stamps[0].timestamp, int)
    parsed = catalog.parse_mixed_ticks(spark, sf001).count()
    assert catalog.stamp_ingest_time(spark, sf001).count() == parsed
    report = catalog.stream_late_drop_count(spark, sf001).collect()
    assert sum(r.input_rows for r in report) == message_log(spark, sf001).count()
    assert all(r.dropped_late >= 0 for r in report)
