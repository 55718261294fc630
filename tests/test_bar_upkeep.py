"""Repaired, unified and downsampled bars against plain Python versions."""

import datetime as dt
import math
import random
import statistics
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from candleflow.operators.merging import as_history, downsample, respelled_symbols, unified_bars
from candleflow.plans import catalog
from candleflow.sources.tables import bar_docs, message_log

UTC = dt.timezone.utc
FOLDERS = ["sf0.01", "odd"]
BAR = "doc_id string, symbol string, window_start timestamp, window_end timestamp, avg_price double, max_price double, min_price double, sum_volume double, count_trades bigint"


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def same(got, want):
    assert got.keys() == want.keys()
    for key in want:
        for a, b in zip(got[key], want[key], strict=True):
            assert a == b or (None not in (a, b) and math.isclose(a, b, rel_tol=1e-9)), (key, got[key], want[key])


def stored_bars(spark, folder):
    """(symbol, start): average, high, low, volume and count of the document with the greatest id."""
    rows = sorted(bar_docs(spark, folder).collect(), key=lambda r: r.doc_id)
    return {
        (r.symbol, dt.datetime.fromisoformat(r.window_start).replace(tzinfo=UTC)): (r.avg_price, r.max_price, r.min_price, r.sum_volume, r.count_trades)
        for r in rows
    }


def merge(bars):
    """Several bars as one, and the messages behind its mean price."""
    priced = [(b[0], b[4]) for b in bars if b[0] is not None]
    weight = sum(n for _, n in priced)
    known = lambda i: [b[i] for b in bars if b[i] is not None]
    mean = math.fsum(p * n for p, n in priced) / weight if priced else None
    volume = math.fsum(known(3)) if known(3) else None
    return (mean, max(known(1), default=None), min(known(2), default=None), volume, sum(b[4] for b in bars)), weight


@pytest.mark.parametrize("name", FOLDERS)
def test_repaired_price_spikes(spark, data_root, name):
    rows = message_log(spark, f"{data_root}/{name}").select("partition", "offset", "key", "value").collect()
    ticks = brute.canonical((r.partition, r.offset, r.key and bytes(r.key), r.value and bytes(r.value)) for r in rows)
    days = defaultdict(list)
    for ts, price, _, symbol in ticks.values():
        if None not in (ts, price, symbol):
            days[symbol, ts.date()].append(price)
    bars = defaultdict(list)
    for ts, price, volume, symbol in ticks.values():
        if ts is not None:
            found = days[symbol, ts.date()]
            middle = statistics.median(found) if len(found) >= 5 else None
            spike = None not in (middle, price) and (price > 2 * middle or price < middle / 2)
            bars[ts.replace(second=0, microsecond=0), symbol].append((None if spike else price, volume, spike))
    want = {}
    for key, found in bars.items():
        prices, volumes = [p for p, _, _ in found if p is not None], [v for _, v, _ in found if v is not None]
        if any(spike for _, _, spike in found):
            measures = (statistics.fmean(prices), max(prices), min(prices)) if prices else (None,) * 3
            want[key] = (*measures, math.fsum(volumes) if volumes else None, len(found), sum(s for _, _, s in found))
    got = {(utc(r.window_start), r.symbol): tuple(r)[3:] for r in catalog.repair_price_spikes(spark, f"{data_root}/{name}").collect()}
    same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_unified_symbols(spark, data_root, name):
    bars = stored_bars(spark, f"{data_root}/{name}")
    fold = lambda s: s if s is None else unicodedata.normalize("NFKC", s).strip().lower()
    totals = defaultdict(lambda: defaultdict(int))
    for (symbol, _), bar in bars.items():
        totals[fold(symbol)][symbol] += bar[4]
    names = {f: min(found, key=lambda s: (-found[s], s or "")) for f, found in totals.items()}
    groups = defaultdict(list)
    for (symbol, start), bar in bars.items():
        groups[names[fold(symbol)], start].append(bar)
    found = catalog.unify_symbols(spark, f"{data_root}/{name}")
    got = {(r.symbol, utc(r.window_start)): (r.avg_price, r.max_price, r.min_price, r.sum_volume, r.count_trades, r.bars) for r in found.collect()}
    same(got, {key: (*merge(b)[0], len(b)) for key, b in groups.items()})
    assert found.agg(F.sum("count_trades")).first()[0] == sum(b[4] for b in bars.values())


def test_unifying_again_changes_nothing(spark):
    at = dt.datetime(2025, 6, 1)
    rows = [("1", "ab", 1.1, 2), ("2", "AB ", 3.3, 3), ("3", "a b", 0.1, 1), ("4", None, 0.7, 1), ("5", "", None, 1), ("6", " ", 0.3, 1), ("7", "x", 1.0, 1), ("8", "X", 2.0, 1)]
    bars = spark.createDataFrame([(i, s, at, at, p, p, p, None, n) for i, s, p, n in rows], BAR)
    once = unified_bars(bars, respelled_symbols(bars))
    again = unified_bars(once, respelled_symbols(once))
    assert {r.symbol for r in once.collect()} == {"AB ", "a b", None, "", "X"}
    assert sorted(map(str, once.drop("bars").collect())) == sorted(map(str, again.drop("bars").collect()))


@pytest.mark.parametrize("name", FOLDERS)
def test_downsampled_bars(spark, data_root, name):
    bars = stored_bars(spark, f"{data_root}/{name}")
    newest, groups = max(start for _, start in bars).date(), defaultdict(list)
    for (symbol, start), bar in bars.items():
        age = (newest - start.date()).days
        width = "minute" if age < 3 else "hour" if age < 7 else "day"
        start = start if width == "minute" else start.replace(minute=0) if width == "hour" else start.replace(hour=0, minute=0)
        groups[width, start, symbol].append(bar)
    want = {}
    for key, found in groups.items():
        measures, priced = merge(found)
        want[key] = (*measures, priced)
    same({(r.width, utc(r.window_start), r.symbol): tuple(r)[3:] for r in catalog.downsample_old_bars(spark, f"{data_root}/{name}").collect()}, want)


def test_downsampling_daily_ends_like_once(spark):
    rng, first = random.Random(5), dt.datetime(2025, 6, 1)
    rows = []
    for minute in sorted(rng.sample(range(12 * 1440), 900)):
        price = rng.choice([None, rng.random()])
        rows.append(("", rng.choice(["A", None, ""]), first + dt.timedelta(minutes=minute), None, price, price, price, rng.random(), rng.randint(1, 9)))
    whole = as_history(spark.createDataFrame(rows, BAR))
    bars = lambda df: {(r.width, r.window_start, r.symbol): tuple(r)[3:] for r in df.collect()}
    once = downsample(whole)
    day = F.datediff("window_start", F.lit(first))
    history = downsample(whole.where(day < 4))
    for new in ((4, 5), (6, 7, 8), (9,), (10, 11)):
        history = downsample(history.unionByName(whole.where(day.isin(*new)))).checkpoint()
    same(bars(history), bars(once))
    once = once.checkpoint()
    assert bars(downsample(once)) == bars(once)
