"""Candles, correlations, ticker, bands, redelivered files and the price board against plain Python versions."""

import datetime as dt
import json
import math
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import brute
from candleflow.operators.bands import price_bands
from candleflow.operators.redelivery import redelivered_files
from candleflow.plans import catalog
from candleflow.sources.tables import bar_docs, feed_lines, message_log
from candleflow.streaming.board import PriceBoard, stream_prices_to_board

UTC = dt.timezone.utc
FOLDERS = ["sf0.01", "odd"]


def utc(ts):
    return None if ts is None else ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def placed_ticks(spark, folder, fallback=False):
    """(event time, broker time, partition, offset), price, volume and symbol of all ticks with time and price."""
    rows = message_log(spark, folder).select("partition", "offset", "key", "value", "timestamp").collect()
    arrived = {(r.partition, r.offset): utc(r.timestamp) for r in rows}
    ticks = brute.canonical((r.partition, r.offset, r.key and bytes(r.key), r.value and bytes(r.value)) for r in rows)
    out = []
    for (p, o), (ts, close, volume, symbol) in ticks.items():
        ts = arrived[p, o] if ts is None and fallback else ts
        if ts is not None and close is not None:
            out.append(((ts, arrived[p, o], p, o), close, volume, symbol))
    return out


def close(a, b):
    return a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def hour_candles(ticks):
    groups = defaultdict(list)
    for at, price, volume, symbol in ticks:
        groups[at[0].replace(minute=0, second=0, microsecond=0), symbol].append((at, price, volume))
    out = {}
    for key, found in groups.items():
        found.sort()
        prices = [p for _, p, _ in found]
        sold = [(p, v) for _, p, v in found if v is not None]
        volume = math.fsum(v for _, v in sold) if sold else None
        vwap = math.fsum(p * v for p, v in sold) / volume if volume else None
        out[key] = (prices[0], max(prices), min(prices), prices[-1], volume, vwap, len(found))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_hourly_candles(spark, data_root, name):
    want = hour_candles(placed_ticks(spark, f"{data_root}/{name}"))
    got = {(utc(r.window_start), r.symbol): tuple(r)[2:] for r in catalog.hourly_candles(spark, f"{data_root}/{name}").collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert all(map(close, got[key], want[key])), (key, got[key], want[key])


@pytest.mark.parametrize("name", FOLDERS)
def test_return_correlation(spark, data_root, name):
    returns = defaultdict(dict)
    candles = hour_candles(placed_ticks(spark, f"{data_root}/{name}"))
    for (hour, symbol), c in candles.items():
        before = candles.get((hour - dt.timedelta(hours=1), symbol))
        if symbol is not None and before and c[3] > 0 and before[3] > 0:
            returns[symbol][hour] = math.log(c[3] / before[3])
    got = {(r.symbol_a, r.symbol_b): (r.hours, r.correlation) for r in catalog.return_correlation(spark, f"{data_root}/{name}").collect()}
    count = 0
    for a in returns:
        for b in returns:
            shared = sorted(returns[a].keys() & returns[b].keys())
            if a.encode() < b.encode() and len(shared) >= 3:
                x, y = [returns[a][h] for h in shared], [returns[b][h] for h in shared]
                hours, r = got[a, b]
                count += 1
                assert hours == len(shared) and math.isclose(r, statistics.correlation(x, y), abs_tol=1e-9)
    assert len(got) == count > 0


@pytest.mark.parametrize("name", FOLDERS)
def test_day_ticker(spark, data_root, name):
    folder = f"{data_root}/{name}"
    as_of = utc(message_log(spark, folder).agg(F.max("timestamp")).first()[0])
    start, series = as_of - dt.timedelta(hours=24), defaultdict(list)
    for at, price, volume, symbol in sorted(placed_ticks(spark, folder), key=lambda t: t[0]):
        if at[0] <= as_of:
            series[symbol].append((at[0], price, volume))
    want = {}
    for symbol, found in series.items():
        day = [t for t in found if t[0] > start]
        before = [t[1] for t in found if t[0] <= start]
        volumes = [v for _, _, v in day if v is not None]
        if day:
            last, previous = day[-1][1], before[-1] if before else None
            prices = [t[1] for t in day]
            want[symbol] = (last, previous, last / previous - 1 if previous else None, max(prices), min(prices), math.fsum(volumes) if volumes else None, len(day))
    got = {r.symbol: tuple(r)[1:] for r in catalog.day_ticker(spark, folder).collect()}
    assert got.keys() == want.keys() and all(all(map(close, got[s], want[s])) for s in want)


def plain_bands(bars, n, k):
    series, out = defaultdict(list), {}
    for start, symbol, price in bars:
        series[symbol].append((start, price))
    for symbol, found in series.items():
        found.sort()
        for i, (start, price) in enumerate(found):
            recent = [p for _, p in found[i - n + 1 : i + 1]] if i >= n - 1 else None
            mean = recent and statistics.fmean(recent)
            far = recent and k * statistics.pstdev(recent)
            out[start, symbol] = (price, mean, mean + far, mean - far) if recent else (price, None, None, None)
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_price_bands(spark, data_root, name):
    latest = {}
    for r in bar_docs(spark, f"{data_root}/{name}").collect():
        key = (r.symbol, r.window_start)
        if key not in latest or r.doc_id > latest[key].doc_id:
            latest[key] = r
    bars = [(dt.datetime.fromisoformat(s).replace(tzinfo=UTC), sym, r.avg_price) for (sym, s), r in latest.items() if r.avg_price is not None]
    want = plain_bands(bars, 20, 2)
    got = {(utc(r.window_start), r.symbol): tuple(r)[2:] for r in catalog.price_bands(spark, f"{data_root}/{name}").collect()}
    assert got.keys() == want.keys() and all(all(map(close, got[x], want[x])) for x in want)


def test_price_bands_across_blocks(spark):
    rng, start = random.Random(1), dt.datetime(2025, 6, 1, tzinfo=UTC)
    bars = [(start + dt.timedelta(minutes=m), s, rng.random()) for s in ("A", None) for m in sorted(rng.sample(range(20_000), 200))]
    frame = spark.createDataFrame(bars, "window_start timestamp, symbol string, avg_price double")
    for n, block in ((5, 7), (5, 5), (1, 3), (30, 10)):
        got = {(utc(r.window_start), r.symbol): tuple(r)[2:] for r in price_bands(frame, n, 1.5, block).collect()}
        want = plain_bands(bars, n, 1.5)
        assert got.keys() == want.keys() and all(all(map(close, got[x], want[x])) for x in want)


@pytest.mark.parametrize("name", FOLDERS)
def test_redelivered_files(spark, data_root, name):
    folder = f"{data_root}/{name}"
    files, ticks = defaultdict(dict), defaultdict(int)
    for r in feed_lines(spark, folder).collect():
        files[r.file_name][r.line_no] = r.line
    for r in catalog.parse_mixed_ticks(spark, folder).select("file_name").collect():
        ticks[r.file_name] += 1
    groups = defaultdict(list)
    for f, lines in files.items():
        groups[tuple(sorted(lines.items()))].append(f)
    want = set()
    for lines, names in groups.items():
        first = min(names, key=lambda f: (len(f), f))
        want |= {(f, first, len(lines), ticks[f]) for f in names if f != first}
    assert {tuple(r) for r in catalog.redelivered_files(spark, folder).collect()} == want


def test_redelivered_files_must_be_equal(spark):
    # Made-up feed lines: equal files in another row order, one with another line end, and one with a line more.
    a = [(0, "time,open"), (1, ""), (2, "x")]
    files = {"bb": a, "a2": a[::-1], "cc": a, "d": [(0, "time,open"), (1, ""), (2, "x\r")], "e": a + [(3, "x")], "f": [(0, "time,open"), (2, ""), (1, "x")]}
    rows = [(f, n, line) for f, lines in files.items() for n, line in lines]
    found = redelivered_files(spark.createDataFrame(rows, "file_name string, line_no bigint, line string"))
    assert {tuple(r) for r in found.collect()} == {("bb", "a2", 3, 0), ("cc", "a2", 3, 0)}


def latest_prices(ticks):
    out = {}
    for at, price, _, symbol in ticks:
        if symbol not in out or at > out[symbol][0]:
            out[symbol] = (at, price)
    return {s: (price, at[0], at[2], at[3]) for s, (at, price) in out.items()}


@pytest.mark.parametrize("name", FOLDERS)
def test_last_prices(spark, data_root, name):
    folder = f"{data_root}/{name}"
    got = {r.symbol: (r.price, utc(r.event_ts), r.partition, r.offset) for r in catalog.stream_last_prices(spark, folder).collect()}
    assert got == latest_prices(placed_ticks(spark, folder, fallback=True))


def test_last_prices_with_shuffled_files_restarts_and_a_replay(spark, data_root, scratch):
    folder = f"{data_root}/sf0.01"
    log = message_log(spark, folder)
    slot = F.pmod(F.xxhash64("offset", "partition"), F.lit(6))
    board = PriceBoard(spark, f"{scratch}/board")
    for run in (range(3), range(3, 6)):
        for i in run:
            log.where(slot == i).coalesce(1).write.parquet(f"{scratch}/landing/segment={i}")
        stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
        stream_prices_to_board(stream, board, f"{scratch}/checkpoint", whole_every=2)
    want = latest_prices(placed_ticks(spark, folder, fallback=True))
    read = lambda: {r.symbol: (r.price, utc(r.event_ts), r.partition, r.offset) for r in board.read().collect()}
    assert read() == want
    old = json.dumps({"close": 1.0, "symbol": next(s for s in want if s), "timestamp": 0}).encode()  # made up: a very late tick
    late = spark.createDataFrame([(0, 10**9, None, old, dt.datetime(2025, 6, 30))], log.schema)
    late.coalesce(1).write.parquet(f"{scratch}/landing/segment=6")
    stream = spark.readStream.schema(log.schema).option("recursiveFileLookup", "true").parquet(f"{scratch}/landing")
    stream_prices_to_board(stream, board, f"{scratch}/checkpoint")
    assert read() == want
