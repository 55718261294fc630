"""Whole jobs over the real tables against plain-Python versions of their rules."""

import datetime as dt
import json
import math

import pytest

import brute
from candleflow.operators import decode as D
from candleflow.operators.bars import aggregate_bars
from candleflow.plans import catalog
from candleflow.sources.tables import bar_docs, bar_writes, message_log

UTC = dt.timezone.utc


def _utc(ts):
    return None if ts is None else (ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC))


def _json_text(v):
    """A decoded JSON value as the payload map shows it."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, float) and not math.isfinite(v):
        return "NaN" if math.isnan(v) else ("Infinity" if v > 0 else "-Infinity")
    return json.dumps(v, separators=(",", ":"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_envelope_and_failures(spark, data_root, folder):
    log = message_log(spark, f"{data_root}/{folder}")
    raw = {}
    for r in log.collect():
        raw.setdefault((r.partition, r.offset), (r.key, r.value))
    env = {(r.partition, r.offset): r for r in D.decode_envelope(log).collect()}
    assert env.keys() == raw.keys()
    for mid, (k, v) in raw.items():
        obj = brute.decode_object(v)
        got = env[mid]
        assert got.k == (None if k is None else k.decode("utf-8", errors="replace"))
        if obj is None:
            assert got.data is None, mid
            continue
        written = json.loads(v.decode("utf-8", errors="replace"), parse_float=str, parse_int=str, object_pairs_hook=brute._first_pairs)
        assert set(got.data) == set(obj), mid
        for key, val in obj.items():
            text = got.data[key]
            if isinstance(val, (int, float)) and not isinstance(val, bool) and math.isfinite(val):
                assert text == written[key], (mid, key, text, val)
            elif isinstance(val, (dict, list)):
                assert json.loads(text) == val, (mid, key)
            else:
                assert text == _json_text(val), (mid, key, text, val)
    failures = {(r.partition, r.offset): r.reason for r in D.decode_failures(log).collect()}
    expected = {mid: brute.json_kind(v) for mid, (_, v) in raw.items()}
    assert failures == {m: k for m, k in expected.items() if k != "object"}


def test_upsert_job_against_python(spark, data_root):
    folder = f"{data_root}/sf0.01"
    store = {}
    for d in bar_docs(spark, folder).collect():
        key = (d.symbol, d.window_start)
        if key not in store or d.doc_id > store[key]["doc_id"]:
            store[key] = d.asDict()
    latest = {}
    for w in bar_writes(spark, folder).collect():
        ws = _utc(w.window_start).strftime("%Y-%m-%dT%H:%M:%S")
        key = (w.symbol, ws)
        rank = (_utc(w.written_at), w.run_id, w.batch_id)
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, w)
    expected = {k: (v["window_end"], v["avg_price"], v["count_trades"]) for k, v in store.items()}
    for key, (_, w) in latest.items():
        expected[key] = (_utc(w.window_end).strftime("%Y-%m-%dT%H:%M:%S"), w.avg_price, w.count_trades)
    out = catalog.upsert_bar_writes(spark, folder).collect()
    got = {(r.symbol, r.window_start): (r.window_end, r.avg_price, r.count_trades) for r in out}
    assert got == expected
    ids = [r.doc_id for r in out]
    assert len(set(ids)) == len(ids) and all(len(i) == 24 for i in ids)
    for r in out:
        if (r.symbol, r.window_start) in store:
            assert r.doc_id == store[(r.symbol, r.window_start)]["doc_id"]


def test_streams_equal_batch(spark, data_root):
    folder = f"{data_root}/sf0.01"
    batch = aggregate_bars(D.canonical_ticks(message_log(spark, folder)), "1 hour")
    streamed = catalog.stream_hourly_bars(spark, folder)
    # The processing-time fallback puts the watermark at the wall clock, so every
    # historical bar is closed when the single-batch stream drains.
    def keyed(df):
        return {(r.window_start, r.symbol): r for r in df.collect()}

    b, st = keyed(batch), keyed(streamed)
    assert b.keys() == st.keys()
    for k, r in b.items():
        o = st[k]
        assert (r.count_trades, r.max_price, r.min_price, r.window_end) == (o.count_trades, o.max_price, o.min_price, o.window_end)
        for m in ("avg_price", "sum_volume"):
            x, y = getattr(r, m), getattr(o, m)
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-12)
    ticks = catalog.stream_canonical_ticks(spark, folder).select("partition", "offset", "event_ts", "close", "volume", "symbol")
    expected = D.canonical_ticks(message_log(spark, folder))
    assert ticks.exceptAll(expected).count() == 0 and expected.exceptAll(ticks).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compacted_store_equals_one_merge(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    merged = {(r.symbol, r.window_start): tuple(r)[3:] for r in catalog.upsert_bar_writes(spark, folder).collect()}
    rows = catalog.store_compaction(spark, folder).collect()
    assert {(r.symbol, r.window_start): tuple(r)[4:] for r in rows} == merged and len(rows) == len(merged)
    exported = {}
    for r in bar_docs(spark, folder).collect():
        exported[r.symbol, r.window_start] = max(exported.get((r.symbol, r.window_start), ""), r.doc_id)
    ids = {(r.symbol, r.window_start): r.doc_id for r in rows}
    assert all(ids[k] == v for k, v in exported.items()) and len(set(ids.values())) == len(ids)
    assert all(str(r.day) == r.window_start[:10] for r in rows)
