import datetime as dt


from candleflow.functions.lineproto import point_line
from candleflow.operators import serving as S
from candleflow.operators import store as ST

DOC_SCHEMA = (
    "doc_id string, symbol string, window_start string, window_end string, avg_price double, "
    "max_price double, min_price double, sum_volume double, count_trades bigint"
)
WRITE_SCHEMA = (
    "run_id int, batch_id bigint, symbol string, window_start timestamp, window_end timestamp, avg_price double, "
    "max_price double, min_price double, sum_volume double, count_trades bigint, written_at timestamp"
)
T0 = dt.datetime(2024, 1, 1)


def _m(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _write(run, batch, sym, minute, count, avg=10.0, written=0):
    return (run, batch, sym, _m(minute), _m(minute + 1), avg, avg, avg, None, count, _m(100 + written))


def test_upsert_replaces_and_is_idempotent(spark):
    docs = spark.createDataFrame(
        [
            ("65920080" + "0" * 16, "A", "2024-01-01T00:00:00", "2024-01-01T00:01:00", 1.0, 1.0, 1.0, 5.0, 2),
            ("65920081" + "0" * 16, "A", "2024-01-01T00:00:00", "2024-01-01T00:01:00", 2.0, 2.0, 2.0, 6.0, 2),
            ("65920082" + "0" * 16, None, "2024-01-01T00:01:00", "2024-01-01T00:02:00", 3.0, 3.0, 3.0, 1.0, 1),
        ],
        DOC_SCHEMA,
    )
    writes = spark.createDataFrame(
        [
            _write(0, 0, "A", 0, 3, avg=12.0, written=1),  # replaces the store's two copies
            _write(0, 1, None, 1, 4, avg=None, written=2),  # null symbol matches null; null overwrites
            _write(0, 2, None, 1, 5, avg=None, written=3),
            _write(1, 0, "B", 2, 1, written=1),  # new key
        ],
        WRITE_SCHEMA,
    )
    once = ST.upsert(docs, writes)
    rows = {(r.symbol, r.window_start): r for r in once.collect()}
    assert len(rows) == 3
    a = rows[("A", "2024-01-01T00:00:00")]
    assert (a.count_trades, a.avg_price, a.sum_volume, a.doc_id) == (3, 12.0, None, "65920081" + "0" * 16)
    n = rows[(None, "2024-01-01T00:01:00")]
    assert (n.count_trades, n.avg_price) == (5, None)
    b = rows[("B", "2024-01-01T00:02:00")]
    assert len(b.doc_id) == 24 and int(b.doc_id, 16) >= 0
    twice = ST.upsert(once, writes)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_documents_and_points(spark):
    bars = spark.createDataFrame(
        [("BTC USD", _m(0), _m(1), 15.0, 20.0, 10.0, None, 2), (None, _m(0), _m(1), None, None, None, None, 1),
         ("a=b,c", _m(0), _m(1), 1e-7, 12345678.5, 0.5, 3.0, 1)],
        "symbol string, window_start timestamp, window_end timestamp, avg_price double, max_price double, "
        "min_price double, sum_volume double, count_trades bigint",
    )
    doc = ST.bar_documents(bars).collect()[0]
    assert (doc.window_start, doc.window_end, doc.sum_volume) == ("2024-01-01T00:00:00", "2024-01-01T00:01:00", None)
    lines = [r.line for r in bars.select(point_line("symbol", "window_start").alias("line")).collect()]
    assert lines[0] == "crypto_agg,symbol=BTC\\ USD avg_price=15.0,max_price=20.0,min_price=10.0,count_trades=2i 1704067200000000000"
    assert lines[1] == "crypto_agg,symbol=None count_trades=1i 1704067200000000000"
    tag, fields, ns = lines[2].split(" ")
    assert tag == "crypto_agg,symbol=a\\=b\\,c" and ns == "1704067200000000000"
    values = dict(f.split("=") for f in fields.split(","))
    assert float(values["avg_price"]) == 1e-7 and "E" not in values["avg_price"]
    assert float(values["max_price"]) == 12345678.5 and values["count_trades"] == "1i"


def _panel_docs(spark):
    rows = [
        (0, "A", 10, 8, 12, 6.0, 3), (1, "A", 20, 20, 20, 1.0, 1), (1, "B", 100, 90, 110, None, 2),
        (4, "A", 30, 30, 30, 2.0, 1), (6, "C", 5, 5, 5, 9.0, 1),
    ]
    return spark.createDataFrame(
        [
            (f"{0x65920080 + i:08x}" + "0" * 16, s, _m(m).strftime("%Y-%m-%dT%H:%M:%S"),
             _m(m + 1).strftime("%Y-%m-%dT%H:%M:%S"), float(a), float(hi), float(lo), v, c)
            for i, (m, s, a, lo, hi, v, c) in enumerate(rows)
        ],
        DOC_SCHEMA,
    )


def test_dashboard_panels(spark):
    docs = _panel_docs(spark)
    start, end = "2024-01-01 00:00:00", "2024-01-01 00:06:00"
    mean = {(r.bucket.minute, r.symbol): r.mean_price for r in S.avg_price_by_symbol(docs, start, end, "2 minutes", fill=True).collect()}
    assert mean == {(0, "A"): 15.0, (2, "A"): None, (4, "A"): 30.0, (0, "B"): 100.0, (2, "B"): None, (4, "B"): None}
    vol = {(r.bucket.minute, r.symbol): r.total_volume for r in S.volume_by_symbol(docs, start, end, "2 minutes", fill=True).collect()}
    assert vol[(0, "A")] == 7.0 and vol[(0, "B")] is None and vol[(4, "A")] == 2.0
    rng = {r.bucket.minute: (r.min_price, r.max_price) for r in S.price_range(docs, start, end, "2 minutes", fill=True).collect()}
    assert rng == {0: (8.0, 110.0), 2: (None, None), 4: (30.0, 30.0)}
    latest = [(r.rank, r.symbol) for r in S.latest_documents(docs, 3).collect()]
    assert latest == [(1, "C"), (2, "A"), (3, "B")]
    empty = S.avg_price_by_symbol(docs, "2025-01-01 00:00:00", "2025-01-02 00:00:00", "1 hour", fill=True)
    assert empty.count() == 0


def test_gap_fill_has_no_cross_join(spark):
    docs = _panel_docs(spark)
    plan = S.gap_fill_counts(docs, "2024-01-01 00:00:00", "2024-01-01 00:06:00", "1 minute")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
