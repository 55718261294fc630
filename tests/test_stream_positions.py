"""Starting positions, audits of micro-batches, and deliveries to external databases, on rows made up for the tests."""

import datetime as dt
import glob
import json
import os

import pytest

from candleflow.functions.payload import raw_payload
from candleflow.plans.delivery import AUDIT_SCHEMA, Sinks, deliver
from candleflow.sources import points
from fake_clients import FolderDocumentClient, FolderPointSender

LOG = "partition int, offset bigint, key binary, value binary, timestamp timestamp"
T0 = dt.datetime(2024, 1, 1)
WRITES = (
    "run_id int, batch_id bigint, written_at timestamp, symbol string, window_start timestamp, window_end timestamp, "
    "avg_price double, max_price double, min_price double, sum_volume double, count_trades bigint"
)


def _write(minute, price, at):
    start = T0 + dt.timedelta(minutes=minute)
    return (0, at, T0 + dt.timedelta(hours=at), "A", start, start + dt.timedelta(minutes=1), price, price, price, 1.0, 1)


def test_text_after_an_object_is_no_object(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1}]', '[{"a":1}]', "", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.p for r in rows.select("i", raw_payload("t").alias("p")).orderBy("i").collect()]
    assert found == [{"a": "1"}, {"a": "1"}] + [None] * 7


def test_delivery_reaches_external_databases_and_replays_replace_their_audit(spark, scratch):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_clients.py"))
    os.makedirs(f"{scratch}/db")
    docs, series = f"{scratch}/db", f"{scratch}/series"
    sinks = Sinks(
        f"{scratch}/store", f"{scratch}/points", f"{scratch}/audit",
        document_client=lambda: FolderDocumentClient(docs), point_sender=lambda: FolderPointSender(series),
    )
    writes = spark.createDataFrame([_write(0, 3.0, 3), _write(0, 1.0, 1), _write(0, 2.0, 2), _write(1, 5.0, 1)], WRITES)
    assert deliver(spark, writes, "b", sinks).count() == 3
    sent = [d for p in glob.glob(f"{docs}/*.json") for _, d in json.load(open(p))]
    assert sorted(d["avg_price"] for d in sent) == [3.0, 5.0]
    lines = [x for p in glob.glob(f"{series}/metrics/*.txt") for x in open(p).read().split("\n")]
    assert len(lines) == 4
    same_bar = [x for x in lines if x.endswith(lines[0].split(" ")[-1])]
    prices = [float(x.split("avg_price=")[1].split(",")[0]) for x in same_bar]
    assert prices == sorted(prices)  # the last write of a bar comes last
    assert deliver(spark, writes, "b", sinks).count() == 3
    assert points.read_audit(spark, sinks.audit_path, AUDIT_SCHEMA).count() == 3
