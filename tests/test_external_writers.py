import glob
import json
import os

import pytest

from fake_clients import FolderDocumentClient, FolderPointSender
from candleflow.plans.delivery import document_points
from candleflow.sources.external import post_points, upsert_documents
from candleflow.sources.tables import bar_docs


@pytest.fixture(autouse=True)
def ship_fakes(spark):
    spark.sparkContext.addPyFile(os.path.join(os.path.dirname(__file__), "fake_clients.py"))


def test_document_bulks_cover_every_doc(spark, sf001, scratch):
    docs = bar_docs(spark, sf001)
    folder = f"{scratch}/docs"
    os.makedirs(folder)
    upsert_documents(docs, lambda: FolderDocumentClient(folder), bulk_size=100)
    ops = [op for p in glob.glob(f"{folder}/*.json") for op in json.load(open(p))]
    assert all(len(json.load(open(p))) <= 100 for p in glob.glob(f"{folder}/*.json"))
    assert len(ops) == docs.count()
    assert all(set(k) == {"symbol", "window_start"} for k, _ in ops)


def test_points_are_posted_and_failures_do_not_raise(spark, sf001, scratch):
    lines = document_points(bar_docs(spark, sf001))
    post_points(lines, lambda: FolderPointSender(f"{scratch}/ok"), chunk_lines=50)
    posted = [ln for p in glob.glob(f"{scratch}/ok/metrics/*.txt") for ln in open(p).read().split("\n")]
    assert sorted(posted) == sorted(r.line for r in lines.collect())
    post_points(lines, lambda: FolderPointSender(f"{scratch}/down", fail=True))
    assert glob.glob(f"{scratch}/down/metrics/*.txt") == []
