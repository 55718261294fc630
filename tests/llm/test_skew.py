"""Joins with hot keys: same rows as a plain join, and no shuffle of the hot rows."""

from pyspark.sql import functions as F

from candleflow.llm.line_dedup import without_repeated_lines
from candleflow.llm.skew import heavy_keys, join_by_key


def test_heavy_keys_are_joined_by_broadcast(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, -1).when(F.col("id") % 3 == 1, F.col("id")).alias("k"))
    assert heavy_keys(rows, "k") == [-1] and heavy_keys(rows.limit(0), "k") == []
    found = rows.groupBy("k").agg(F.min("id").alias("first"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for how in ("inner", "left_semi"):
            joined = join_by_key(rows, found, ["k"], "k", how)
            assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, rows.join(found, "k", how).select(*joined.columns).collect()))
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "SortMergeJoin" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_line_that_all_documents_hold(spark):
    common = "this line stands at the top of every page"
    texts = [f"{common}\n{common if i % 2 else common.replace('page', f'page{i}')}\nown words of number {i} {i * 7} {i * 13}" for i in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).select("row.*").collect()}
    own = [t.split("\n")[2] for t in texts]
    assert got == {i: f"{common}\n{line}" if i == 0 else line for i, line in enumerate(own)}
