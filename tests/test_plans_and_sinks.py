from pyspark.sql import functions as F

from candleflow.operators import decode as D
from candleflow.operators.bars import aggregate_bars
from candleflow.operators.forecast import split_column, train_and_score, wide_training_rows
from candleflow.sources.tables import feed_lines, message_log


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_bar_plan_parses_json_once_without_python(spark, sf001):
    plan = _plan(aggregate_bars(D.canonical_ticks(message_log(spark, sf001))))
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    scan = _plan(message_log(spark, sf001).select("partition", "offset").where("offset > 5"))
    assert "ReadSchema: struct<partition:int,offset:bigint>" in scan and "GreaterThan(offset,5)" in scan


def test_forecast_split_is_stable_and_disjoint(spark, sf001):
    rows = wide_training_rows(feed_lines(spark, sf001)).withColumn("split", split_column(0.2))
    a = {(r.file_name, r.line_no): r.split for r in rows.collect()}
    b = {(r.file_name, r.line_no): r.split for r in rows.collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    assert rows.where(F.col("target").isNull()).count() == 0


def test_forecast_split_keeps_equal_lines_together(spark, sf001):
    lines = feed_lines(spark, sf001)
    sent_again = lines.withColumn("file_name", F.concat(F.lit("again-"), "file_name"))
    rows = wide_training_rows(lines.unionByName(sent_again)).withColumn("split", split_column(0.2))
    assert rows.groupBy("line_key").agg(F.countDistinct("split").alias("n")).where("n > 1").isEmpty()


def test_forecast_report_is_held_against_the_mean(spark, sf001):
    lines = feed_lines(spark, sf001)
    report = {(r["model"], r["split"]): r for r in train_and_score(lines).collect()}
    assert set(report) == {(m, s) for m in ("linear", "mean_baseline") for s in ("train", "test")}
    data = wide_training_rows(lines).withColumn("split", split_column(0.2)).select("split", "target").collect()
    train = [r.target for r in data if r.split == "train"]
    test = [r.target for r in data if r.split == "test"]
    mean = sum(train) / len(train)
    rmse = (sum((t - mean) ** 2 for t in test) / len(test)) ** 0.5
    row = report["mean_baseline", "test"]
    assert row.rows == len(test) and abs(row.rmse - rmse) < 1e-9
    # Least squares with an intercept can't be worse than the mean where it was fitted.
    assert report["linear", "train"].rmse <= report["mean_baseline", "train"].rmse + 1e-12
