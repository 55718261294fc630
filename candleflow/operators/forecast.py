"""A model of the wide feed's target return, trained and scored with Spark ML.

Features are scale-free transforms of the line's fields (returns and ranges
relative to the open, vwap relative to the close, log volume and log count),
so one model serves assets whose prices differ by orders of magnitude. Rows
are split into train and held-out test by a hash of the line's text, so a line
that was sent again under another file name never lies on both sides. The report compares the
model with the baseline that always predicts the training mean.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleflow.functions import feed as L
from candleflow.functions.plan import with_computed_once
from candleflow.operators.feed import classify_lines

FEATURES = ["ret_oc", "range_hl", "vwap_gap", "log_volume", "log_count"]


def wide_training_rows(lines: DataFrame) -> DataFrame:
    """Accepted wide lines with a numeric target and the model's features."""
    wide = classify_lines(lines).where(F.col("kind") == "wide")

    def num(name):
        return L.number_value(F.get(F.col("parts"), L.WIDE_FIELDS.index(name)))

    names = ("count", "open", "high", "low", "close", "volume", "vwap", "target")
    values = F.struct(*[num(n).alias(n) for n in names])
    rows = with_computed_once(wide.select("file_name", "line_no", F.xxhash64("line").alias("line_key"), "parts"), "v", values).select(
        "file_name", "line_no", "line_key", "v.*"
    )
    feats = rows.select(
        "file_name",
        "line_no",
        "line_key",
        "target",
        ((F.col("close") - F.col("open")) / F.col("open")).alias("ret_oc"),
        ((F.col("high") - F.col("low")) / F.col("open")).alias("range_hl"),
        ((F.col("vwap") - F.col("close")) / F.col("close")).alias("vwap_gap"),
        F.log1p("volume").alias("log_volume"),
        F.log1p("count").alias("log_count"),
    )
    complete = F.col("target").isNotNull()
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull() & ~F.isnan(f) & (F.abs(F.col(f)) < F.lit(float("inf")))
    return feats.where(complete)


def split_column(test_share: float = 0.2):
    bucket = F.pmod(F.col("line_key"), F.lit(1000))
    return F.when(bucket < int(test_share * 1000), "test").otherwise("train")


def train_and_score(lines: DataFrame, test_share: float = 0.2, reg: float = 0.0) -> DataFrame:
    """Fit on the train split, score both splits; one row per (model, split) that has rows.

    The features are checkpointed, so the feed is parsed once, and all errors
    come from one aggregation.
    """
    data = wide_training_rows(lines).withColumn("split", split_column(test_share)).checkpoint()
    train = data.where(F.col("split") == "train")
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="target", regParam=reg, elasticNetParam=0.0),
        ]
    )
    mean = train.select(F.avg("target")).first()[0]
    predicted = F.array(
        F.struct(F.lit("linear").alias("model"), F.col("prediction").alias("value")),
        F.struct(F.lit("mean_baseline").alias("model"), F.lit(mean).alias("value")),
    )
    scored = pipe.fit(train).transform(data).select("split", "target", F.explode(predicted).alias("p"))
    error = F.col("target") - F.col("p.value")
    return (
        scored.groupBy(F.col("p.model").alias("model"), "split")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(error)).alias("mae"),
            (1 - F.try_divide(F.avg(error * error), F.var_pop("target"))).alias("r2"),
        )
    )
