"""Plan shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    A one-element explode gives the value its own plan node. Catalyst then
    neither inlines the expression into every later reference nor copies it
    into filters that it pushes further down (for example below the
    repartition that spreads a single-file scan over the cores), so costly
    parsing such as JSON decoding runs once, after the data is spread.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def fence(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with ``columns`` passed through a one-row explode.

    Compute costly columns in an ordinary projection first (where Catalyst
    shares repeated subexpressions), then fence them: a later filter on them
    stays above the fence instead of being pushed below it and evaluating the
    same expressions a second time.
    """
    others = [c for c in df.columns if c not in columns]
    packed = F.struct(*[F.col(c) for c in columns])
    return df.select(*others, F.explode(F.array(packed)).alias("_fenced")).select(
        *others, *[F.col(f"_fenced.{c}").alias(c) for c in columns]
    )
