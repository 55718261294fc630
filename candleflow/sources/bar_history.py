"""A bar table that is replaced as a whole: ``ROOT/v=NNNNNN/*.parquet``.

For tables that stay small beside the bars they were made from, such as a
downsampled history. A version counts only once Spark has committed it, so readers
see the old bars until the new ones are complete, and a failed write changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candleflow.sources import fs


class BarHistory:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: list[str] = []

    def _versions(self) -> list[str]:
        names = sorted(n for n in fs.list_dirs(self.spark, self.root) if n.startswith("v="))
        return [f"{self.root}/{n}" for n in names if fs.exists(self.spark, f"{self.root}/{n}/_SUCCESS")]

    def read(self) -> DataFrame:
        """The newest complete version."""
        return self.spark.read.parquet(self._versions()[-1])

    def replace(self, bars: DataFrame) -> None:
        """Write ``bars``, which may come from ``read``, as the new version."""
        old = self._versions()
        number = int(old[-1].rsplit("=", 1)[1]) + 1 if old else 0
        path = f"{self.root}/v={number:06d}"
        bars.write.mode("overwrite").parquet(path)
        self._written.append(path)

    def remove_superseded(self) -> None:
        """Delete the versions before the newest, as far as this object wrote them."""
        newest = self._versions()[-1]
        for path in [p for p in self._written if p < newest]:
            fs.delete(self.spark, path)
            self._written.remove(path)
