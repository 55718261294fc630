"""A live price board: the latest known price of every symbol.

The latest tick is a maximum, by event time, then broker time, partition and offset.
So the newest ticks of micro-batches merge in any order, and late ticks, repeated
messages and replayed batches need no watermark and no state store: the board itself
is the state, one row per symbol, and no symbol ever expires.

Layout: ``ROOT/batch=N`` holds the newest tick of each symbol in micro-batch N. Every
so often a batch writes the whole board instead and marks it; readers merge the
batches from the newest whole board on. A board belongs to one checkpoint, whose
batch numbers it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleflow.operators.candles import TICK_ORDER
from candleflow.operators.decode import canonical_ticks
from candleflow.sources import fs
from candleflow.streaming.bars import run_foreach_batch

WHOLE_MARKER = "_WHOLE"
BOARD_SCHEMA = "symbol string, event_ts timestamp, timestamp timestamp, partition int, offset bigint, price double"


def newest(ticks: DataFrame) -> DataFrame:
    """The newest row of each symbol, from rows with the columns of a board."""
    latest = F.max(F.struct(*TICK_ORDER, "price")).alias("t")
    return ticks.groupBy("symbol").agg(latest).select("symbol", "t.*")


class PriceBoard:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _parts(self, before: int | None) -> DataFrame:
        numbers = sorted((int(d[6:]) for d in fs.list_dirs(self.spark, self.root) if d.startswith("batch=")), reverse=True)
        paths = []
        for n in numbers:
            folder = f"{self.root}/batch={n}"
            if (before is None or n < before) and fs.exists(self.spark, f"{folder}/_SUCCESS"):
                paths.append(folder)
                if fs.exists(self.spark, f"{folder}/{WHOLE_MARKER}"):
                    break
        if not paths:
            return self.spark.createDataFrame([], BOARD_SCHEMA)
        return self.spark.read.schema(BOARD_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """The current board, one row per symbol."""
        return newest(self._parts(None))

    def update(self, ticks: DataFrame, batch_id: int, whole: bool = False) -> None:
        """Enter a micro-batch of ticks; ``whole`` writes all symbols, so that reads can start here."""
        rows = newest(ticks.unionByName(self._parts(batch_id)) if whole else ticks)
        rows.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}")
        if whole:
            fs.touch(self.spark, f"{self.root}/batch={batch_id}/{WHOLE_MARKER}")


def stream_prices_to_board(messages: DataFrame, board: PriceBoard, checkpoint: str, whole_every: int = 100) -> None:
    """Keep the board current while messages arrive; undated ones count at their broker time."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ticks = canonical_ticks(batch, fallback=F.col("timestamp"), dedup=False, keep=["timestamp"])
        priced = ticks.where(F.col("close").isNotNull()).select("symbol", *TICK_ORDER, F.col("close").alias("price"))
        board.update(priced, batch_id, whole=(batch_id + 1) % whole_every == 0)

    run_foreach_batch(messages, each_batch, checkpoint)
