"""candleflow: market-tick bars on Spark.

Turns raw tick feeds (CSV lines and loosely typed JSON messages) into per-symbol
event-time bars, keeps a keyed bar store up to date, and answers dashboard
queries over the bars. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code serves batch backfills and
Structured Streaming jobs.
"""

from candleflow.config import DEFAULTS, use_utc, run_folder

__all__ = ["DEFAULTS", "use_utc", "run_folder"]
