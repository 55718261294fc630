"""Plan guards over the catalog's batch jobs: no pairwise joins, no Python in the hot path."""

import pytest

from candleflow.plans import catalog

PURE_JOBS = [
    "decode_envelope", "resolve_event_time", "resolve_price", "resolve_volume", "resolve_symbol",
    "decode_failures", "alias_usage", "event_time_sources", "minute_bars", "hourly_bars", "daily_bars",
    "symbol_activity", "csv_history_bars", "reconcile_store_with_log", "reconcile_summary", "topic_peek",
    "consumer_lag", "consume_after_commits", "duplicate_messages", "message_rate", "arrival_delay_quantiles",
    "approx_distinct_symbols", "approx_price_quantiles", "approx_heavy_symbols", "csv_line_scan",
    "parse_mixed_ticks", "parse_wide_ticks", "parse_narrow_ticks", "reject_malformed", "reject_report",
    "csv_layout_mix", "stamp_ingest_time", "encode_tick_json", "time_range_filter", "avg_price_by_symbol",
    "volume_by_symbol", "price_range", "gap_fill_null", "dashboard_avg_price", "dashboard_volume",
    "dashboard_price_range", "latest_bars", "top_symbols_by_volume", "bar_gaps", "bar_emit_latency",
    "store_duplicate_keys", "bar_documents", "bar_line_protocol", "replayed_batches", "bar_write_latency",
    "hourly_candles", "day_ticker", "price_bands", "redelivered_files", "downsample_old_bars", "repair_price_spikes",
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("job", PURE_JOBS)
def test_plan_has_no_pairwise_join_or_python(spark, data_root, job):
    df = getattr(catalog, job)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [f for f in FORBIDDEN if f in plan]
    assert not found, (job, found)


def test_symbol_folding_runs_on_distinct_symbols(spark, data_root):
    df = catalog.symbol_variants(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "CartesianProduct" not in plan
    # The Python step sits above the per-symbol aggregate, not over raw messages.
    assert plan.index("ArrowEvalPython") < plan.rindex("HashAggregate")
