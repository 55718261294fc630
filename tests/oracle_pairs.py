"""Jobs paired with the reference SQL that states their result."""

PAIRS = {
    "csv_line_scan": "feed_data_lines",
    "parse_mixed_ticks": "feed_ticks",
    "parse_wide_ticks": "feed_wide_ticks",
    "parse_narrow_ticks": "feed_narrow_ticks",
    "reject_malformed": "feed_rejects",
    "reject_report": "feed_reject_report",
    "csv_layout_mix": "feed_layout_mix",
    "csv_history_bars": "feed_history_bars",
    "time_range_filter": "store_range_documents",
    "avg_price_by_symbol": "hourly_mean_price",
    "volume_by_symbol": "hourly_volume",
    "price_range": "hourly_price_range",
    "gap_fill_null": "hourly_bar_grid",
    "dashboard_avg_price": "hourly_mean_price_filled",
    "dashboard_volume": "hourly_volume_filled",
    "dashboard_price_range": "hourly_price_range_filled",
    "latest_bars": "latest_documents",
    "top_symbols_by_volume": "daily_top_volume_symbols",
    "bar_gaps": "stored_bar_gaps",
    "bar_emit_latency": "document_emit_latency",
    "store_duplicate_keys": "duplicate_store_keys",
    "bar_documents": "bar_write_documents",
    "batch_audit": "delivery_audit",
    "replayed_batches": "replayed_write_batches",
    "bar_write_latency": "write_latency_by_run",
    "consumer_lag": "group_lag",
    "consume_after_commits": "pending_after_commits",
    "dedup_message_log": "unique_log",
    "duplicate_messages": "repeated_payloads",
}
