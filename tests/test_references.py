"""Each job against its DuckDB reference statement, on sf0.01 and on the odd tables."""

import pytest

from eventide.plans import access, behavior, extensions, keyed, logins, marketing, orders, sensors, stores, streams, text
from tests.compare import assert_same

CASES = [
    (behavior.behavior_rows, behavior.BEHAVIOR_INGEST_SQL),
    (behavior.hot_items, behavior.HOT_ITEMS_SQL),
    (behavior.hot_items_sql, behavior.HOT_ITEMS_SQL),
    (behavior.sliding_item_counts, behavior.SLIDING_ITEM_COUNTS_SQL),
    (behavior.page_views_hourly, behavior.PAGE_VIEWS_HOURLY_SQL),
    (behavior.unique_visitors_hourly, behavior.UNIQUE_VISITORS_HOURLY_SQL),
    (access.access_log_ingest, access.ACCESS_LOG_INGEST_SQL),
    (access.hot_urls, access.HOT_URLS_SQL),
    (keyed.keyed_times_ingest, keyed.KEYED_TIMES_INGEST_SQL),
    (keyed.watermark_audit, keyed.WATERMARK_AUDIT_SQL),
    (keyed.union_watermark, keyed.UNION_WATERMARK_SQL),
    (keyed.late_rows_split, keyed.LATE_ROWS_SPLIT_SQL),
    (keyed.late_windows_split, keyed.LATE_WINDOWS_SPLIT_SQL),
    (keyed.window_count_watermark, keyed.WINDOW_COUNT_WATERMARK_SQL),
    (keyed.late_window_lines, keyed.LATE_WINDOW_LINES_SQL),
    (keyed.late_window_updates, keyed.LATE_WINDOW_UPDATES_SQL),
    (keyed.early_window_counts, keyed.EARLY_WINDOW_COUNTS_SQL),
    (keyed.event_time_timers, keyed.EVENT_TIME_TIMERS_SQL),
    (logins.login_fail_consecutive, logins.LOGIN_FAIL_CONSECUTIVE_SQL),
    (logins.login_fail_repeated, logins.LOGIN_FAIL_REPEATED_SQL),
    (orders.order_timeout, orders.ORDER_TIMEOUT_SQL),
    (sensors.window_min_temp, sensors.WINDOW_MIN_TEMP_SQL),
    (sensors.window_avg_temp, sensors.WINDOW_AVG_TEMP_SQL),
    (sensors.window_high_low, sensors.WINDOW_HIGH_LOW_SQL),
    (sensors.sql_tumble_count, sensors.SQL_TUMBLE_COUNT_SQL),
    (sensors.sql_hop_count, sensors.SQL_HOP_COUNT_SQL),
    (sensors.sensor_tumble_counts, sensors.SENSOR_TUMBLE_COUNTS_SQL),
    (sensors.running_max_temp, sensors.RUNNING_MAX_TEMP_SQL),
    (sensors.sensor_group_count, sensors.SENSOR_GROUP_COUNT_SQL),
    (sensors.temp_top2, sensors.TEMP_TOP2_SQL),
    (sensors.temp_side_outputs, sensors.TEMP_SIDE_OUTPUTS_SQL),
    (sensors.retract_changelog, sensors.RETRACT_CHANGELOG_SQL),
    (sensors.smoke_temp_alert, sensors.SMOKE_TEMP_ALERT_SQL),
    (sensors.gated_readings, sensors.GATED_READINGS_SQL),
    (extensions.udaf_mean_temp, sensors.UDAF_MEAN_TEMP_SQL),
    (extensions.table_aggregate_job, extensions.TABLE_AGGREGATE_SQL),
    (extensions.window_apply_job, extensions.WINDOW_APPLY_SQL),
    (extensions.hot_spells, extensions.HOT_SPELLS_SQL),
    (stores.latest_temp_upsert, stores.LATEST_TEMP_UPSERT_SQL),
    (stores.latest_temp_kv, stores.LATEST_TEMP_KV_SQL),
    (stores.reading_documents, stores.READING_DOCUMENTS_SQL),
    (stores.behavior_to_topic, stores.BEHAVIOR_TO_TOPIC_SQL),
    (text.tokenize, text.TOKENIZE_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
    (text.word_count_running, text.WORD_COUNT_RUNNING_SQL),
    (text.token_maps, text.TOKEN_MAPS_SQL),
    (text.filter_word_lines, text.FILTER_WORD_LINES_SQL),
    (text.lateral_split, text.LATERAL_SPLIT_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.click_browse_interval_join, marketing.CLICK_BROWSE_INTERVAL_JOIN_SQL),
    (marketing.click_browse_window_join, marketing.CLICK_BROWSE_WINDOW_JOIN_SQL),
    (marketing.merged_activity, marketing.MERGED_ACTIVITY_SQL),
    (streams.append_stream, streams.APPEND_STREAM_SQL),
    (streams.checkpointed_ingest, streams.CHECKPOINTED_INGEST_SQL),
    (streams.hot_items_stream, streams.HOT_ITEMS_STREAM_SQL),
    (streams.page_views_stream, streams.PAGE_VIEWS_STREAM_SQL),
    (streams.hot_urls_stream, streams.HOT_URLS_STREAM_SQL),
    (streams.marketing_by_channel_stream, streams.MARKETING_BY_CHANNEL_STREAM_SQL),
    (streams.login_fail_stream, streams.LOGIN_FAIL_STREAM_SQL),
    (streams.order_timeout_stream, streams.ORDER_TIMEOUT_STREAM_SQL),
    (streams.late_corrections_stream, streams.LATE_CORRECTIONS_STREAM_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
def test_job_matches_reference(spark, data_root, dataset, job, sql):
    import os

    data_dir = os.path.join(data_root, dataset)
    assert_same(job(spark, data_dir), data_dir, sql)
