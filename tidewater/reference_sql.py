"""DuckDB SQL stating what some queries return, used as independent checks.

Each statement runs over the input tables registered as views under their
own names.  Only queries whose result SQL can state exactly are listed.
"""

ROUTING_STATUS_SQL = """
SELECT kafka_topic, target_table, scd_type, business_key_cols, is_active
FROM topic_routes ORDER BY kafka_topic
"""

LATE_EVENT_PROFILE_SQL = """
WITH late AS (
  SELECT event_ts, source_file,
         CAST(trunc((epoch_us(file_modified) - epoch_us(event_ts)) / 1000000.0) AS BIGINT) AS lateness_s
  FROM network_events WHERE event_ts IS NOT NULL)
SELECT CAST(event_ts AS DATE) AS event_date,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE lateness_s > 3600) AS late_1h,
       COUNT(*) FILTER (WHERE lateness_s > 86400) AS late_1d,
       MAX(lateness_s) AS max_lateness_s,
       COUNT(DISTINCT source_file) AS files
FROM late GROUP BY 1
"""

RAW_EVENT_HEALTH_SQL = """
SELECT COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE event_id IS NULL) AS null_event_ids,
       COUNT(*) - (COUNT(DISTINCT event_id) + MAX(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END)) AS duplicate_events,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM network_events)) AS exact_repeats,
       MAX(file_modified) AS latest_file_modified,
       COUNT(*) FILTER (WHERE file_modified > event_ts + INTERVAL 1 HOUR) AS late_rows
FROM network_events
"""

ORACLE_SQL = {
    "routing_status": ROUTING_STATUS_SQL,
    "late_event_profile": LATE_EVENT_PROFILE_SQL,
    "raw_event_health": RAW_EVENT_HEALTH_SQL,
}
