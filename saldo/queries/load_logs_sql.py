"""The load log queries in DuckDB SQL."""

LATEST_LOAD_RUN = """
SELECT log_id, r.action_date AS run_started_at, table_name,
       count(*) FILTER (t.action_type = 'start') AS starts,
       count(*) FILTER (t.action_type = 'finish') AS finishes, max(t.action_date) AS last_action_at
FROM logs_total r LEFT JOIN logs_tables t ON process_log_id = log_id
WHERE log_id = (SELECT max(log_id) FROM logs_total WHERE action_type = 'start')
GROUP BY ALL
"""

TABLE_LOAD_DURATIONS = """
WITH loads AS (
    SELECT process_log_id, table_name, count(*) FILTER (action_type = 'start') AS starts,
           min(epoch_us(action_date)) FILTER (action_type = 'start') AS began,
           max(epoch_us(action_date)) FILTER (action_type = 'finish') AS ended,
           CASE WHEN ended >= began THEN (ended - began) / 1e6 END AS duration
    FROM (SELECT DISTINCT * FROM logs_tables WHERE COLUMNS(*) IS NOT NULL)
    GROUP BY process_log_id, table_name HAVING starts > 0
)
SELECT table_name, date_trunc('month', make_timestamp(began))::DATE AS month_start,
       count(*) AS loads, count(duration) AS finished_loads,
       count(*) FILTER (starts > 1) AS retried_loads, median(duration) AS median_seconds,
       max(duration) AS max_seconds
FROM loads GROUP BY ALL
"""
