"""DuckDB SQL that computes each stream's final state as a batch query over its full input."""

from saldo.queries.form101_sql import report
from saldo.queries.loading_sql import merged
from saldo.queries.turnover_sql import build_mart_query, select_legs_in_roubles
from saldo.queries.versions_sql import JANUARY_ACCOUNTS, join_effective_account
from saldo.schemas import BALANCES, POSTINGS

_FEED = """(
    SELECT DISTINCT *, make_timestamp(epoch_us(entered_at))::DATE AS entered_on FROM posting_feed
)"""

_FEED_WITH_VALID_KEYS = f"""(
    FROM {_FEED}
    WHERE oper_date IS NOT NULL AND credit_account_rk IS NOT NULL AND debet_account_rk IS NOT NULL
)"""

STREAM_EXTRACT_LOAD = f"""
SELECT on_date, account_rk, currency_rk, balance_out, file_id AS source_file_id
FROM ({merged(BALANCES)})
"""

STREAM_POSTINGS_UPSERT = f"""
WITH fed AS (
    SELECT oper_date, credit_account_rk, debet_account_rk,
           sum(credit_amount)::DECIMAL(19,4) AS credit_amount,
           sum(debet_amount)::DECIMAL(19,4) AS debet_amount, count(*) AS feed_postings
    FROM {_FEED_WITH_VALID_KEYS} GROUP BY ALL
)
FROM fed UNION ALL BY NAME
SELECT *, 0 AS feed_postings
FROM ft_posting_f ANTI JOIN fed USING (oper_date, credit_account_rk, debet_account_rk)
"""

STREAM_ACCOUNT_TURNOVER = build_mart_query(
    select_legs_in_roubles(_FEED_WITH_VALID_KEYS)
)

STREAM_FORM101 = report(tables={POSTINGS: f"FROM {_FEED_WITH_VALID_KEYS}"})

STREAM_LIVE_BALANCES = f"""
WITH totals AS (
    SELECT account_rk, count(*) AS legs, sum(coalesce(net, 0))::DECIMAL(29,4) AS net_debit,
           max(entered_at) AS last_entered_at
    FROM (
        SELECT entered_at, unnest([debet_account_rk, credit_account_rk]) AS account_rk,
               unnest([debet_amount, -credit_amount]) AS net
        FROM {_FEED_WITH_VALID_KEYS} WHERE oper_date >= DATE '2018-01-01'
    )
    GROUP BY ALL
)
SELECT account_rk, legs, net_debit,
       (balance_out + (3 - 2 * a_p) * net_debit)::DECIMAL(29,4) AS balance, last_entered_at
FROM totals
LEFT JOIN (FROM ft_balance_f WHERE on_date = DATE '2017-12-31') USING (account_rk)
LEFT JOIN {JANUARY_ACCOUNTS} USING (account_rk)
"""

STREAM_HOURLY_VOLUME = f"""
SELECT to_timestamp(floor(epoch_us(entered_at) / 3600e6) * 3600) AS hour_start, currency_rk,
       count(*) AS postings, sum(debet_amount)::DECIMAL(29,4) AS debet_total,
       max(debet_amount) AS debet_max
FROM {_FEED} f {join_effective_account("a", "f.debet_account_rk", "f.entered_on")}
GROUP BY ALL
"""

STREAM_BACKDATED_POSTINGS = f"""
SELECT oper_date, count(*) AS postings, count(*) FILTER (entered_on > oper_date) AS backdated,
       count(*) FILTER (entered_on > last_day(oper_date)) AS after_month_end,
       max(entered_on - oper_date)::INT AS max_delay_days, max(entered_at) AS last_entered_at
FROM {_FEED} WHERE oper_date IS NOT NULL GROUP BY ALL HAVING backdated > 0
"""

STREAM_DOUBLE_ENTRIES = f"""
SELECT posting_id, lag(posting_id) OVER twins AS previous_posting_id, entered_at,
       lag(entered_at) OVER twins AS previous_entered_at
FROM {_FEED_WITH_VALID_KEYS}
WINDOW twins AS (PARTITION BY {", ".join(POSTINGS.columns)} ORDER BY entered_at, posting_id)
QUALIFY epoch_us(entered_at) - epoch_us(previous_entered_at) <= 600000000
"""

STREAM_LOAD_MONITOR = """
SELECT log_id, r.action_date AS started_at, count(DISTINCT table_name) AS tables_finished,
       count(DISTINCT table_name) FILTER (t.action_date <= r.action_date + INTERVAL 30 MINUTES)
           AS tables_on_time,
       CASE WHEN tables_on_time >= 6 THEN 'on_time' WHEN tables_finished >= 6 THEN 'late'
            ELSE 'incomplete' END AS status
FROM logs_total r LEFT JOIN logs_tables t
ON process_log_id = log_id AND t.action_type = 'finish' AND t.action_date >= r.action_date
WHERE r.action_type = 'start' AND r.action_date IS NOT NULL
GROUP BY log_id, r.action_date
"""
