"""DuckDB SQL equivalents of the turnover queries."""

from saldo.queries.extracts_sql import select_accepted_rows
from saldo.queries.loading_sql import LOAD_ACCOUNTS, LOAD_EXCHANGE_RATES, LOAD_POSTINGS
from saldo.queries.versions_sql import (
    JANUARY_ACCOUNTS,
    KNOWN_RATES,
    LEGS,
    join_effective_account,
    select_posting_legs,
    join_effective_rate,
    is_valid_on,
)
from saldo.schemas import POSTINGS


def select_legs_in_roubles(
    postings: str = "ft_posting_f",
    accounts: str = "md_account_d",
    rates: str = "md_exchange_rate_d",
) -> str:
    """Return SQL for each leg per valid account and rate version, with unrounded ``roubles``."""
    return f"""
SELECT l.*, a.data_actual_date AS account_from, r.data_actual_date AS rate_from, a.currency_rk,
       r.reduced_cource AS rate, amount * coalesce(rate, 1) AS roubles
FROM {select_posting_legs(postings)} l
LEFT JOIN {accounts} a ON a.account_rk = l.account_rk AND {is_valid_on("a", "oper_date")}
LEFT JOIN {rates} r ON r.currency_rk = a.currency_rk AND {is_valid_on("r", "oper_date")}
"""


def build_mart_query(legs_sql: str) -> str:
    """Return SQL that aggregates legs with a ``roubles`` column into turnover mart rows."""
    return f"""
SELECT oper_date, account_rk,
       (round(credited, -2)::DECIMAL(30,0) * 0.001)::DECIMAL(23,8) AS cre_amt_t_rub,
       round(credited, 2)::DECIMAL(23,8) AS cre_amt_rub,
       (round(debited, -2)::DECIMAL(30,0) * 0.001)::DECIMAL(23,8) AS deb_amt_t_rub,
       round(debited, 2)::DECIMAL(23,8) AS deb_amt_rub
FROM (
    SELECT oper_date, account_rk, sum(roubles) FILTER (side = 'credit') AS credited,
           sum(roubles) FILTER (side = 'debit') AS debited
    FROM ({legs_sql}) GROUP BY ALL
)
"""


ACCOUNT_TURNOVER_DAY = build_mart_query(
    f"{select_legs_in_roubles()} WHERE oper_date = DATE '2018-01-15'"
)

ACCOUNT_TURNOVER_BACKFILL = build_mart_query(
    f"{select_legs_in_roubles()} WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"
)

TURNOVER_INCREMENTAL_REFRESH = f"""
WITH corrected AS ({LOAD_POSTINGS})
SELECT *, oper_date IN (SELECT oper_date FROM ({select_accepted_rows(POSTINGS)})) AS refreshed
FROM ({build_mart_query(select_legs_in_roubles("corrected"))})
"""


def _select_changed_days(query_template: str, old_table: str, new_table: str) -> str:
    """Return SQL for the dates on which ``query_template`` results differ between two tables."""
    old_sql = query_template.format(old_table)
    new_sql = query_template.format(new_table)
    return f"SELECT oper_date FROM (({old_sql} EXCEPT ALL {new_sql}) UNION ALL ({new_sql} EXCEPT ALL {old_sql}))"


_CURRENCIES_BY_DAY = f"""(
SELECT oper_date, account_rk, currency_rk FROM (SELECT DISTINCT oper_date, account_rk FROM {LEGS})
JOIN {{}} v USING (account_rk) WHERE {is_valid_on("v", "oper_date")}
)"""

_RATES_BY_DAY = f"""(
SELECT oper_date, currency_rk, reduced_cource FROM (SELECT DISTINCT oper_date FROM ft_posting_f)
JOIN {{}} v ON {is_valid_on("v", "oper_date")}
)"""

TURNOVER_REFRESH_AFTER_MASTER_DATA = f"""
WITH accounts AS ({LOAD_ACCOUNTS}), rates AS ({LOAD_EXCHANGE_RATES}), stale AS (
    {_select_changed_days(_CURRENCIES_BY_DAY, "md_account_d", "accounts")}
    UNION {_select_changed_days(_RATES_BY_DAY, "md_exchange_rate_d", "rates")}
)
SELECT *, oper_date IN (FROM stale) AS refreshed
FROM ({build_mart_query(select_legs_in_roubles(accounts="accounts", rates="rates"))})
"""

TURNOVER_LAST_KNOWN_RATE = build_mart_query(f"""
SELECT l.*, amount * coalesce(r.reduced_cource, 1) AS roubles
FROM {LEGS} l
ASOF LEFT JOIN md_account_d a ON a.account_rk = l.account_rk AND oper_date >= a.data_actual_date
ASOF LEFT JOIN {KNOWN_RATES} r ON r.currency_rk = a.currency_rk AND oper_date >= r.data_actual_date
""")

POSTING_LEGS_IN_ROUBLES = f"""
SELECT oper_date, side, account_rk, other_account_rk, account_from, rate_from, currency_rk,
       amount, rate, round(roubles, 8)::DECIMAL(23,8) AS amount_rub
FROM ({select_legs_in_roubles()})
"""

TOP_ACCOUNTS_PER_LEDGER = f"""
WITH totals AS (
    SELECT account_rk, sum(coalesce(deb_amt_rub, 0) + coalesce(cre_amt_rub, 0)) AS total
    FROM ({ACCOUNT_TURNOVER_BACKFILL}) GROUP BY ALL HAVING total > 0
)
SELECT num_sc,
       (row_number() OVER (PARTITION BY num_sc ORDER BY total DESC, account_rk))::INT AS position,
       account_rk, total::DECIMAL(23,8) AS turnover_rub,
       total / sum(total) OVER (PARTITION BY num_sc) AS share
FROM totals JOIN {JANUARY_ACCOUNTS} USING (account_rk)
QUALIFY position <= 10
"""

LEDGER_CORRESPONDENCE_MATRIX = f"""
SELECT date_trunc('month', oper_date)::DATE AS month_start,
       left(d.account_number, 5) AS debit_num_sc, left(c.account_number, 5) AS credit_num_sc,
       count(*) AS postings,
       round(sum(debet_amount * coalesce(r.reduced_cource, 1)), 2)::DECIMAL(23,8) AS amount_rub
FROM ft_posting_f p
{join_effective_account("d", "p.debet_account_rk", "p.oper_date")}
{join_effective_account("c", "p.credit_account_rk", "p.oper_date")}
{join_effective_rate("r", "d.currency_rk", "p.oper_date")}
GROUP BY ALL
"""
