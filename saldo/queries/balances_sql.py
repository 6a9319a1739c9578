"""DuckDB reference SQL for the balance queries."""

from saldo.queries.versions_sql import (
    JANUARY_ACCOUNTS,
    KNOWN_RATES,
    LEGS,
    ROUBLE_CODES,
    join_effective_account,
    select_accounts_as_of,
    join_effective_rate,
)

_ACCOUNT_DAYS = f"""(
WITH calendar AS (
    SELECT a.*, balance_out AS opening, DATE '2018-01-01' + unnest(range(31))::INT AS oper_date
    FROM {JANUARY_ACCOUNTS} a JOIN ft_balance_f USING (account_rk)
    WHERE on_date = DATE '2017-12-31' AND balance_out IS NOT NULL
), moved AS (
    SELECT account_rk, oper_date, sum(amount) FILTER (side = 'debit') AS debited,
           sum(amount) FILTER (side = 'credit') AS credited
    FROM {LEGS} GROUP BY ALL
)
SELECT account_rk, oper_date AS on_date, num_sc, a_p, currency_rk, currency_code, opening,
       coalesce(debited, 0)::DECIMAL(29,4) AS debet_amount,
       coalesce(credited, 0)::DECIMAL(29,4) AS credit_amount,
       if(a_p = 1, debet_amount - credit_amount, credit_amount - debet_amount) AS change,
       (opening + sum(change) OVER (PARTITION BY account_rk ORDER BY oper_date))::DECIMAL(29,4)
           AS balance_out
FROM calendar LEFT JOIN moved USING (account_rk, oper_date)
)"""

DAILY_ACCOUNT_BALANCES = f"""
SELECT account_rk, on_date, debet_amount, credit_amount, balance_out FROM {_ACCOUNT_DAYS}
"""

# DuckDB divides decimals as doubles, so round the mean with integer arithmetic in units of 0.0001.
AVERAGE_DAILY_BALANCES = f"""
WITH totals AS (
    SELECT num_sc, a_p, currency_rk, on_date, count(*) AS accounts, sum(balance_out) AS total
    FROM {_ACCOUNT_DAYS} GROUP BY ALL
)
SELECT num_sc, a_p, currency_rk, accounts,
       ((sign(sum(total)) * (((abs(sum(total)) * 20000)::HUGEINT + 31) // 62))::DECIMAL(30,0)
           * 0.0001)::DECIMAL(29,4) AS avg_balance,
       min(total)::DECIMAL(29,4) AS min_balance, max(total)::DECIMAL(29,4) AS max_balance
FROM totals GROUP BY ALL
"""

NEGATIVE_BALANCE_SPELLS = f"""
SELECT account_rk, min(on_date) AS first_date, max(on_date) AS last_date,
       count(*)::INT AS day_count, min(balance_out) AS lowest_balance,
       first(on_date ORDER BY balance_out, on_date) AS lowest_date
FROM (
    SELECT *, on_date - (row_number() OVER (PARTITION BY account_rk ORDER BY on_date))::INT AS run
    FROM {_ACCOUNT_DAYS} WHERE balance_out < 0
)
GROUP BY account_rk, run
"""

CURRENCY_REVALUATION = f"""
WITH valued AS (
    SELECT account_rk, d.currency_rk,
           max(opening * reduced_cource) FILTER (day(on_date) = 1) AS opened,
           sum(change * reduced_cource) AS moved,
           max(balance_out * reduced_cource) FILTER (day(on_date) = 31) AS closed
    FROM {_ACCOUNT_DAYS} d
    ASOF JOIN {KNOWN_RATES} r ON r.currency_rk = d.currency_rk AND on_date >= data_actual_date
    WHERE currency_code NOT IN {ROUBLE_CODES} GROUP BY ALL
)
SELECT account_rk, currency_rk, round(opened, 2)::DECIMAL(23,8) AS opening_rub,
       round(moved, 2)::DECIMAL(23,8) AS movement_rub,
       round(closed, 2)::DECIMAL(23,8) AS closing_rub,
       round(closed - opened - moved, 2)::DECIMAL(23,8) AS revaluation_rub
FROM valued WHERE opened IS NOT NULL
"""

_CHANGE = "coalesce(if((side = 'debit') = (a_p = 1), amount, -amount), 0)"

ACCOUNT_STATEMENTS = f"""
SELECT account_rk, oper_date, side, other_account_rk, amount,
       (balance_out + sum({_CHANGE}) OVER (
           PARTITION BY account_rk ORDER BY oper_date, side, other_account_rk
       ))::DECIMAL(29,4) AS balance_after
FROM {LEGS} LEFT JOIN (
    FROM {JANUARY_ACCOUNTS} JOIN ft_balance_f USING (account_rk) WHERE on_date = DATE '2017-12-31'
) USING (account_rk)
WHERE oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
"""

MISSING_OPENING_BALANCES = f"""
SELECT a.account_rk, a_p, on_date AS balance_date, balance_out, count(side) AS legs,
       (balance_out + sum({_CHANGE}))::DECIMAL(29,4) AS rebuilt_opening
FROM {JANUARY_ACCOUNTS} a
LEFT JOIN LATERAL (
    SELECT on_date, balance_out FROM ft_balance_f b
    WHERE b.account_rk = a.account_rk AND on_date <= DATE '2017-12-31' AND balance_out IS NOT NULL
    ORDER BY on_date DESC LIMIT 1
) ON true
LEFT JOIN {LEGS} l
    ON l.account_rk = a.account_rk AND oper_date > on_date AND oper_date <= DATE '2017-12-31'
WHERE on_date IS DISTINCT FROM DATE '2017-12-31'
GROUP BY a.account_rk, a_p, on_date, balance_out
"""

BALANCE_RECONCILIATION = f"""
WITH pairs AS (
    SELECT account_rk, on_date, balance_out, lag(on_date) OVER w AS previous_date,
           lag(balance_out) OVER w AS previous_balance
    FROM ft_balance_f WHERE balance_out IS NOT NULL
    WINDOW w AS (PARTITION BY account_rk ORDER BY on_date) QUALIFY previous_date IS NOT NULL
), moved AS (
    SELECT p.*, coalesce(sum(if(side = 'debit', amount, -amount)), 0) AS net
    FROM pairs p LEFT JOIN {LEGS} l
    ON l.account_rk = p.account_rk AND oper_date > previous_date AND oper_date <= on_date
    GROUP BY ALL
)
SELECT m.account_rk, on_date, previous_date, balance_out,
       (previous_balance + CASE WHEN char_type = 'A' THEN net WHEN char_type <> 'A' THEN -net END)
           ::DECIMAL(29,4) AS expected_balance,
       (balance_out - expected_balance)::DECIMAL(29,4) AS difference
FROM moved m {join_effective_account("a", "m.account_rk", "m.on_date")}
WHERE difference IS DISTINCT FROM 0
"""

CURRENCY_POSITION = f"""
WITH sides AS (
    SELECT on_date, a.currency_rk, count(*) AS accounts,
           sum(if(char_type = 'A', balance_out, 0))::DECIMAL(29,4) AS assets,
           sum(if(char_type = 'A', 0, balance_out))::DECIMAL(29,4) AS liabilities
    FROM ft_balance_f b {join_effective_account("a", "b.account_rk", "b.on_date")}
    WHERE balance_out IS NOT NULL AND on_date = last_day(on_date) AND a.account_rk IS NOT NULL
    GROUP BY ALL
)
SELECT s.*, (assets - liabilities)::DECIMAL(29,4) AS net_position,
       round(net_position * coalesce(reduced_cource, 1), 2)::DECIMAL(23,8) AS net_rub,
       reduced_cource IS NOT NULL AS rate_found
FROM sides s {join_effective_rate("r", "s.currency_rk", "s.on_date")}
"""

DORMANT_ACCOUNTS = f"""
SELECT a.account_rk, account_number, l.oper_date AS last_posting_date, b.on_date AS balance_date,
       b.balance_out
FROM (SELECT *, DATE '2018-03-31' AS run_date FROM {select_accounts_as_of("2018-03-31")}) a
ASOF LEFT JOIN {LEGS} l ON l.account_rk = a.account_rk AND run_date >= l.oper_date
ASOF LEFT JOIN (FROM ft_balance_f WHERE balance_out IS NOT NULL) b
    ON b.account_rk = a.account_rk AND run_date >= b.on_date
WHERE l.oper_date IS NULL OR l.oper_date < DATE '2018-01-01'
"""
