"""The money-flow queries in DuckDB SQL."""

from saldo.queries.versions_sql import LEGS

LINKED_ACCOUNT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT DISTINCT account_rk, other_account_rk FROM {LEGS}
), lowest(account_rk, group_id) USING KEY (account_rk) AS (
    SELECT DISTINCT account_rk, account_rk FROM links
    UNION ALL
    SELECT other_account_rk, min(news.group_id)
    FROM lowest news JOIN links USING (account_rk)
    JOIN recurring.lowest known ON known.account_rk = other_account_rk
    WHERE news.group_id < known.group_id GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT account_rk) AS group_size, count(*) // 2 AS group_postings
    FROM lowest JOIN {LEGS} USING (account_rk) GROUP BY ALL
)
SELECT account_rk, group_id, group_size, group_postings FROM lowest JOIN sizes USING (group_id)
"""

_PAGERANK_STEPS = ", ".join(f"""step_{step + 1} AS MATERIALIZED (
    SELECT account_rk, postings_in, postings_out, accounts, 0.15 / accounts + 0.85 * (
        coalesce(received, 0) + sum(if(postings_out = 0, score, 0)) OVER () / accounts
    ) AS score
    FROM step_{step} LEFT JOIN (
        SELECT credit_account_rk AS account_rk, sum(score / postings_out) AS received
        FROM ft_posting_f JOIN step_{step} s ON s.account_rk = debet_account_rk GROUP BY ALL
    ) USING (account_rk)
)""" for step in range(20))

ACCOUNT_FLOW_RANK = f"""
WITH step_0 AS MATERIALIZED (
    SELECT account_rk, count(*) FILTER (side = 'credit') AS postings_in,
           count(*) FILTER (side = 'debit') AS postings_out, count(*) OVER () AS accounts,
           1 / accounts AS score
    FROM {LEGS} GROUP BY account_rk
), {_PAGERANK_STEPS}
SELECT account_rk, score, postings_in FROM step_20
"""

TRACE_FUNDS = """
WITH RECURSIVE payments AS (
    SELECT debet_account_rk AS payer, credit_account_rk AS payee, oper_date
    FROM ft_posting_f WHERE debet_amount > 0
), ends(payee, oper_date, hops) USING KEY (payee, oper_date) AS (
    SELECT DISTINCT payee, oper_date, 1 FROM payments
    WHERE payer NOT IN (SELECT account_rk FROM md_account_d)
    UNION ALL
    SELECT DISTINCT p.payee, p.oper_date, e.hops + 1
    FROM ends e JOIN payments p ON p.payer = e.payee AND p.oper_date >= e.oper_date
    ANTI JOIN recurring.ends known ON known.payee = p.payee AND known.oper_date = p.oper_date
)
SELECT payee AS account_rk, min(oper_date) AS reached_on, min(hops) AS hops
FROM ends WHERE payee IN (SELECT account_rk FROM md_account_d) GROUP BY ALL
"""

CIRCULAR_TRANSFERS = """
WITH pays AS (
    SELECT date_trunc('month', oper_date)::DATE AS month_start, debet_account_rk AS payer,
           credit_account_rk AS payee, count(*) AS postings
    FROM ft_posting_f WHERE debet_amount > 0 AND payer <> payee GROUP BY ALL
)
SELECT a.month_start, a.payer AS account_a, b.payer AS account_b, c.payer AS account_c,
       a.postings + b.postings + c.postings AS postings
FROM pays a
JOIN pays b ON b.month_start = a.month_start AND b.payer = a.payee
JOIN pays c ON c.month_start = a.month_start AND c.payer = b.payee AND c.payee = a.payer
WHERE a.payer < b.payer AND a.payer < c.payer
"""
