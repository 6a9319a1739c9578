"""DuckDB SQL equivalents of the data quality checks."""

from saldo.queries.versions_sql import (
    JANUARY_ACCOUNTS,
    KNOWN_RATES,
    LEGS,
    ROUBLE_CODES,
    join_effective_account,
    join_effective_version,
    join_effective_rate,
    is_valid_on,
)
from saldo.schemas import DETAIL_TABLES, FOREIGN_KEYS, Table

# The effective version can change only on a start date or on the day after an end date.
ACCOUNT_HISTORY_REPAIR = f"""
WITH turning_points AS (
    SELECT account_rk, data_actual_date AS since FROM md_account_d
    UNION SELECT account_rk, data_actual_end_date + 1 FROM md_account_d
), changes AS (
    SELECT t.*, account_number, char_type, currency_rk, currency_code
    FROM turning_points t {join_effective_account("a", "t.account_rk", "t.since")}
    QUALIFY (account_number, char_type, currency_rk, currency_code) IS DISTINCT FROM
        lag((account_number, char_type, currency_rk, currency_code))
        OVER (PARTITION BY t.account_rk ORDER BY since)
)
SELECT account_rk, since AS data_actual_date,
       lead(since) OVER (PARTITION BY account_rk ORDER BY since) - 1 AS data_actual_end_date,
       account_number, char_type, currency_rk, currency_code
FROM changes QUALIFY account_number IS NOT NULL
"""

_ALL_VERSIONS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, {table.validity.entity} AS entity_key, "
    f"{table.validity.start} AS start_date, {table.validity.end} AS end_date FROM {table.name}"
    for table in DETAIL_TABLES
    if table.validity
)

VERSION_GAPS_AND_OVERLAPS = f"""
WITH versions AS ({_ALL_VERSIONS}), compared AS (
    SELECT *, (
        SELECT max(e.end_date) FROM versions e
        WHERE e.table_name = v.table_name AND e.entity_key = v.entity_key
            AND e.start_date < v.start_date AND e.end_date >= e.start_date
    ) AS latest_end
    FROM versions v
)
SELECT table_name, entity_key, start_date,
       CASE WHEN end_date IS NULL THEN 'open_end' WHEN end_date < start_date THEN 'inverted'
            WHEN start_date <= latest_end THEN 'overlap'
            WHEN start_date >= latest_end + 2 THEN 'gap' END AS problem,
       (CASE problem WHEN 'overlap' THEN least(end_date, latest_end) - start_date + 1
                     WHEN 'gap' THEN start_date - latest_end - 1 END)::INT AS day_count
FROM compared WHERE problem IS NOT NULL
"""


def _build_constraint_checks(table: Table) -> list[tuple[str, str, str]]:
    key_columns = ",".join(table.key)
    checks = [
        ("primary_key", key_columns, f"count(*) - count(DISTINCT ({key_columns}))")
    ]
    for field in table.fields:
        if field.required:
            checks.append(("not_null", field.name, f"count(*) - count({field.name})"))
        if field.max_length:
            length_violations_sql = (
                f"count(*) FILTER (length({field.name}) > {field.max_length})"
            )
            checks.append(("max_length", field.name, length_violations_sql))
    return checks


CHECK_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table.name}' AS table_name, '{constraint_type}' AS constraint_type, "
    f"'{columns}' AS column_names, {violations_sql} AS violations FROM {table.name}"
    for table in DETAIL_TABLES
    for constraint_type, columns, violations_sql in _build_constraint_checks(table)
)

ORPHAN_REFERENCES = " UNION ALL ".join(f"""
SELECT '{foreign_key.child.name}' AS table_name, '{column}' AS column_name, {column} AS missing_key,
       count(*) AS row_count
FROM {foreign_key.child.name}
WHERE {column} IS NOT NULL
    AND {column} NOT IN (SELECT {foreign_key.parent_column} FROM {foreign_key.parent.name})
GROUP BY {column}
""" for foreign_key in FOREIGN_KEYS for column in foreign_key.columns)

ACCOUNT_MASTER_MISMATCHES = f"""
WITH chart AS (
    FROM md_ledger_account_s WHERE DATE '2018-01-01' BETWEEN start_date AND end_date
    QUALIFY start_date = max(start_date) OVER (PARTITION BY ledger_account)
), judged AS (
    SELECT account_rk, unnest([
        CASE WHEN NOT regexp_full_match(account_number, '[0-9]{{20}}') THEN 'bad_number' END,
        CASE WHEN char_type NOT IN ('A', 'P') THEN 'bad_side' END,
        CASE WHEN ledger_account IS NULL THEN 'no_ledger' END,
        CASE WHEN c.currency_rk IS NULL THEN 'no_currency' END,
        CASE WHEN char_type || '/' || characteristic IN ('A/P', 'P/A') THEN 'side_differs' END,
        CASE WHEN if(a.currency_code = '810', '643', a.currency_code)
            <> if(c.currency_code = '810', '643', c.currency_code) THEN 'code_differs' END
    ]) AS problem, account_number
    FROM {JANUARY_ACCOUNTS} a
    LEFT JOIN chart ON ledger_account::VARCHAR = num_sc
    {join_effective_version("md_currency_d", "currency_rk", "c", "a.currency_rk", "DATE '2018-01-01'")}
)
FROM judged WHERE problem IS NOT NULL
"""

MISSING_RATE_EXPOSURE = f"""
WITH exposed AS (
    SELECT a.currency_rk, oper_date, count(*) AS legs, count(DISTINCT l.account_rk) AS accounts,
           sum(abs(coalesce(amount, 0)))::DECIMAL(29,4) AS gross_amount
    FROM {LEGS} l {join_effective_account("a", "l.account_rk", "l.oper_date")}
    WHERE a.currency_code NOT IN {ROUBLE_CODES} AND NOT EXISTS (
        FROM {KNOWN_RATES} r WHERE r.currency_rk = a.currency_rk AND {is_valid_on("r", "oper_date")}
    )
    GROUP BY ALL
)
SELECT e.*, reduced_cource AS last_rate, data_actual_date AS last_rate_date
FROM exposed e
ASOF LEFT JOIN {KNOWN_RATES} r ON r.currency_rk = e.currency_rk AND oper_date >= data_actual_date
"""

EXCHANGE_RATE_JUMPS = f"""
WITH jumps AS (
    SELECT *, reduced_cource AS rate,
           lag(rate) OVER (PARTITION BY currency_rk ORDER BY data_actual_date) AS previous_rate
    FROM md_exchange_rate_d WHERE rate > 0 QUALIFY abs(rate - previous_rate) * 5 > previous_rate
), in_currency AS (
    SELECT DISTINCT l.*, currency_rk
    FROM {LEGS} l JOIN md_account_d a ON a.account_rk = l.account_rk AND {is_valid_on("a", "oper_date")}
)
SELECT j.currency_rk, data_actual_date, rate, previous_rate, count(side) AS legs,
       coalesce(sum(abs(amount)), 0)::DECIMAL(29,4) AS gross_amount
FROM jumps j LEFT JOIN in_currency l ON l.currency_rk = j.currency_rk AND {is_valid_on("j", "oper_date")}
GROUP BY ALL
"""

_BOTH_ACCOUNTS = f"""ft_posting_f p
{join_effective_account("c", "p.credit_account_rk", "p.oper_date")}
{join_effective_account("d", "p.debet_account_rk", "p.oper_date")}"""

IMPLIED_EXCHANGE_RATES = f"""
WITH deals AS (
    SELECT c.currency_code IN {ROUBLE_CODES} AS buys, oper_date,
           if(buys, d.currency_rk, c.currency_rk) AS currency_rk,
           if(buys, credit_amount / debet_amount, debet_amount / credit_amount) AS ratio
    FROM {_BOTH_ACCOUNTS}
    WHERE credit_amount > 0 AND debet_amount > 0 AND buys <> (d.currency_code IN {ROUBLE_CODES})
), medians AS (
    SELECT currency_rk, oper_date, count(*) AS postings, median(ratio) AS implied_rate
    FROM deals GROUP BY ALL
)
SELECT m.*, reduced_cource AS published_rate
FROM medians m {join_effective_rate("r", "m.currency_rk", "m.oper_date")}
"""

UNBALANCED_POSTINGS = f"""
SELECT oper_date, credit_account_rk, debet_account_rk,
       round(credit_amount * coalesce(cr.reduced_cource, 1), 2)::DECIMAL(23,8) AS credit_rub,
       round(debet_amount * coalesce(dr.reduced_cource, 1), 2)::DECIMAL(23,8) AS debet_rub,
       CASE WHEN (credit_rub IS NULL) <> (debet_rub IS NULL) THEN 'one_sided'
            WHEN abs(credit_rub - debet_rub) * 100 > greatest(100, abs(credit_rub), abs(debet_rub))
                THEN 'unequal' END AS problem
FROM {_BOTH_ACCOUNTS}
{join_effective_rate("cr", "c.currency_rk", "p.oper_date")}
{join_effective_rate("dr", "d.currency_rk", "p.oper_date")}
WHERE problem IS NOT NULL
"""

REVERSED_POSTINGS = """
SELECT p.oper_date, p.credit_account_rk, p.debet_account_rk, p.credit_amount, p.debet_amount,
       min(m.oper_date) AS reversed_on, count(*) AS mirrors
FROM ft_posting_f p JOIN ft_posting_f m
ON m.credit_account_rk = p.debet_account_rk AND m.debet_account_rk = p.credit_account_rk
    AND m.credit_amount = p.debet_amount AND m.debet_amount = p.credit_amount
    AND m.oper_date - p.oper_date BETWEEN 1 AND 7
WHERE p.credit_account_rk <> p.debet_account_rk AND p.credit_amount <> 0 AND p.debet_amount <> 0
GROUP BY ALL
"""

TURNOVER_SPIKES = """
WITH active AS (
    SELECT debet_account_rk AS account_rk, oper_date, sum(debet_amount)::DECIMAL(29,4) AS day_amount
    FROM ft_posting_f GROUP BY ALL HAVING day_amount > 0
)
SELECT d.*, count(*) AS prior_days, sum(e.day_amount)::DECIMAL(29,4) AS prior_amount
FROM active d JOIN active e
ON e.account_rk = d.account_rk AND d.oper_date - e.oper_date BETWEEN 1 AND 30
GROUP BY ALL HAVING prior_days >= 5 AND d.day_amount * prior_days::INT > 5 * prior_amount
"""

AUDIT_SAMPLE_POSTINGS = f"""
WITH valued AS (
    SELECT oper_date, credit_account_rk, debet_account_rk,
           round(abs(coalesce(debet_amount, 0) * coalesce(reduced_cource, 1)), 2)::DECIMAL(23,8)
               AS value_rub
    FROM ft_posting_f p
    {join_effective_account("d", "p.debet_account_rk", "p.oper_date")}
    {join_effective_rate("r", "d.currency_rk", "p.oper_date")}
), running AS (
    SELECT *, (sum(value_rub) OVER (ORDER BY oper_date, credit_account_rk, debet_account_rk))
        ::DECIMAL(29,4) AS running_rub
    FROM valued
), points AS (
    SELECT unnest(range(1, 1000, 2))::INT * total * 0.001 AS point
    FROM (SELECT max(running_rub) AS total FROM running)
)
SELECT r.*, count(*)::INT AS hits
FROM running r JOIN points ON point > running_rub - value_rub AND point <= running_rub
GROUP BY ALL
"""
