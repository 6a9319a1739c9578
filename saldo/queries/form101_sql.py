"""The Form 101 queries in DuckDB SQL."""

from collections.abc import Mapping

from saldo.queries.balances_sql import MISSING_OPENING_BALANCES
from saldo.queries.loading_sql import loaded
from saldo.queries.turnover_sql import (
    ACCOUNT_TURNOVER_BACKFILL,
    build_mart_query,
    select_legs_in_roubles,
)
from saldo.queries.versions_sql import ROUBLE_CODES, is_valid_on
from saldo.schemas import BALANCES, DETAIL_TABLES, FORM101, FORM101_AMOUNTS, Table

_PARTS = {"rub": "is_rouble", "curr": "NOT is_rouble", "total": "true"}
_TERMS = {"bal_in": "opening * weight", "turn_deb": "debited", "turn_cre": "credited"}


def _select_version_combinations(
    run_date: str, tables: Mapping[Table, str] | None = None, open_ended: bool = False
) -> str:
    """Return SQL for each combination of dimension versions valid on the run date.

    Each row includes its account's opening balance and turnover. ``tables`` maps detail tables to
    queries that override them.
    """
    date_literal, ctes = f"DATE '{run_date}'", []
    for table in DETAIL_TABLES:
        source_sql = (tables or {}).get(table, f"FROM {table.name}")
        validity = table.validity
        if validity and open_ended:
            coalesced_end = (
                f"coalesce({validity.end}, DATE '9999-12-31') AS {validity.end}"
            )
            source_sql = f"SELECT * REPLACE ({coalesced_end}) FROM ({source_sql})"
        ctes.append(f"all_{table.name} AS ({source_sql})")
        if validity:
            start, end = validity.start, validity.end
            latest_filter = (
                f"QUALIFY {start} = max({start}) OVER (PARTITION BY {validity.entity})"
            )
            ctes.append(
                f"valid_{table.name} AS (FROM all_{table.name} "
                f"WHERE {date_literal} BETWEEN {start} AND {end} {latest_filter if open_ended else ''})"
            )
    legs_sql = select_legs_in_roubles(
        "all_ft_posting_f", "all_md_account_d", "all_md_exchange_rate_d"
    )
    legs_sql += (
        f"WHERE date_trunc('month', oper_date) = date_trunc('month', {date_literal})"
    )
    if open_ended:
        legs_sql += """ QUALIFY row_number() OVER (
            PARTITION BY oper_date, side, l.account_rk, other_account_rk
            ORDER BY account_from DESC, rate_from DESC) = 1"""
    return f"""
WITH {", ".join(ctes)}, moved AS (
    SELECT account_rk, sum(deb_amt_rub) AS deb, sum(cre_amt_rub) AS cre, count(*) AS day_count
    FROM ({build_mart_query(legs_sql)}) GROUP BY ALL
), opened AS (
    FROM all_ft_balance_f WHERE on_date + 1 = date_trunc('month', {date_literal})
)
SELECT chapter, left(account_number, 5) AS num_sc, if(char_type = 'A', 1, 2) AS a_p, account_rk,
       c.currency_code IN {ROUBLE_CODES} AS is_rouble,
       balance_out * if(is_rouble, 1, reduced_cource) AS opening,
       coalesce(deb, 0) AS debited, coalesce(cre, 0) AS credited,
       coalesce(day_count, 0) AS active_days
FROM valid_md_account_d
JOIN valid_md_currency_d c USING (currency_rk)
LEFT JOIN valid_md_exchange_rate_d USING (currency_rk)
JOIN valid_md_ledger_account_s ON ledger_account::VARCHAR = left(account_number, 5)
LEFT JOIN opened USING (account_rk)
LEFT JOIN moved USING (account_rk)
"""


def _aggregate_report_lines(combinations_sql: str) -> str:
    """Return SQL that aggregates version combinations into report lines.

    ``combinations_sql`` must also provide ``date_from`` and ``date_to`` columns.
    """
    sums = ", ".join(
        f"sum(if({condition}, {amount_expr}, 0)) AS {measure}_{part}"
        for measure, amount_expr in _TERMS.items()
        for part, condition in _PARTS.items()
    )
    return f"""
SELECT date_from, date_to, chapter, num_sc, a_p, {sums} FROM ({combinations_sql}) GROUP BY ALL
"""


def _compute_net_change(part: str) -> str:
    return f"(3 - 2 * a_p) * (turn_deb_{part} - turn_cre_{part})"


def _with_closing_balances(lines_sql: str) -> str:
    """Add closing balances to :func:`_aggregate_report_lines` and round to the report's types."""
    closing_balances = ", ".join(
        f"bal_in_{p} + {_compute_net_change(p)} AS bal_out_{p}" for p in ("rub", "curr")
    )
    rounded_columns = ", ".join(
        f"round({n}, 8)::DECIMAL(23,8) AS {n}" for n in ("a_p", *FORM101_AMOUNTS)
    )
    return f"""
SELECT date_from, date_to, chapter, num_sc, {rounded_columns}
FROM (SELECT *, {closing_balances}, bal_out_rub + bal_out_curr AS bal_out_total FROM ({lines_sql}))
"""


def report(
    run_date: str = "2018-01-01",
    tables: Mapping[Table, str] | None = None,
    *,
    repeat_opening: bool = False,
    open_ended: bool = False,
) -> str:
    """Return the Form 101 query for one run date."""
    weight = "greatest(active_days, 1)::INT" if repeat_opening else "1"
    combinations_sql = f"""
SELECT *, {weight} AS weight, date_trunc('month', DATE '{run_date}')::DATE AS date_from,
       last_day(DATE '{run_date}') AS date_to
FROM ({_select_version_combinations(run_date, tables, open_ended)})
"""
    return _with_closing_balances(_aggregate_report_lines(combinations_sql))


FORM101_REPORT = report()
FORM101_REPEATED_OPENING = report(repeat_opening=True)
FORM101_OPEN_ENDED_VERSIONS = report(open_ended=True)
EXTRACTS_TO_FORM101 = report(tables={table: loaded(table) for table in DETAIL_TABLES})

_WITH_REBUILT_OPENINGS = f"""
SELECT on_date, account_rk, balance_out FROM ft_balance_f WHERE balance_out IS NOT NULL
UNION ALL
SELECT DATE '2017-12-31', account_rk, rebuilt_opening::DECIMAL(19,4)
FROM ({MISSING_OPENING_BALANCES})
"""

FORM101_REBUILT_OPENINGS = report(tables={BALANCES: _WITH_REBUILT_OPENINGS})

_COMBINATIONS_BY_DAY = f"""
SELECT c.* REPLACE (coalesce(deb_amt_rub, 0) AS debited, coalesce(cre_amt_rub, 0) AS credited),
       1 AS weight, date_from AS date_to
FROM (
    SELECT *, DATE '2018-01-01' + unnest(range(31))::INT AS date_from
    FROM ({_select_version_combinations("2018-01-01")})
) c
LEFT JOIN ({ACCOUNT_TURNOVER_BACKFILL}) t ON t.account_rk = c.account_rk AND oper_date = date_from
"""

_CARRIED_OVER = ", ".join(
    f"bal_in_{part} + coalesce(sum({_compute_net_change(part)}) OVER earlier, 0) AS bal_in_{part}"
    for part in _PARTS
)

FORM101_BY_DAY = _with_closing_balances(f"""
SELECT * REPLACE ({_CARRIED_OVER}) FROM ({_aggregate_report_lines(_COMBINATIONS_BY_DAY)})
WINDOW earlier AS (
    PARTITION BY chapter, num_sc, a_p ORDER BY date_from
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
""")

FORM101_QUARTER_BY_MONTH = " UNION ALL ".join(
    report(run_date) for run_date in ("2018-01-01", "2018-02-01", "2018-03-01")
)

FORM101_ACCOUNT_DETAIL = f"""
SELECT chapter, num_sc, a_p, account_rk, count(*) AS combinations,
       round(sum(opening), 8)::DECIMAL(23,8) AS bal_in_total,
       sum(debited)::DECIMAL(23,8) AS turn_deb_total,
       sum(credited)::DECIMAL(23,8) AS turn_cre_total, max(active_days) AS active_days
FROM ({_select_version_combinations("2018-01-01")}) GROUP BY ALL
"""

FORM101_EXCLUDED_TURNOVER = f"""
WITH current AS (
    FROM md_account_d a WHERE {is_valid_on("a", "DATE '2018-01-01'")}
), with_currency AS (
    FROM current WHERE currency_rk IN (
        SELECT currency_rk FROM md_currency_d c WHERE {is_valid_on("c", "DATE '2018-01-01'")}
    )
), reported AS (
    FROM with_currency WHERE left(account_number, 5) IN (
        SELECT ledger_account::VARCHAR FROM md_ledger_account_s
        WHERE DATE '2018-01-01' BETWEEN start_date AND end_date
    )
)
SELECT account_rk,
       CASE WHEN account_rk NOT IN (SELECT account_rk FROM md_account_d) THEN 'unknown_account'
            WHEN account_rk NOT IN (SELECT account_rk FROM current) THEN 'account_not_valid'
            WHEN account_rk NOT IN (SELECT account_rk FROM with_currency) THEN 'no_currency'
            ELSE 'no_ledger' END AS reason,
       count(*) AS active_days, coalesce(sum(deb_amt_rub), 0)::DECIMAL(23,8) AS deb_amt_rub,
       coalesce(sum(cre_amt_rub), 0)::DECIMAL(23,8) AS cre_amt_rub
FROM ({ACCOUNT_TURNOVER_BACKFILL}) ANTI JOIN reported USING (account_rk)
GROUP BY account_rk
"""

_IN_THOUSANDS = ", ".join(
    f"(round(sum({measure}_total), -2)::DECIMAL(30,0) * 0.001)::DECIMAL(23,8) AS {measure}_t_rub"
    for measure in ("bal_in", "turn_deb", "turn_cre", "bal_out")
)

FORM101_LEDGER_ROLLUP = f"""
SELECT level, a_p::INT AS a_p, if(depth >= 1, chapter, NULL) AS chapter,
       if(depth >= 2, left(num_sc, 3), NULL) AS first_order,
       if(depth >= 3, num_sc, NULL) AS num_sc, count(*) AS report_rows, {_IN_THOUSANDS}
FROM (
    SELECT *, unnest(['total', 'chapter', 'first_order', 'ledger']) AS level,
           unnest(range(4)) AS depth
    FROM ({FORM101_REPORT})
)
GROUP BY ALL
"""

_TOTALS_ADD_UP = " UNION ALL ".join(
    f"""SELECT date_from, chapter, num_sc, a_p, '{measure}' AS check_name,
        {measure}_total AS reported, {measure}_rub + {measure}_curr AS expected FROM reports"""
    for measure in _TERMS
)

FORM101_CONTROL_CHECKS = f"""
WITH reports AS ({FORM101_QUARTER_BY_MONTH}), checks AS (
    {_TOTALS_ADD_UP}
    UNION ALL
    SELECT r.date_from, r.chapter, r.num_sc, r.a_p, 'carry_over', r.bal_in_total, p.bal_out_total
    FROM reports r LEFT JOIN reports p ON p.date_to + 1 = r.date_from
        AND p.chapter IS NOT DISTINCT FROM r.chapter AND p.num_sc = r.num_sc AND p.a_p = r.a_p
    WHERE r.date_from > DATE '2018-01-01'
)
SELECT * REPLACE (a_p::INT AS a_p, expected::DECIMAL(23,8) AS expected) FROM checks
WHERE (reported IS NULL) <> (expected IS NULL) OR abs(reported - expected) > 0.01
"""

FORM101_RESTATEMENT = f"""
SELECT * FROM (
    SELECT coalesce(o.chapter, n.chapter) AS chapter, coalesce(o.num_sc, n.num_sc) AS num_sc,
           coalesce(o.a_p, n.a_p)::INT AS a_p, unnest({list(FORM101_AMOUNTS)}) AS measure,
           CASE WHEN o.a_p IS NULL THEN 'added' WHEN n.a_p IS NULL THEN 'removed'
                ELSE 'changed' END AS row_change,
           unnest([{", ".join(f"o.{name}" for name in FORM101_AMOUNTS)}]) AS old_value,
           unnest([{", ".join(f"n.{name}" for name in FORM101_AMOUNTS)}]) AS new_value
    FROM ({FORM101_REPORT}) o FULL JOIN ({EXTRACTS_TO_FORM101}) n
    ON {" AND ".join(f"o.{name} IS NOT DISTINCT FROM n.{name}" for name in FORM101.key)}
)
WHERE old_value IS DISTINCT FROM new_value
"""
