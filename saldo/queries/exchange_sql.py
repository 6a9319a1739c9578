"""DuckDB reference SQL for the exchange queries. A lossless round trip returns its input."""

from saldo.queries.form101_sql import FORM101_REPORT
from saldo.queries.loading_sql import loaded
from saldo.queries.turnover_sql import ACCOUNT_TURNOVER_BACKFILL
from saldo.schemas import BALANCES, DETAIL_TABLES, POSTINGS, RATES

_AMOUNT_EXPRESSIONS = {
    BALANCES: "balance_out",
    POSTINGS: "list_sum([credit_amount, debet_amount])",
    RATES: "reduced_cource",
}

FORM101_EXPORT_CSV = FORM101_REPORT

REPORT_TRANSFER_LOG = f"""
SELECT *, CASE WHEN action_type = 'finish' THEN (SELECT count(*) FROM ({FORM101_REPORT})) END
    AS row_count
FROM (VALUES
    ('export_csv', 'dm_f101_round_f', 'start'), ('export_csv', 'dm_f101_round_f', 'finish'),
    ('import_csv', 'dm_f101_round_f_v2', 'start'), ('import_csv', 'dm_f101_round_f_v2', 'finish')
) events(job, table_name, action_type)
"""

TURNOVER_DATABASE_EXCHANGE = ACCOUNT_TURNOVER_BACKFILL

LOAD_EXTRACTS_INTO_DATABASE = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, {table.match_key[-1]} AS key_date, count(*) AS row_count,
       count(*) FILTER (given IS NULL) AS inserted_rows,
       count(*) FILTER (given <> [{", ".join(f"{n}::VARCHAR" for n in table.columns)}]::JSON)
           AS changed_rows,
       sum({_AMOUNT_EXPRESSIONS.get(table, "NULL::INT")})::DECIMAL(38,8) AS amount_total
FROM ({loaded(table)}) LEFT JOIN (
    SELECT {", ".join(table.key)},
           [{", ".join(f"{n}::VARCHAR" for n in table.columns)}]::JSON AS given
    FROM {table.name}
) USING ({", ".join(table.key)})
GROUP BY ALL
""" for table in DETAIL_TABLES)

POSTINGS_CSV_EXCHANGE = """
SELECT oper_date, count(*) AS row_count, sum(credit_amount)::DECIMAL(29,4) AS credit_total,
       sum(debet_amount)::DECIMAL(29,4) AS debet_total,
       count(*) FILTER (credit_amount IS NULL) + count(*) FILTER (debet_amount IS NULL)
           AS null_amounts,
       0::BIGINT AS changed_rows
FROM ft_posting_f GROUP BY oper_date
"""
