"""DuckDB SQL fragments shared by the other SQL modules.

The SQL implements each rule as literally as possible, per leg and per day, so it uses none of
the optimisations being tested in the Spark plans.
"""

ROUBLE_CODES = "('643', '810')"


def select_posting_legs(postings: str = "ft_posting_f") -> str:
    """Return a subquery that unpivots each posting into its credit and debit legs."""
    return f"""(
    SELECT oper_date, 'credit' AS side, credit_account_rk AS account_rk,
           debet_account_rk AS other_account_rk, credit_amount AS amount
    FROM {postings}
    UNION ALL
    SELECT oper_date, 'debit', debet_account_rk, credit_account_rk, debet_amount FROM {postings}
)"""


LEGS = select_posting_legs()


def is_valid_on(alias: str, date_expr: str) -> str:
    """Return a SQL predicate that checks whether a version is valid on ``date_expr``."""
    return (
        f"{date_expr} BETWEEN {alias}.data_actual_date AND {alias}.data_actual_end_date"
    )


def join_effective_version(
    table_name: str, key_column: str, alias: str, join_key: str, date_expr: str
) -> str:
    """Return a left join to the latest-starting version of ``join_key`` valid on ``date_expr``."""
    return f"""LEFT JOIN LATERAL (
    SELECT * FROM {table_name} v WHERE v.{key_column} = {join_key} AND {is_valid_on("v", date_expr)}
    ORDER BY v.data_actual_date DESC LIMIT 1
) {alias} ON true"""


def join_effective_account(alias: str, join_key: str, date_expr: str) -> str:
    """Return a left join to the account version effective on ``date_expr``."""
    return join_effective_version(
        "md_account_d", "account_rk", alias, join_key, date_expr
    )


def join_effective_rate(alias: str, join_key: str, date_expr: str) -> str:
    """Return a left join to the exchange rate version effective on ``date_expr``."""
    return join_effective_version(
        "md_exchange_rate_d", "currency_rk", alias, join_key, date_expr
    )


def select_accounts_as_of(as_of_date: str) -> str:
    """Return a subquery for the account versions effective on ``as_of_date``."""
    return f"""(
    SELECT *, left(account_number, 5) AS num_sc, if(char_type = 'A', 1, 2) AS a_p
    FROM md_account_d v WHERE {is_valid_on("v", f"DATE '{as_of_date}'")}
    QUALIFY data_actual_date = max(data_actual_date) OVER (PARTITION BY account_rk)
)"""


JANUARY_ACCOUNTS = select_accounts_as_of("2018-01-01")
KNOWN_RATES = "(SELECT * FROM md_exchange_rate_d WHERE reduced_cource IS NOT NULL)"
