"""Form 101, the monthly regulatory trial balance, and its pre-filing validation checks.

A report line is keyed by chart of accounts chapter, ledger account (``num_sc``) and side
(``a_p``). Its opening balance, debit and credit turnover and closing balance are each reported for
rouble accounts (``_rub``), for foreign-currency accounts valued in roubles (``_curr``) and in
total. The *run date* determines the reporting month and which versions of accounts, currencies,
ledger accounts and opening rates apply.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saldo.functions.accounts import (
    FIRST_ORDER_DIGITS,
    balance_change,
    ledger_number,
    side_code,
)
from saldo.functions.dates import Period, month_start
from saldo.functions.money import (
    is_rouble,
    coalesce_zero,
    sum_or_zero,
    to_thousands,
    multiply_total_by_rate,
)
from saldo.operators.keyed import union_all
from saldo.operators.skew import (
    broadcast_if_small,
    fits_default_parallelism,
    repartition_by_row_count,
)
from saldo.operators.versions import (
    to_effective_intervals,
    open_ended,
    valid_during,
    valid_on,
)
from saldo.plans.balances import find_missing_opening_balances
from saldo.plans.turnover import compute_turnover_for_periods
from saldo.schemas import (
    ACCOUNT_VERSIONS,
    ACCOUNTS,
    AMOUNT,
    BALANCES,
    CHART_OF_ACCOUNTS,
    CHART_VERSIONS,
    CURRENCIES,
    CURRENCY_VERSIONS,
    DETAIL_TABLES,
    EXACT_ROUBLES,
    FORM101,
    FORM101_AMOUNTS,
    POSTINGS,
    RATES,
    ROUBLES,
    Table,
)
from saldo.sources.scratch import Scratch
from saldo.sources.tables import OverlaySource, TableSource

LINE_KEY = ("chapter", "num_sc", "a_p")
CURRENCY_PARTS = ("rub", "curr", "total")

# Maximum difference allowed by the control checks, in roubles.
CONTROL_TOLERANCE = Decimal("0.01")


def get_report_months(run_dates: Sequence[date]) -> list[Period]:
    """Return the reporting month for each run date."""
    months = [Period.month_of(run_date) for run_date in run_dates]
    if not months or len(set(months)) < len(months):
        raise ValueError("give at least one run date, and at most one per month")
    return months


def with_resolved_versions(source: TableSource) -> TableSource:
    """Return a source that treats null end dates as open-ended and resolves overlapping versions.

    This prevents missing end dates from dropping accounts, legs or balances, and overlaps from
    duplicating them.
    """
    return OverlaySource(
        source,
        {
            table: to_effective_intervals(
                open_ended(source.read(table), table.validity), table.validity
            )
            for table in DETAIL_TABLES
            if table.validity
        },
    )


def with_rebuilt_openings(
    source: TableSource, run_dates: Sequence[date], scratch: Scratch
) -> TableSource:
    """Return a source with missing opening balances rolled forward from earlier snapshots."""
    balances, postings, accounts = map(source.read, (BALANCES, POSTINGS, ACCOUNTS))
    rebuilt_openings = [
        find_missing_opening_balances(
            balances, postings, accounts, run_date, scratch
        ).select(
            F.lit(Period.month_of(run_date).eve).alias("on_date"),
            "account_rk",
            F.col("rebuilt_opening").cast(AMOUNT).alias("balance_out"),
        )
        for run_date in run_dates
    ]
    return OverlaySource(
        source,
        {
            BALANCES: union_all([balances, *rebuilt_openings]).dropna(
                subset="balance_out"
            )
        },
    )


def _get_versions_by_month(
    source: TableSource, table: Table, run_dates: Sequence[date]
) -> DataFrame:
    """Return the versions valid on each run date, with the month start as ``date_from``."""
    validity = table.validity
    return (
        valid_during(
            source.read(table), validity, Period(min(run_dates), max(run_dates))
        )
        .withColumn("run_date", F.explode(F.lit(list(run_dates))))
        .where(F.col("run_date").between(F.col(validity.start), F.col(validity.end)))
        .withColumn("date_from", month_start("run_date"))
    )


def _get_opening_balances(balances: DataFrame, months: Sequence[Period]) -> DataFrame:
    return balances.where(
        F.col("on_date").isin([month.eve for month in months])
    ).select(
        F.date_add("on_date", 1).alias("date_from"),
        "account_rk",
        F.col("balance_out").alias("opening"),
    )


def _filter_to_months(turnover: DataFrame, months: Sequence[Period]) -> DataFrame:
    return turnover.where(
        F.col("oper_date").isin([day for month in months for day in month.days])
    ).withColumn("date_from", month_start("oper_date"))


def _union_openings_and_turnover(
    balances: DataFrame, turnover: DataFrame, months: Sequence[Period]
) -> DataFrame:
    """Union the months' ``opening`` balances and daily turnover so that they share one shuffle."""
    return union_all(
        [_get_opening_balances(balances, months), _filter_to_months(turnover, months)]
    )


def _sum_openings_and_turnover() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("opening", "deb_amt_rub", "cre_amt_rub")
    ]


def _get_reported_accounts(source: TableSource, run_dates: Sequence[date]) -> DataFrame:
    return _get_versions_by_month(source, ACCOUNTS, run_dates).select(
        "date_from",
        "account_rk",
        "currency_rk",
        ledger_number().alias("num_sc"),
        side_code().alias("a_p"),
    )


def _compute_account_totals(
    source: TableSource, turnover: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Join each account version valid on a run date to the account's totals for that month.

    Large inputs are repartitioned to bound task size in the aggregation and join. Turnover is
    already partitioned by account, so it is pre-aggregated by month before that shuffle.
    """
    join_keys = ["account_rk", "date_from"]
    months = get_report_months(run_dates)
    accounts = _get_reported_accounts(source, run_dates)
    openings = _get_opening_balances(source.read(BALANCES), months)
    row_count = union_all([accounts, openings]).count()
    period_turnover = _filter_to_months(turnover, months).withColumn(
        "active_days", F.lit(1)
    )
    if not fits_default_parallelism(turnover.sparkSession, row_count):
        agg_exprs = [
            F.sum(name).alias(name)
            for name in ("deb_amt_rub", "cre_amt_rub", "active_days")
        ]
        period_turnover = period_turnover.groupBy(join_keys).agg(*agg_exprs)
    totals = (
        repartition_by_row_count(
            union_all([openings, period_turnover]), row_count, *join_keys
        )
        .groupBy(join_keys)
        .agg(
            *_sum_openings_and_turnover(),
            sum_or_zero("active_days").alias("active_days"),
        )
    )
    return accounts.join(totals, join_keys, "left")


def _get_lookup_tables(
    source: TableSource, run_dates: Sequence[date]
) -> list[DataFrame]:
    """Return the currency, ledger and rate versions valid on each run date."""
    columns_by_table = {
        CURRENCIES: ("currency_rk", is_rouble("currency_code").alias("is_rouble")),
        CHART_OF_ACCOUNTS: (
            F.col("ledger_account").cast("string").alias("num_sc"),
            "chapter",
        ),
        RATES: ("currency_rk", F.col("reduced_cource").alias("rate")),
    }
    return [
        _get_versions_by_month(source, table, run_dates).select("date_from", *columns)
        for table, columns in columns_by_table.items()
    ]


def _join_lookup_tables(
    totals: DataFrame, currencies: DataFrame, chart: DataFrame, rates: DataFrame
) -> DataFrame:
    """Join totals to every matching combination of versions and convert ``opening`` to roubles.

    Unlike turnover, a foreign-currency opening balance without a rate becomes null instead of
    keeping its face value.
    """
    rate = F.when(F.col("is_rouble"), 1).otherwise(F.col("rate"))
    return (
        totals.join(currencies, ["date_from", "currency_rk"])
        .join(chart, ["date_from", "num_sc"])
        .join(rates, ["date_from", "currency_rk"], "left")
        .withColumn("opening", multiply_total_by_rate(F.col("opening"), rate))
    )


def _sum_by_currency(measure: str, amount: Column) -> list[Column]:
    """Build rouble, foreign and total sums. Accounts with no currency code count only in the total."""
    amounts_by_part = {
        "rub": F.when(F.col("is_rouble"), amount).otherwise(0),
        "curr": F.when(~F.col("is_rouble"), amount).otherwise(0),
        "total": amount,
    }
    return [
        F.sum(expr).cast(EXACT_ROUBLES).alias(f"{measure}_{part}")
        for part, expr in amounts_by_part.items()
    ]


def _sum_line_amounts() -> list[Column]:
    return [
        *_sum_by_currency("bal_in", F.col("opening")),
        *_sum_by_currency("turn_deb", coalesce_zero("deb_amt_rub")),
        *_sum_by_currency("turn_cre", coalesce_zero("cre_amt_rub")),
    ]


def _compute_net_change(part: str) -> Column:
    return balance_change(F.col(f"turn_deb_{part}") - F.col(f"turn_cre_{part}"))


def with_closing_balances(lines: DataFrame, date_to: Column) -> DataFrame:
    """Add the period end date and closing balances to lines with opening balances and turnover."""
    rouble_closing, foreign_closing = (
        F.col(f"bal_in_{part}") + _compute_net_change(part) for part in ("rub", "curr")
    )
    return lines.withColumns(
        {
            "date_to": date_to,
            "bal_out_rub": rouble_closing,
            "bal_out_curr": foreign_closing,
            "bal_out_total": rouble_closing + foreign_closing,
        }
    )


def build_trial_balance(
    source: TableSource,
    run_dates: Sequence[date],
    *,
    turnover: DataFrame | None = None,
    repeat_opening: bool = False,
) -> DataFrame:
    """Build Form 101 for the month of each run date in a single query plan.

    ``turnover`` is the daily turnover mart; if omitted, turnover is computed from the postings.
    Opening balances come from the snapshot of the day before each month. With ``repeat_opening``,
    an account's opening balance is counted once per day with turnover, which overstates the
    balances but matches reports that were filed that way.
    """
    months = get_report_months(run_dates)
    if turnover is None:
        turnover = compute_turnover_for_periods(source, *months)
    else:
        turnover = repartition_by_row_count(
            turnover, _filter_to_months(turnover, months).count(), "account_rk"
        )
    lines = build_unrounded_lines(source, run_dates, turnover, repeat_opening)
    return with_closing_balances(lines, F.last_day("date_from")).to(FORM101.schema)


def build_unrounded_lines(
    source: TableSource,
    run_dates: Sequence[date],
    turnover: DataFrame,
    repeat_opening: bool = False,
) -> DataFrame:
    """Build the lines for :func:`build_trial_balance`, unrounded and without closing balances."""
    opening = F.col("opening")
    if repeat_opening:
        opening *= F.greatest("active_days", F.lit(1))
    # Most accounts share one currency, so aggregate before joining on it to avoid skew.
    totals = (
        _compute_account_totals(source, turnover, run_dates)
        .withColumn("opening", opening)
        .groupBy("date_from", "num_sc", "a_p", "currency_rk")
        .agg(*_sum_openings_and_turnover())
    )
    enriched_totals = _join_lookup_tables(
        totals, *_get_lookup_tables(source, run_dates)
    )
    return enriched_totals.groupBy("date_from", *LINE_KEY).agg(*_sum_line_amounts())


def build_daily_trial_balance(
    source: TableSource, turnover: DataFrame, run_date: date
) -> DataFrame:
    """Build a daily breakdown of :func:`build_trial_balance` for the run date's month.

    The first day's opening and last day's closing balances match the monthly report, and daily
    turnover sums to the monthly turnover. Rouble and foreign opening balances equal the previous
    day's closing balances. Totals carry over only where they are the sum of those two parts:
    unlike a closing total, an opening total includes currencies without a code and ignores a null
    part.
    """
    month = Period.month_of(run_date)
    entries = _union_openings_and_turnover(source.read(BALANCES), turnover, [month])
    movement_date = F.coalesce("oper_date", "date_from").alias("moved_on")
    report_date = F.col("date_from")
    totals = (
        _get_reported_accounts(source, [run_date])
        .join(entries, ["account_rk", "date_from"], "left")
        .groupBy("date_from", "num_sc", "a_p", "currency_rk", movement_date)
        .agg(*_sum_openings_and_turnover())
    )

    def build_daily_aggregates(part: str) -> dict[str, Column]:
        prior_change = sum_or_zero(
            F.when(F.col("moved_on") < report_date, _compute_net_change(part))
        )
        opening = F.sum(f"bal_in_{part}").cast(EXACT_ROUBLES) + prior_change.cast(
            EXACT_ROUBLES
        )
        return {f"bal_in_{part}": opening} | {
            name: sum_or_zero(
                F.when(F.col("moved_on") == report_date, F.col(name))
            ).cast(EXACT_ROUBLES)
            for name in (f"turn_deb_{part}", f"turn_cre_{part}")
        }

    lines = (
        _join_lookup_tables(totals, *_get_lookup_tables(source, [run_date]))
        .groupBy(*LINE_KEY, "moved_on")
        .agg(*_sum_line_amounts())
        .withColumn("date_from", F.explode(F.lit(month.days)))
        .groupBy("date_from", *LINE_KEY)
        .agg(
            *[
                expr.alias(name)
                for part in CURRENCY_PARTS
                for name, expr in build_daily_aggregates(part).items()
            ]
        )
    )
    return with_closing_balances(lines, report_date).to(FORM101.schema)


def build_account_detail(
    source: TableSource, turnover: DataFrame, run_date: date
) -> DataFrame:
    """Break down report lines by account. ``combinations`` above 1 indicates overlapping versions."""
    lookups = map(broadcast_if_small, _get_lookup_tables(source, [run_date]))
    return (
        _join_lookup_tables(
            _compute_account_totals(source, turnover, [run_date]), *lookups
        )
        .groupBy(*LINE_KEY, "account_rk")
        .agg(
            F.count("*").alias("combinations"),
            F.sum("opening").cast(ROUBLES).alias("bal_in_total"),
            sum_or_zero("deb_amt_rub").cast(ROUBLES).alias("turn_deb_total"),
            sum_or_zero("cre_amt_rub").cast(ROUBLES).alias("turn_cre_total"),
            coalesce_zero(F.max("active_days")).alias("active_days"),
        )
    )


def find_excluded_turnover(
    source: TableSource, turnover: DataFrame, run_date: date
) -> DataFrame:
    """Return the monthly turnover of accounts excluded from the report, with the reason."""
    currencies = valid_on(source.read(CURRENCIES), CURRENCY_VERSIONS, run_date).select(
        "currency_rk", F.lit(True).alias("has_currency")
    )
    chart = valid_on(source.read(CHART_OF_ACCOUNTS), CHART_VERSIONS, run_date).select(
        F.col("ledger_account").cast("string").alias("num_sc"),
        F.lit(True).alias("has_ledger"),
    )
    is_valid = F.lit(run_date).between(
        F.col(ACCOUNT_VERSIONS.start), F.col(ACCOUNT_VERSIONS.end)
    )
    has_currency = is_valid & F.col("has_currency").isNotNull()
    is_reported = has_currency & F.col("has_ledger").isNotNull()
    account_status = (
        source.read(ACCOUNTS)
        .withColumn("num_sc", ledger_number())
        .join(broadcast_if_small(currencies), "currency_rk", "left")
        .join(broadcast_if_small(chart), "num_sc", "left")
        .groupBy("account_rk")
        .agg(
            F.when(F.bool_or(is_reported), "reported")
            .when(F.bool_or(has_currency), "no_ledger")
            .when(F.bool_or(is_valid), "no_currency")
            .otherwise("account_not_valid")
            .alias("reason")
        )
    )
    return (
        turnover.where(Period.month_of(run_date).contains("oper_date"))
        .groupBy("account_rk")
        .agg(
            F.count("*").alias("active_days"),
            sum_or_zero("deb_amt_rub").cast(ROUBLES).alias("deb_amt_rub"),
            sum_or_zero("cre_amt_rub").cast(ROUBLES).alias("cre_amt_rub"),
        )
        .join(account_status, "account_rk", "left")
        .fillna("unknown_account", ["reason"])
        .where(F.col("reason") != "reported")
        .select("account_rk", "reason", "active_days", "deb_amt_rub", "cre_amt_rub")
    )


def build_ledger_rollup(report: DataFrame) -> DataFrame:
    """Roll up one month's report by first-order account, chapter and side, in thousands of roubles."""
    level = (
        F.when(F.grouping("num_sc") == 0, "ledger")
        .when(F.grouping("first_order") == 0, "first_order")
        .when(F.grouping("chapter") == 0, "chapter")
        .when(F.grouping("a_p") == 0, "total")
    )
    subtotals = (
        report.withColumns(
            {
                "a_p": F.col("a_p").cast("int"),
                "first_order": F.substring("num_sc", 1, FIRST_ORDER_DIGITS),
            }
        )
        .rollup("a_p", "chapter", "first_order", "num_sc")
        .agg(
            level.alias("level"),
            F.count("*").alias("report_rows"),
            *[
                to_thousands(F.sum(f"{measure}_total")).alias(f"{measure}_t_rub")
                for measure in ("bal_in", "turn_deb", "turn_cre", "bal_out")
            ],
        )
        .where(F.col("level").isNotNull())
    )
    return subtotals.select("level", *subtotals.drop("level").columns)


def find_failed_controls(reports: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return the failed control checks for consecutive reports.

    A total must equal the sum of its rouble and foreign parts. An opening balance must equal the
    previous month's closing balance, if the run dates cover that month.
    """
    months = get_report_months(run_dates)
    carry_over_dates = [
        month.first for month in months if Period.month_of(month.eve) in months
    ]
    line_window = Window.partitionBy(*LINE_KEY).orderBy("date_from")
    previous_closing = F.when(
        F.lag("date_to").over(line_window) == F.date_sub("date_from", 1),
        F.lag("bal_out_total").over(line_window),
    )

    def build_check(name: str, reported_col: str, expected: Column) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(reported_col).alias("reported"),
            expected.cast(ROUBLES).alias("expected"),
        )

    checks = [
        build_check(
            measure,
            f"{measure}_total",
            F.col(f"{measure}_rub") + F.col(f"{measure}_curr"),
        )
        for measure in ("bal_in", "turn_deb", "turn_cre")
    ]
    checks.append(build_check("carry_over", "bal_in_total", F.col("previous_closing")))
    reported = F.col("reported")
    expected = F.col("expected")
    return (
        reports.withColumn("previous_closing", previous_closing)
        .withColumn("a_p", F.col("a_p").cast("int"))
        .select("date_from", *LINE_KEY, F.inline(F.array(*checks)))
        .where(
            (F.col("check_name") != "carry_over")
            | F.col("date_from").isin(carry_over_dates)
        )
        .where(
            (reported.isNull() != expected.isNull())
            | (F.abs(reported - expected) > F.lit(CONTROL_TOLERANCE))
        )
    )


def compute_restatement(filed: DataFrame, corrected: DataFrame) -> DataFrame:
    """Return every measure that differs between the filed and corrected reports for a month."""
    is_filed = F.col("is_filed")
    value = F.col("value")
    combined_reports = union_all(
        [
            filed.withColumn("is_filed", F.lit(True)),
            corrected.withColumn("is_filed", F.lit(False)),
        ]
    )
    return (
        combined_reports.withColumn("a_p", F.col("a_p").cast("int"))
        .unpivot([*LINE_KEY, "is_filed"], list(FORM101_AMOUNTS), "measure", "value")
        .groupBy(*LINE_KEY, "measure")
        .agg(
            F.when(F.bool_and(is_filed), "removed")
            .when(F.bool_or(is_filed), "changed")
            .otherwise("added")
            .alias("row_change"),
            F.max(F.when(is_filed, value)).alias("old_value"),
            F.max(F.when(~is_filed, value)).alias("new_value"),
        )
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )
