"""Operators for slowly changing dimensions (SCD Type 2), whose rows are dated entity versions.

A version is *valid* from its start date to its end date inclusive, and never if its end is null.
When several are valid, the one with the latest start is *effective* (in force). An entity has at
most one version per start date, so window partitions are bounded by the number of calendar days,
regardless of table size.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from saldo.functions.dates import Period, day_literal
from saldo.operators.keyed import last_per_key
from saldo.operators.skew import SLICE, HotKeys, broadcast_if_small
from saldo.schemas import ValidityColumns

# Number of date buckets (``slots``) in :func:`join_versions` for entities that may change daily.
DAY_BUCKETS = 64


def _max_date() -> Column:
    return F.lit("9999-12-31").cast("date")


def _day_before_next(validity: ValidityColumns) -> Column:
    entity_window = Window.partitionBy(validity.entity).orderBy(validity.start)
    return F.coalesce(
        F.date_sub(F.lead(validity.start).over(entity_window), 1), _max_date()
    )


def _preceding(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def valid_during(
    versions: DataFrame, validity: ValidityColumns, period: Period
) -> DataFrame:
    """Return the versions that may be valid on at least one day of ``period``."""
    first_day = day_literal(period.first)
    last_day = day_literal(period.last)
    return versions.where(
        (F.col(validity.start) <= last_day) & (F.col(validity.end) >= first_day)
    )


def valid_on(versions: DataFrame, validity: ValidityColumns, day: date) -> DataFrame:
    """Return the versions valid on ``day``. An entity may have several."""
    return valid_during(versions, validity, Period(day, day))


def in_force_on(versions: DataFrame, validity: ValidityColumns, day: date) -> DataFrame:
    """Return the version effective on ``day`` for each entity that has one."""
    return last_per_key(
        valid_on(versions, validity, day), [validity.entity], [validity.start]
    )


def open_ended(versions: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Replace null end dates with the maximum date, treating those versions as still valid."""
    return versions.withColumn(validity.end, F.coalesce(validity.end, _max_date()))


def forward_fill_versions(versions: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Make each version valid until the next one starts, overwriting its end date."""
    return versions.withColumn(validity.end, _day_before_next(validity))


def to_effective_intervals(versions: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Trim versions to the date intervals in which they are effective.

    An entity's intervals never overlap, so a dated row matches at most one and needs no
    deduplication after the join. A version that ends after a newer one becomes effective again
    when the newer one expires, and so has several intervals.
    """
    entity = validity.entity
    start = F.col(validity.start)
    end = F.col(validity.end)
    version = F.struct(*[name for name in versions.columns if name != entity])
    entity_window = Window.partitionBy(entity).orderBy(start)

    # Split the timeline into segments from one start date to the next. If a segment's version ends
    # early, fall back to older ones. Only a version that ends after its successor can qualify.
    segments = versions.where(start <= end).withColumns(
        {
            "_turn_start": start,
            "_turn_end": _day_before_next(validity),
            "_outlasts_next": end > F.lead(end).over(entity_window),
        }
    )
    older_versions = F.collect_list(F.when(F.col("_outlasts_next"), version)).over(
        _preceding(entity_window)
    )
    fallbacks = F.when(end < F.col("_turn_end"), older_versions).otherwise(F.array())
    candidates = segments.withColumn(
        "_candidates", F.array_append(fallbacks, version)
    ).select(entity, "_turn_start", "_turn_end", F.inline_outer("_candidates"))
    latest_first = Window.partitionBy(entity, "_turn_start").orderBy(start.desc())
    first_uncovered_day = F.date_add(F.max(end).over(_preceding(latest_first)), 1)
    return (
        candidates.withColumns(
            {
                validity.start: F.coalesce(first_uncovered_day, "_turn_start"),
                validity.end: F.least(end, "_turn_end"),
            }
        )
        .where(start <= end)
        .select(versions.columns)
    )


def merge_adjacent_intervals(
    intervals: DataFrame, validity: ValidityColumns
) -> DataFrame:
    """Merge an entity's adjacent intervals with equal values. Intervals must not overlap."""
    entity = validity.entity
    start = validity.start
    end = validity.end
    value_cols = [
        name for name in intervals.columns if name not in (entity, start, end)
    ]
    entity_window = Window.partitionBy(entity).orderBy(start)
    is_adjacent = F.datediff(start, F.lag(end).over(entity_window)) == 1
    is_unchanged = F.struct(*value_cols) == F.lag(F.struct(*value_cols)).over(
        entity_window
    )
    return (
        intervals.withColumn(
            "_continues", F.coalesce(is_adjacent & is_unchanged, F.lit(False))
        )
        .withColumn(
            "_since",
            F.max(F.when(~F.col("_continues"), F.col(start))).over(entity_window),
        )
        .groupBy(entity, F.col("_since").alias(start), *value_cols)
        .agg(F.max(end).alias(end))
        .select(entity, start, end, *value_cols)
    )


def validity_problems(versions: DataFrame, validity: ValidityColumns) -> DataFrame:
    """Find versions that would drop or duplicate joined rows, with the number of days affected."""
    start = F.col(validity.start)
    end = F.col(validity.end)
    preceding_window = _preceding(Window.partitionBy(validity.entity).orderBy(start))
    max_prev_end = F.col("_reach")
    problem = F.col("problem")
    return (
        versions.withColumn(
            "_reach", F.max(F.when(start <= end, end)).over(preceding_window)
        )
        .withColumn(
            "problem",
            F.when(end.isNull(), "open_end")
            .when(end < start, "inverted")
            .when(start <= max_prev_end, "overlap")
            .when(F.datediff(start, max_prev_end) > 1, "gap"),
        )
        .where(problem.isNotNull())
        .select(
            F.col(validity.entity).alias("entity_key"),
            start.alias("start_date"),
            problem,
            F.when(
                problem == "overlap", F.datediff(F.least(end, max_prev_end), start) + 1
            )
            .when(problem == "gap", F.datediff(start, max_prev_end) - 1)
            .alias("day_count"),
        )
    )


def join_versions(
    df: DataFrame,
    versions: DataFrame,
    validity: ValidityColumns,
    *,
    key: str,
    day: str,
    take: Mapping[str, Column],
    how: str = "left",
    slots: int = 1,
    hot: HotKeys | None = None,
    few_entities: bool = False,
) -> DataFrame:
    """Join each row to the versions of entity ``key`` valid on ``day``, adding ``take`` columns.

    These options affect only the performance of this point-in-time join:

    * ``slots``: the number of date buckets. By default a row is compared with every version of
      its entity, which is wasteful if they change daily. Above 1, days are assigned to buckets
      round-robin, each version is replicated to the buckets of its days, and the bucket is added
      to the join key. A row is then compared with about one in ``slots`` of the short versions,
      while even an open-ended version is replicated at most ``slots`` times.
    * ``hot``: the hot keys with which ``df`` was salted. Only those entities are bucketed by date.
    * ``few_entities``: count the versions and broadcast them if small, since shuffling on a
      low-cardinality key would concentrate the rows in a few tasks.
    """

    def get_bucket_count(entity_col: str) -> Column:
        return (
            F.when(hot.includes(entity_col), slots).otherwise(1)
            if hot
            else F.lit(slots)
        )

    join_condition = (F.col(key) == F.col("_entity")) & F.col(day).between(
        F.col("_start"), F.col("_end")
    )
    lookup = versions.select(
        F.col(validity.entity).alias("_entity"),
        F.col(validity.start).alias("_start"),
        F.col(validity.end).alias("_end"),
        *[column.alias(name) for name, column in take.items()],
    ).where(F.col("_start") <= F.col("_end"))
    if hot:
        lookup = hot.copy(lookup, "_entity").withColumnRenamed(SLICE, "_copy")
        join_condition &= F.col(SLICE) == F.col("_copy")
    if slots > 1:
        first_day = F.unix_date("_start")
        num_buckets = get_bucket_count("_entity")
        days = F.sequence(
            first_day, F.least(F.unix_date("_end"), first_day + num_buckets - 1)
        )
        lookup = lookup.withColumn("_day", F.explode(days))
        join_condition &= F.pmod(F.unix_date(day), get_bucket_count(key)) == F.pmod(
            "_day", num_buckets
        )
    if few_entities:
        lookup = broadcast_if_small(lookup)
    return df.join(lookup, join_condition, how).drop(
        "_entity", "_start", "_end", "_day", "_copy", SLICE
    )


def join_by_day(
    df: DataFrame,
    versions: DataFrame,
    validity: ValidityColumns,
    *,
    day: str,
    take: Mapping[str, Column],
    how: str,
) -> DataFrame:
    """Join each row to a small dimension's versions valid on its ``day``, regardless of entity."""
    return join_versions(
        df.withColumn("_anyone", F.lit(0)),
        versions.withColumn("_anyone", F.lit(0)),
        replace(validity, entity="_anyone"),
        key="_anyone",
        day=day,
        take=take,
        how=how,
        slots=DAY_BUCKETS,
        few_entities=True,
    ).drop("_anyone")
