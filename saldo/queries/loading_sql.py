"""DuckDB SQL equivalents of the load queries."""

from saldo.queries.extracts_sql import (
    FILE_KEY_COLUMNS,
    select_accepted_rows,
    select_parsed_lines,
    select_rejected_files,
)
from saldo.schemas import (
    ACCOUNTS,
    BALANCES,
    CHART_OF_ACCOUNTS,
    CURRENCIES,
    DETAIL_TABLES,
    POSTINGS,
    RATES,
    Table,
)


def _select_latest_per_key(table: Table, rows_sql: str) -> str:
    return f"""
SELECT * FROM ({rows_sql})
QUALIFY row_number() OVER (
    PARTITION BY {", ".join(table.key)} ORDER BY batch_no DESC NULLS LAST, file_id DESC
) = 1
"""


def merged(table: Table, **load_options: bool) -> str:
    """Return SQL for a detail table after upserting accepted rows, with source file metadata."""
    incoming_sql = select_accepted_rows(table, **load_options)
    return _select_latest_per_key(
        table, f"SELECT * FROM {table.name} UNION ALL BY NAME ({incoming_sql})"
    )


def loaded(table: Table, **load_options: bool) -> str:
    """Return SQL for a detail table's business columns after upserting accepted extracts."""
    return f"SELECT {', '.join(table.columns)} FROM ({merged(table, **load_options)})"


def _files(table: Table) -> str:
    return f"""
SELECT {FILE_KEY_COLUMNS}, refused IS NULL AS accepted
FROM (SELECT DISTINCT {FILE_KEY_COLUMNS} FROM extract_lines WHERE table_name = '{table.name}')
LEFT JOIN (SELECT *, true AS refused FROM ({select_rejected_files(table)})) USING ({FILE_KEY_COLUMNS})
"""


LOAD_BALANCES = loaded(BALANCES)
LOAD_BALANCES_BY_HEADER = loaded(BALANCES, by_header=True)
LOAD_POSTINGS = loaded(POSTINGS)
LOAD_ACCOUNTS = loaded(ACCOUNTS)
LOAD_CURRENCIES = loaded(CURRENCIES)
LOAD_EXCHANGE_RATES = loaded(RATES)
LOAD_LEDGER_ACCOUNTS = loaded(CHART_OF_ACCOUNTS)

FULL_REFRESH_BALANCES = f"""
SELECT {", ".join(BALANCES.columns)} FROM ({_select_latest_per_key(BALANCES, select_accepted_rows(BALANCES))})
"""

LOAD_POSTINGS_WITH_QUARANTINE = f"""
SELECT {", ".join(POSTINGS.columns)}, file_id AS source_file_id, line_count AS source_lines
FROM ({merged(POSTINGS, whole_files=False)})
"""

LOAD_DETAIL_LAYER = " UNION ALL ".join(f"""(
WITH files AS ({_files(table)}), final AS ({loaded(table)})
SELECT '{table.name}' AS table_name,
       (SELECT count(*) FROM files WHERE accepted) AS files_loaded,
       (SELECT count(*) FROM files WHERE NOT accepted) AS files_rejected,
       (SELECT count(*) FROM {table.name}) AS rows_before,
       (SELECT count(*) FROM final) AS rows_after,
       (SELECT count(*) FROM (
           SELECT {", ".join(table.columns)} FROM {table.name} EXCEPT SELECT * FROM final
       )) AS rows_changed
)""" for table in DETAIL_TABLES)

LOAD_EXTRACT_FOLDER = LOAD_DETAIL_LAYER

LOAD_DRY_RUN = " UNION ALL ".join(f"""
SELECT {FILE_KEY_COLUMNS}, accepted, coalesce(flawed, 0) AS flawed_lines,
       count(content) FILTER (earlier IS NULL) AS rows_inserted,
       count(content) FILTER (earlier <> content) AS rows_updated,
       count(content) FILTER (earlier = content) AS rows_repeated
FROM ({_files(table)})
LEFT JOIN (
    SELECT {FILE_KEY_COLUMNS}, count(*) AS flawed FROM ({select_parsed_lines(table)}) WHERE len(flaws) > 0 GROUP BY ALL
) USING ({FILE_KEY_COLUMNS})
LEFT JOIN (
    SELECT {FILE_KEY_COLUMNS}, json_array({", ".join(f"{column}::VARCHAR" for column in table.columns)}) AS content,
           lag(content) OVER (
               PARTITION BY {", ".join(table.key)} ORDER BY batch_no NULLS FIRST, file_id
           ) AS earlier
    FROM (SELECT * FROM {table.name} UNION ALL BY NAME ({select_accepted_rows(table)}))
) USING ({FILE_KEY_COLUMNS})
GROUP BY ALL
""" for table in DETAIL_TABLES)

LOAD_RESUME_AFTER_STOP = " UNION ALL ".join(f"""(
WITH applied AS ({select_accepted_rows(table)}), lasting AS ({_select_latest_per_key(table, "FROM applied")})
SELECT {FILE_KEY_COLUMNS}, if(accepted, 'loaded', 'rejected') AS status,
       coalesce(a.n, 0) AS rows_applied, coalesce(c.n, 0) AS rows_current,
       accepted::BIGINT AS finish_events
FROM ({_files(table)})
LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, count(*) AS n FROM applied GROUP BY ALL) a USING ({FILE_KEY_COLUMNS})
LEFT JOIN (SELECT {FILE_KEY_COLUMNS}, count(*) AS n FROM lasting GROUP BY ALL) c USING ({FILE_KEY_COLUMNS})
)""" for table in DETAIL_TABLES)

LOAD_STATISTICS = " UNION ALL ".join(f"""
SELECT batch_no, table_name, count(*) FILTER (accepted) AS files_loaded,
       count(*) FILTER (NOT accepted) AS files_rejected,
       coalesce(sum(key_count) FILTER (accepted), 0)::BIGINT AS rows_applied,
       coalesce(sum(line_count) FILTER (accepted), 0)::BIGINT AS lines_used,
       coalesce(sum(line_count) FILTER (NOT accepted), 0)::BIGINT AS lines_refused
FROM ({_files(table)}) LEFT JOIN (
    SELECT {FILE_KEY_COLUMNS}, count(*) AS line_count, count(DISTINCT ({", ".join(table.key)})) AS key_count
    FROM ({select_parsed_lines(table)}) GROUP BY ALL
) USING ({FILE_KEY_COLUMNS})
GROUP BY ALL
""" for table in DETAIL_TABLES)


def _build_rollback_query(table: Table, batch_no: int) -> str:
    """Return SQL comparing a load of all files with a load that excludes the given batch."""
    key_id, *other_ids, key_date = table.match_key
    all_rows_sql = (
        f"SELECT * FROM {table.name} UNION ALL BY NAME ({select_accepted_rows(table)})"
    )
    remaining_rows_sql = f"FROM everything WHERE batch_no IS DISTINCT FROM {batch_no}"
    unchanged_condition = " AND ".join(
        f"a.{column} IS NOT DISTINCT FROM b.{column}" for column in table.columns
    )
    return f"""(
WITH everything AS ({all_rows_sql})
SELECT '{table.name}' AS table_name, a.{key_date} AS key_date, a.{key_id} AS key_id,
       {f"a.{other_ids[0]}" if other_ids else "NULL::BIGINT"} AS other_id,
       a.file_id AS withdrawn_file_id, b.file_id AS restored_file_id,
       CASE WHEN b.{key_id} IS NULL THEN 'removed' WHEN {unchanged_condition} THEN 'same' ELSE 'restored' END
           AS outcome
FROM ({_select_latest_per_key(table, "FROM everything")}) a
LEFT JOIN ({_select_latest_per_key(table, remaining_rows_sql)}) b USING ({", ".join(table.key)})
WHERE a.batch_no = {batch_no}
)"""


WITHDRAW_DELIVERY = " UNION ALL ".join(
    _build_rollback_query(table, 2) for table in DETAIL_TABLES
)

WAREHOUSE_CREATE_RESET_DROP = " UNION ALL ".join(f"""
SELECT stage, '{table.name}' AS table_name, stage <> 'dropped' AS table_exists,
       CASE WHEN table_exists THEN (
           SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {table.name})
       ) END AS column_names,
       CASE WHEN stage = 'filled' THEN (SELECT count(*) FROM {table.name})
            WHEN table_exists THEN 0 END AS row_count
FROM (VALUES ('created'), ('filled'), ('emptied'), ('dropped')) stages(stage)
""" for table in DETAIL_TABLES)
