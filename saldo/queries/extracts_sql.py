"""The extract queries in DuckDB SQL."""

import string

from pyspark.sql.types import DateType, DecimalType, StringType

from saldo.schemas import BALANCES, DETAIL_TABLES, Field, DuplicatePolicy, Table

FILE_KEY_COLUMNS = "batch_no, file_id, table_name"

_TARGET_TABLES = ", ".join(f"'{table.name}'" for table in DETAIL_TABLES)
_CP866_UPPER_HALF = bytes(range(128, 256)).decode("cp866")
_CELL_PATTERN = '(?:"(?:[^"]|"")*"|[^";][^;]*|)'
_NULL_MARKERS = "'NA', 'N/A', 'NULL', 'NaN'"

_DECLARED_COLUMNS = "(VALUES {}) declared(table_name, position, column_name, is_key, width)".format(
    ", ".join(
        f"('{table.name}', {position}, '{name}', {name in table.key}, {len(table.columns)})"
        for table in DETAIL_TABLES
        for position, name in enumerate(table.columns, 1)
    )
)


def split_lines(table_names: str = _TARGET_TABLES) -> str:
    """Return a subquery that decodes the given tables' extract lines and splits them into cells."""
    return f"""(
WITH marked AS (
    SELECT *, line_no <> 0 AND octet_length(raw_line) > 0 AS is_data,
           bool_and(try(decode(raw_line)) IS NOT NULL) OVER (PARTITION BY {FILE_KEY_COLUMNS}) AS is_utf8
    FROM extract_lines WHERE table_name IN ({table_names})
), decoded AS (
    SELECT *, CASE WHEN is_utf8 THEN try(decode(raw_line)) ELSE array_to_string(list_transform(
        list_transform(regexp_extract_all(hex(raw_line), '..'), lambda h: ('0x' || h)::INT),
        lambda b: if(b < 128, chr(b), substr('{_CP866_UPPER_HALF}', b - 127, 1))
    ), '') END AS line_text
    FROM marked
), unmarked AS (
    SELECT *, if(line_no = 0 AND line_text[1] = chr(65279), line_text[2:], line_text) AS body
    FROM decoded
)
SELECT *, CASE WHEN regexp_full_match(body, '{_CELL_PATTERN}(?:;{_CELL_PATTERN})*') THEN list_transform(
    regexp_extract_all(body || ';', '({_CELL_PATTERN});', 1),
    lambda c: if(c[1] = '"', replace(c[2:-2], '""', '"'), c)
) END AS cells
FROM unmarked
)"""


def _parse_date(text: str) -> str:
    parts = f"list_transform(regexp_extract_all({text}, '[0-9]+'), lambda n: try_cast(n AS INT))"
    return rf"""CASE
    WHEN regexp_full_match({text}, '[0-9]{{1,2}}\.[0-9]{{1,2}}\.[0-9]{{4}}')
        THEN try(make_date(nullif({parts}[3], 0), {parts}[2], {parts}[1]))
    WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN try(make_date(nullif({parts}[1], 0), {parts}[2], {parts}[3]))
END"""


def _parse_value(cell: str, field: Field) -> str:
    text = f"trim({cell}, ' ')"
    if isinstance(field.type, StringType):
        return cell
    if isinstance(field.type, DateType):
        return _parse_date(text)
    pattern = (
        r"-?[0-9]+(\.[0-9]+)?" if isinstance(field.type, DecimalType) else "-?[0-9]+"
    )
    cast = f"try_cast({text} AS {field.type.simpleString()})"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN {cast} END"


def _validate_cell(cell: str, field: Field) -> str:
    if isinstance(field.type, StringType):
        return f"CASE WHEN length({cell}) > {field.max_length} THEN 'too_long' END"
    blank_violation = "'missing_value'" if field.required else "NULL"
    return (
        f"CASE WHEN trim({cell}, ' ') = '' THEN {blank_violation} "
        f"WHEN {field.name} IS NULL THEN 'bad_value' END"
    )


def _reorder_cells_by_header(table: Table) -> str:
    """Wrap :func:`split_lines`, using each file's header to put its cells in schema order."""
    return f"""(
WITH lines AS (FROM {split_lines(repr(table.name))}), headers AS (
    SELECT {FILE_KEY_COLUMNS}, list_transform(cells[2:], lambda c: {_normalise_name("c")}) AS names
    FROM lines WHERE line_no = 0
)
SELECT {FILE_KEY_COLUMNS}, line_no, is_data, CASE
    WHEN len(cells) = len(names) + 1
        AND list_sort(list_filter(names, lambda n: n IN {table.columns})) = {sorted(table.columns)}
    THEN cells[:1] || list_transform({table.columns}, lambda n: cells[list_position(names, n) + 1])
END AS cells
FROM lines LEFT JOIN headers USING ({FILE_KEY_COLUMNS})
)"""


def _normalise_name(name: str) -> str:
    return f"translate(trim({name}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def select_parsed_lines(table: Table, by_header: bool = False) -> str:
    """Return SQL that parses a table's data lines into typed columns.

    The ``flaws`` column lists each line's constraint violations.
    """
    lines_sql = (
        _reorder_cells_by_header(table) if by_header else split_lines(repr(table.name))
    )
    cells = {field: f"cells[{index}]" for index, field in enumerate(table.fields, 2)}
    typed_columns = ", ".join(
        f"{_parse_value(cell, field)} AS {field.name}" for field, cell in cells.items()
    )
    cell_checks = ", ".join(
        f"{{column_name: '{field.name}', column_type: '{field.type.simpleString()}', "
        f"flaw: {_validate_cell(cell, field)}, cell_text: {cell}}}"
        for field, cell in cells.items()
    )
    return f"""
SELECT *, CASE WHEN len(cells) = {len(cells) + 1}
    THEN list_filter([{cell_checks}], lambda cell: cell.flaw IS NOT NULL)
    ELSE [{{column_name: NULL, column_type: NULL, flaw: 'cell_count', cell_text: NULL}}]
END AS flaws
FROM (SELECT {FILE_KEY_COLUMNS}, line_no, cells, {typed_columns} FROM {lines_sql} WHERE is_data)
"""


def select_rejected_files(table: Table, by_header: bool = False) -> str:
    """Return SQL for files with an invalid line or duplicate keys the table's policy disallows."""
    rows_per_key = {
        DuplicatePolicy.SUM: "1",
        DuplicatePolicy.MERGE: f"count(DISTINCT ({', '.join(table.columns)}))",
        DuplicatePolicy.REJECT: "count(*)",
    }[table.repeats]
    return f"""
SELECT DISTINCT {FILE_KEY_COLUMNS} FROM ({select_parsed_lines(table, by_header)})
GROUP BY {FILE_KEY_COLUMNS}, {", ".join(table.key)} HAVING max(len(flaws)) > 0 OR {rows_per_key} > 1
"""


def select_accepted_rows(
    table: Table, whole_files: bool = True, by_header: bool = False
) -> str:
    """Return SQL that aggregates valid lines into one row per accepted file and key."""
    agg_func = "sum" if table.repeats is DuplicatePolicy.SUM else "max"
    aggregates = ", ".join(
        f"{agg_func}({field.name})::{field.type.simpleString()} AS {field.name}"
        for field in table.values
    )
    exclude_rejected = f"ANTI JOIN ({select_rejected_files(table, by_header)}) USING ({FILE_KEY_COLUMNS})"
    return f"""
SELECT {FILE_KEY_COLUMNS}, {", ".join(table.key)}, {aggregates}, min(line_no) AS line_no, count(*) AS line_count
FROM ({select_parsed_lines(table, by_header)}) {exclude_rejected if whole_files else ""}
WHERE len(flaws) = 0 GROUP BY ALL
"""


_ALL_VIOLATIONS = " UNION ALL ".join(
    f"SELECT {FILE_KEY_COLUMNS}, line_no, unnest(flaws, recursive := true) FROM ({select_parsed_lines(table)})"
    for table in DETAIL_TABLES
)

EXTRACT_CONSTRAINT_VIOLATIONS = f"""
SELECT file_id, line_no, column_name, table_name, flaw, cell_text FROM ({_ALL_VIOLATIONS})
"""

REPAIR_EXTRACT_VALUES = rf"""
WITH cleaned AS (
    SELECT *, regexp_replace(trim(cell_text, ' '), ' 00:00:00$', '') AS dated,
           if(regexp_full_match(dated, '[0-9]{{1,2}}(/[0-9]{{1,2}}/|-[0-9]{{1,2}}-)[0-9]{{4}}'),
              translate(dated, '/-', '..'), dated) AS dotted,
           replace(replace(replace(cell_text, ' ', ''), chr(160), ''), ',', '.') AS digits
    FROM ({_ALL_VIOLATIONS}) WHERE flaw = 'bad_value'
)
SELECT file_id, line_no, column_name, cell_text,
       CASE WHEN column_type = 'date' THEN {_parse_date("dotted")} END AS repaired_date,
       (CASE
           WHEN NOT regexp_full_match(digits, '-?[0-9]+(\.[0-9]+)?') THEN NULL
           WHEN column_type = 'decimal(19,4)' THEN try_cast(digits AS DECIMAL(19,4))
           WHEN column_type = 'decimal(18,8)' THEN try_cast(digits AS DECIMAL(18,8))
           WHEN NOT regexp_full_match(digits, '-?[0-9]+(\.0+)?') THEN NULL
           WHEN column_type = 'int' THEN try_cast(split_part(digits, '.', 1) AS INT)
           WHEN column_type = 'bigint' THEN try_cast(split_part(digits, '.', 1) AS BIGINT)
       END)::DECIMAL(27,8) AS repaired_number
FROM cleaned
"""

EXTRACT_KEY_CONFLICTS = " UNION ALL ".join(f"""
SELECT file_id, min(line_no) AS first_line_no, table_name, count(*) AS line_count,
       count(DISTINCT ({", ".join(table.columns)})) AS distinct_rows,
       CASE WHEN table_name = 'ft_posting_f' THEN 'summed'
            WHEN table_name = 'md_exchange_rate_d' AND distinct_rows = 1 THEN 'merged'
            ELSE 'conflict' END AS outcome
FROM ({select_parsed_lines(table)}) WHERE len(flaws) = 0
GROUP BY {FILE_KEY_COLUMNS}, {", ".join(table.key)} HAVING count(*) > 1
""" for table in DETAIL_TABLES)

EXTRACT_PREVIEW = f"""
SELECT file_id, line_no, table_name,
       (row_number() OVER (PARTITION BY {FILE_KEY_COLUMNS} ORDER BY line_no))::INT AS position, line_text
FROM {split_lines()} WHERE is_data QUALIFY position <= 5
"""

TRANSCODE_EXTRACTS = f"""
SELECT file_id, line_no, if(is_utf8, 'UTF-8', 'CP866') AS encoding,
       array_to_string(list_transform(cells, lambda c:
           if(regexp_matches(c, '[,"]'), '"' || replace(c, '"', '""') || '"', c)
       ), ',') AS csv_line
FROM {split_lines()} WHERE octet_length(raw_line) > 0
"""

EXTRACT_HEADER_DRIFT = f"""
WITH expected AS (
    SELECT DISTINCT {FILE_KEY_COLUMNS}, position, column_name AS expected_name
    FROM extract_lines JOIN {_DECLARED_COLUMNS} USING (table_name)
), found AS (
    SELECT {FILE_KEY_COLUMNS}, generate_subscripts(cells[2:], 1)::INT AS position,
           unnest(cells[2:]) AS found_name
    FROM {split_lines()} WHERE line_no = 0
), compared AS (
    SELECT *, {_normalise_name("found_name")} AS folded
    FROM expected FULL JOIN found USING ({FILE_KEY_COLUMNS}, position)
)
SELECT {FILE_KEY_COLUMNS}, position, expected_name, found_name,
       CASE WHEN found_name IS NULL THEN 'missing'
            WHEN expected_name IS NULL THEN 'extra'
            WHEN (table_name, folded) IN (SELECT (table_name, expected_name) FROM expected)
                THEN 'moved'
            ELSE 'unknown' END AS problem
FROM compared WHERE folded IS DISTINCT FROM expected_name
"""

PROFILE_EXTRACTS = f"""
WITH judged AS (
    SELECT table_name, column_name, position, CASE WHEN len(cells) = width + 1 THEN
        list_transform(cells[2:], lambda c: if(c IN ('', {_NULL_MARKERS}), NULL, c))
    END AS content
    FROM {split_lines()} JOIN {_DECLARED_COLUMNS} USING (table_name) WHERE is_data AND is_key
)
SELECT table_name, column_name AS key_column, count(content) AS row_count,
       count(DISTINCT content[position]) AS distinct_values,
       count(content) - count(DISTINCT content) AS duplicate_rows,
       count(*) - count(content) AS skipped_lines
FROM judged GROUP BY ALL
"""

PROFILE_EXTRACT_COLUMNS = rf"""
WITH texts AS (
    SELECT table_name, column_name, cells[position + 1] AS cell, trim(cell, ' ') AS content
    FROM {split_lines()} JOIN {_DECLARED_COLUMNS} USING (table_name)
    WHERE is_data AND len(cells) = width + 1
), counted AS (
    SELECT table_name, column_name, max(length(cell))::INT AS max_length,
           count(*) FILTER (content = '') AS empty_cells,
           count(*) FILTER (content IN ({_NULL_MARKERS})) AS na_cells,
           count(*) FILTER (regexp_full_match(content, '-?[0-9]+')) AS integer_cells,
           count(*) FILTER (regexp_full_match(content, '-?[0-9]+\.[0-9]+')) AS decimal_cells,
           count({_parse_date("content")}) AS date_cells,
           count(*) - empty_cells - na_cells - integer_cells - decimal_cells - date_cells
               AS text_cells
    FROM texts GROUP BY table_name, column_name
)
SELECT *, CASE WHEN integer_cells + decimal_cells + date_cells + text_cells = 0 THEN 'empty'
               WHEN decimal_cells + date_cells + text_cells = 0 THEN 'integer'
               WHEN date_cells + text_cells = 0 THEN 'decimal'
               WHEN integer_cells + decimal_cells + text_cells = 0 THEN 'date'
               ELSE 'text' END AS inferred_type
FROM counted
"""

PROFILE_UNKNOWN_FILES = rf"""
WITH lines AS (FROM {split_lines("SELECT table_name FROM extract_lines")}), headers AS (
    SELECT {FILE_KEY_COLUMNS}, cells[2:] AS names FROM lines WHERE line_no = 0
), judged AS (
    SELECT file_id, CASE WHEN len(cells) <= len(names) + 1 THEN list_transform(
        list_resize(cells[2:], len(names)), lambda c: if(c IN ('', {_NULL_MARKERS}), NULL, c)
    ) END AS content, line_no
    FROM lines JOIN headers USING ({FILE_KEY_COLUMNS}) WHERE is_data
), texts AS (
    SELECT *, content[position] AS cell,
           if(trim(cell, ' ') IN ('', {_NULL_MARKERS}), NULL, trim(cell, ' ')) AS bare
    FROM (
        SELECT file_id, generate_subscripts(names, 1)::INT AS position, unnest(names) AS column_name
        FROM headers
    ) LEFT JOIN judged USING (file_id)
)
SELECT file_id, position, column_name,
       CASE WHEN count(bare) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(bare, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(bare, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            WHEN count(bare) = count({_parse_date("bare")}) THEN 'date'
            ELSE 'text' END AS inferred_type,
       count(cell) AS filled_cells, count(DISTINCT cell) AS distinct_values,
       count(content) > 0 AND count(content) = count(DISTINCT cell) AS is_key,
       count(content) AS row_count, count(content) - count(DISTINCT content) AS duplicate_rows,
       count(line_no) - count(content) AS skipped_lines
FROM texts GROUP BY file_id, position, column_name
"""

BALANCE_CHANGE_HISTORY = f"""
WITH history AS (
    SELECT *, lag({{currency: currency_rk, balance: balance_out}}) OVER (
        PARTITION BY on_date, account_rk ORDER BY batch_no NULLS FIRST, file_id
    ) AS earlier
    FROM (SELECT * FROM ft_balance_f UNION ALL BY NAME ({select_accepted_rows(BALANCES)}))
)
SELECT file_id, line_no, on_date, account_rk,
       CASE WHEN earlier IS NULL THEN 'insert'
            WHEN earlier.currency IS NOT DISTINCT FROM currency_rk
                AND earlier.balance IS NOT DISTINCT FROM balance_out THEN 'same'
            ELSE 'update' END AS change_type,
       earlier.balance AS old_balance, balance_out AS new_balance
FROM history WHERE file_id IS NOT NULL
"""
