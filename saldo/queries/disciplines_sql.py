"""DuckDB reference SQL for the discipline queries."""

DISCIPLINE_LOOKUP_TSV = """
SELECT row_id, nullif(discipline, '') AS discipline, nullif(season, '') AS season FROM disciplines
"""

ATHLETES_PER_DISCIPLINE = """
SELECT nullif(discipline, '') AS discipline, count(*) AS count FROM athletes GROUP BY ALL
"""

FIRST_DISCIPLINES = f"""
SELECT (row_number() OVER (ORDER BY discipline NULLS FIRST))::INT AS position, *
FROM ({ATHLETES_PER_DISCIPLINE}) QUALIFY position <= 10
"""

DISCIPLINE_COVERAGE = f"""
SELECT row_id, d.discipline, season, coalesce(count, 0) AS count
FROM disciplines d LEFT JOIN ({ATHLETES_PER_DISCIPLINE}) a ON lower(a.discipline) = d.discipline
"""

DISCIPLINE_COVERAGE_FOLDED = """
WITH listed AS (
    SELECT lower(trim(discipline, ' ')) AS folded, row_id, season FROM disciplines
    QUALIFY row_id = min(row_id) OVER (PARTITION BY folded)
), entered AS (
    SELECT lower(trim(discipline, ' ')) AS folded, discipline AS spelling, team FROM athletes
)
SELECT folded AS discipline, row_id, season, count(spelling) AS entries,
       count(DISTINCT spelling) AS spellings, count(DISTINCT team) AS teams
FROM listed FULL JOIN entered USING (folded) WHERE folded <> '' GROUP BY ALL
"""
