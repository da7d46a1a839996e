"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.census`."""

from tabwright.plans.census import NUMERIC, TEXT
from tabwright.plans.shared_sql import (
    csv_columns,
    expand_template,
    union_all_sql,
    valid_records_sql,
)

CENSUS_HEAD = """
    SELECT (row_number() OVER (ORDER BY row_id) - 1)::INT AS position, *
    FROM census ORDER BY row_id LIMIT 25"""

CENSUS_MISSING_COUNTS = union_all_sql(
    """SELECT '{name}' AS column_name, count(*) - count({name}) AS n_missing, count(*) AS n_rows,
              n_missing / nullif(n_rows, 0) AS missing_share FROM census""",
    csv_columns("census_csv"),
)

CENSUS_STABLE_SPLIT = """
    SELECT row_id, income,
           ('0x' || left(md5('0:' || row_id), 12))::BIGINT <= 16 ** 12 / 5 AS is_test
    FROM census"""

_LEVELS = "(SELECT list_sort(list_distinct(list({name}))) FROM census) AS levels_{i}"
_INDICATORS = "[({name} IS NOT DISTINCT FROM level)::INT FOR level IN levels_{i}]"

CENSUS_DUMMIES = f"""
    SELECT row_id, {", ".join(NUMERIC)},
           if(income IS NULL, NULL, dense_rank() OVER (ORDER BY income) - 1)::INT AS income_code,
           flatten([{expand_template(_INDICATORS, TEXT)}]) AS dummies
    FROM (SELECT *, {expand_template(_LEVELS, TEXT)} FROM census)"""

CENSUS_UNSEEN_CATEGORIES = f"WITH delivered AS ({valid_records_sql('census_csv')}) " + union_all_sql(
    """SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_records,
              min(line_id) AS first_line_id
       FROM delivered ANTI JOIN census USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}""",
    (*TEXT, "income"),
)
