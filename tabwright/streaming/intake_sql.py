"""DuckDB SQL for the final results of the jobs in :mod:`tabwright.streaming.intake`."""

from tabwright.plans.census import TEXT
from tabwright.plans.shared_sql import union_all_sql, valid_records_sql

STREAM_SURVEY_CSV_INGEST = valid_records_sql("survey_csv")

STREAM_MISSING_COUNTS = """
    SELECT sport, count(*) AS n_rows,
           count(*) - count(if(isnan(height), NULL, height)) AS missing_height,
           count(*) - count(if(isnan(weight), NULL, weight)) AS missing_weight,
           count(*) FILTER (NOT isnan(height) AND NOT isnan(weight)) AS n_measured
    FROM athletes GROUP BY sport"""

STREAM_CATEGORY_VOCABULARY = union_all_sql(
    """SELECT '{name}' AS column_name, {name} AS category, count(*) AS n_rows,
              min(row_id) AS first_row_id
       FROM census WHERE {name} IS NOT NULL GROUP BY {name}""",
    (*TEXT, "income"),
)
