"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.csv_files`."""

from tabwright.plans.csv_files import CSV_SCHEMAS
from tabwright.plans.shared_sql import (
    classified_lines_sql,
    csv_columns,
    matches_type_sql,
    expand_template,
)
from tabwright.sources.csv import STATUSES

CSV_FILE_VALIDATION = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, file_name, count(*) AS n_lines,
           {expand_template("count(*) FILTER (status = '{name}') AS n_{name}", STATUSES)}
    FROM ({classified_lines_sql(table)}) GROUP BY file_name""" for table in CSV_SCHEMAS)

CSV_TYPE_INFERENCE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, (place - 1)::INT AS position, column_name,
           CASE WHEN count(field) = 0 THEN 'double'
                WHEN bool_and(field IS NULL OR {matches_type_sql("field", "bigint")}) THEN 'bigint'
                WHEN bool_and(field IS NULL OR {matches_type_sql("field", "double")}) THEN 'double'
                WHEN bool_and(field IS NULL OR {matches_type_sql("field", "boolean")}) THEN 'boolean'
                ELSE 'string' END AS inferred_type,
           count(field) AS n_present, count(line_id) - count(field) AS n_missing
    FROM unnest({list(csv_columns(table))}) WITH ORDINALITY AS header(column_name, place)
    LEFT JOIN (
        SELECT line_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS place
        FROM ({classified_lines_sql(table)}) WHERE status IN ('valid', 'bad_type')) USING (place)
    GROUP BY place, column_name""" for table in CSV_SCHEMAS)
