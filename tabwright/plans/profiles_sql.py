"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.profiles`."""

from tabwright.plans.profiles import TRAINING_TABLES
from tabwright.plans.shared_sql import csv_columns, union_all_sql

TABLE_ROW_COUNTS = union_all_sql(
    "SELECT '{name}' AS table_name, count(*) AS n_rows FROM {name}", TRAINING_TABLES
)

DESCRIBE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {position} AS position, '{name}' AS column_name,
           '{data_type}' AS data_type, count(*) AS n_rows,
           count({f"if(isnan({name}), NULL, {name})" if data_type == "double" else name}) AS n_present
    FROM {table}"""
    for table in ("survey", "athletes")
    for position, (name, data_type) in enumerate(csv_columns(f"{table}_csv").items())
)
