"""Shared helpers for building the DuckDB reference queries in the ``*_sql`` modules.

The queries define each job's expected output, favoring simplicity over scalability. The tests
compare the job results against them.
"""

from collections.abc import Iterable

from tabwright.functions.csv_fields import MISSING_TOKENS
from tabwright.plans.csv_files import CSV_SCHEMAS

_FIELD = '("([^"]|"")*"|[^",]*)'
_MISSING = ", ".join(f"'{token}'" for token in ("", *MISSING_TOKENS))


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template for each ``{name}`` and its 0-based index ``{i}``, joining the results."""
    return separator.join(
        template.format(name=name, i=i) for i, name in enumerate(names)
    )


def union_all_sql(template: str, names: Iterable) -> str:
    """Render the query template for each name and combine the queries with ``UNION ALL``."""
    return expand_template(template, names, "\nUNION ALL ")


def is_test(key: str, seed: int | str) -> str:
    """Build a predicate for the 30% of rows with the lowest hashes; ``seed`` may name a column."""
    partition_clause = f"PARTITION BY {seed}" if isinstance(seed, str) else ""
    hash_rank = (
        f"row_number() OVER ({partition_clause} ORDER BY md5({seed} || ':' || {key}))"
    )
    return f"{hash_rank} <= (3 * count(*) OVER ({partition_clause}) + 9) // 10"


def csv_columns(table: str) -> dict[str, str]:
    """Map each column in a raw CSV table's record schema to its data type."""
    return dict(column_def.split() for column_def in CSV_SCHEMAS[table].split(","))


def matches_type_sql(field: str, data_type: str) -> str:
    """Build a predicate that checks whether a non-null CSV field parses as ``data_type``."""
    if data_type in ("int", "bigint"):
        is_integer = f"regexp_full_match({field}, ' *[+-]?[0-9]+ *')"
        return f"({is_integer} AND try_cast({field} AS {data_type}) IS NOT NULL)"
    if data_type == "double":
        is_numeric = (
            rf"regexp_full_match({field}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        )
        return (
            f"({is_numeric} AND coalesce(isfinite(try_cast({field} AS DOUBLE)), false))"
        )
    return (
        f"lower(trim({field}, ' ')) IN ('true', 'false')"
        if data_type == "boolean"
        else "true"
    )


def classified_lines_sql(table: str) -> str:
    """Build a query that adds parsed ``fields`` and a validation ``status`` to each CSV line."""
    column_types = csv_columns(table).values()
    all_types_match = " AND ".join(
        f"(fields[{i}] IS NULL OR {matches_type_sql(f'fields[{i}]', data_type)})"
        for i, data_type in enumerate(column_types, 1)
    )
    return f"""
        SELECT *, CASE
            WHEN line_no = 1 THEN 'header'
            WHEN raw_line = '' THEN 'blank'
            WHEN NOT regexp_full_match(raw_line, '{_FIELD}(,{_FIELD})*') THEN 'bad_quotes'
            WHEN len(fields) != {len(column_types)} THEN 'bad_width'
            WHEN NOT ({all_types_match}) THEN 'bad_type'
            ELSE 'valid' END AS status
        FROM (
            SELECT *, [if(text IN ({_MISSING}), NULL, text) FOR text IN [
                if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(raw_line || ',', '{_FIELD},', 1)]] AS fields
            FROM {table})"""


def valid_records_sql(table: str) -> str:
    """Build a query for a raw CSV table's valid records, cast to their schema types."""
    cast_exprs = ", ".join(
        f"try_cast({'' if data_type == 'string' else 'trim'}(fields[{i}]) AS {data_type}) AS {name}"
        for i, (name, data_type) in enumerate(csv_columns(table).items(), 1)
    )
    lines_sql = classified_lines_sql(table)
    return f"SELECT line_id, file_name, {cast_exprs} FROM ({lines_sql}) WHERE status = 'valid'"
