"""DuckDB SQL equivalents of the jobs in :mod:`tabwright.plans.athletes`."""

from tabwright.plans.athletes import ONE_HOT
from tabwright.plans.shared_sql import (
    csv_columns,
    expand_template,
    union_all_sql,
    valid_records_sql,
)

_WITH_MEASURED = """
    WITH known AS (
        SELECT * REPLACE (if(isnan(height), NULL, height) AS height,
                          if(isnan(weight), NULL, weight) AS weight)
        FROM athletes),
    measured AS (FROM known WHERE height IS NOT NULL AND weight IS NOT NULL)"""

_CODE = "if({name} IS NOT NULL, dense_rank() OVER (ORDER BY {name}) - 1, NULL)::INT"

ATHLETE_CSV_LOAD = (
    f"SELECT * EXCLUDE (file_name) FROM ({valid_records_sql('athletes_csv')})"
)

ATHLETE_MISSING_HEIGHT_ROWS = (
    f"{_WITH_MEASURED} SELECT * FROM known WHERE height IS NULL"
)

ATHLETE_DISTINCT_HEIGHTS = f"""{_WITH_MEASURED}
    SELECT row_number() OVER (ORDER BY min(row_id)) - 1 AS position, height,
           min(row_id) AS first_row_id
    FROM known GROUP BY height"""

ATHLETE_DROP_MISSING = (
    f"{_WITH_MEASURED} SELECT row_id, {', '.join(ONE_HOT)}, sex FROM measured"
)

ATHLETE_CLEANING_REPORT = _WITH_MEASURED + union_all_sql(
    """
    SELECT '{name}' AS column_name,
           (SELECT count(*) FROM known) AS rows_before, count(*) AS rows_after,
           (SELECT count({name}) FROM known) AS present_before, count({name}) AS present_after
    FROM measured""",
    csv_columns("athletes_csv"),
)

ATHLETE_LABEL_ENCODE = f"""
    SELECT row_id, {expand_template(_CODE + " AS {name}_code", ("sex", "nationality", "sport"))}
    FROM athletes"""

ATHLETE_ONE_HOT_SPARSE = f"""{_WITH_MEASURED}
    SELECT row_id, list_sum(sizes)::INT AS width,
           [(codes[i] + list_sum(sizes[:i]) - sizes[i])::INT
            FOR i IN range(1, len(codes) + 1) IF codes[i] IS NOT NULL] AS hot_positions
    FROM (
        SELECT row_id, [{expand_template(_CODE, ONE_HOT)}] AS codes,
               (SELECT [{expand_template("count(DISTINCT {name})", ONE_HOT)}] FROM measured) AS sizes
        FROM measured)"""
