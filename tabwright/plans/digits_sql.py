"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.digits`."""

from tabwright.plans.shared_sql import is_test, expand_template

_PIXEL = "if(isnan(pixels[{i} + 1]), NULL, pixels[{i} + 1]) AS pixel_{i}"

DIGIT_PIXEL_TABLE = f"""
    SELECT row_id, {expand_template(_PIXEL, range(64))}, target FROM digits WHERE len(pixels) = 64"""

DIGIT_LABEL_TAIL = """
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, row_id, target
    FROM digits ORDER BY row_id DESC LIMIT 5"""

DIGIT_KFOLD_ASSIGN = """
    SELECT row_id, (ntile(5) OVER (ORDER BY row_id) - 1)::INT AS fold FROM digits"""

DIGIT_LABEL_INDICATORS = """
    SELECT row_id, target, [(target IS NOT DISTINCT FROM c)::INT FOR c IN classes] AS indicators
    FROM (SELECT *, (SELECT list_sort(list_distinct(list(target))) FROM digits) AS classes
          FROM digits)"""

DIGIT_SCALER_STATISTICS = """
    SELECT position::INT AS position, count(ink) AS n_values, avg(ink) AS mean,
           if(min(ink) = max(ink), 0, stddev_pop(ink)) AS deviation,
           if(min(ink) = max(ink), 1, stddev_pop(ink)) AS divisor
    FROM range(64) AS positions(position)
    LEFT JOIN (
        FROM (SELECT unnest(pixels) AS ink, unnest(range(64)) AS position
              FROM digits WHERE len(pixels) = 64)
        WHERE isfinite(ink)) USING (position)
    GROUP BY position"""

DIGIT_TRAIN_TEST_TABLES = f"""
    SELECT side, target AS digit, count(*) AS n_rows, sum(list_sum(pixels)) AS total_ink
    FROM (
        SELECT *, if({is_test("row_id", 0)}, 'test', 'train') AS side FROM digits
        WHERE target BETWEEN 0 AND 9 AND len(pixels) = 64
          AND len([p FOR p IN pixels IF isfinite(p)]) = 64)
    GROUP BY side, target"""
