"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.survey`."""

from tabwright.plans.shared_sql import is_test, expand_template
from tabwright.plans.survey import ANSWERS, FAMILY

SURVEY_FEATURES_AND_LABEL = f"""
    SELECT row_id, [{expand_template("if(isnan({name}), NULL, {name})", ANSWERS)}] AS features,
           affair AS label
    FROM survey"""

SURVEY_TRAIN_TEST_SPLIT = f"""
    SELECT row_id, affair AS label, {is_test("row_id", 0)} AS is_test FROM survey"""

SURVEY_SPLIT_BALANCE = f"""
    WITH sides AS (
        SELECT *, if({is_test("row_id", "seed")}, 'test', 'train') AS side
        FROM (SELECT row_id, affair, unnest(range(10))::INT AS seed FROM survey))
    SELECT seed, side, count(*) AS n_rows, count(*) FILTER (affair = 1) AS n_positive,
           n_positive / n_rows AS positive_share, count(*) FILTER (side = first_side) AS n_shared
    FROM sides JOIN (SELECT row_id, side AS first_side FROM sides WHERE seed = 0) USING (row_id)
    GROUP BY seed, side"""

_SCALED = """
    ({name} - avg({name}) FILTER (NOT is_test) OVER ()) / if(
        count(DISTINCT {name}) FILTER (NOT is_test) OVER () = 1,
        1, stddev_pop({name}) FILTER (NOT is_test) OVER ()) AS {name}"""

SURVEY_STANDARD_SCALE = f"""
    SELECT row_id, is_test, {expand_template(_SCALED, ANSWERS)}
    FROM (SELECT row_id, {is_test("row_id", 0)} AS is_test,
                 {expand_template("if(isfinite({name}), {name}, NULL) AS {name}", ANSWERS)} FROM survey)"""

_LEVELS = """(SELECT list_sort(list_distinct(list(if(isnan({name}), NULL, {name})))) FROM survey)
    AS levels_{i}"""
_DUMMIES = "[({name} IS NOT DISTINCT FROM level)::INT FOR level IN levels_{i}] AS {name}_dummies"

SURVEY_NUMERIC_DUMMIES = f"""
    SELECT row_id, {expand_template(_DUMMIES, FAMILY)}
    FROM (SELECT *, {expand_template(_LEVELS, FAMILY)} FROM survey)"""
