"""DuckDB reference queries for the jobs in :mod:`tabwright.plans.flowers`."""

from tabwright.plans.flowers import MEASURES
from tabwright.plans.shared_sql import expand_template

_HAS_VALID_FEATURES = (
    "len(features) = 4 AND len([x FOR x IN features IF isfinite(x)]) = 4"
)
_SCORE = (
    "1 / (1 + exp(-(w[1] + w[2] * x[1] + w[3] * x[2] + w[4] * x[3] + w[5] * x[4])))"
)
_VALID_FLOWERS = f"""
    SELECT row_id, features AS x, (target = 1)::INT AS label
    FROM flowers WHERE target IN (1, 2) AND {_HAS_VALID_FEATURES}"""


def _gradient_descent_sql(epochs: int, batches: int) -> str:
    terms = ("1", "x[1]", "x[2]", "x[3]", "x[4]")
    update = "w[{i} + 1] + 0.2 * coalesce(avg((label - p) * p * (1 - p) * {name}), 0)"
    return f"""
        WITH RECURSIVE used AS MATERIALIZED (
            SELECT *, ntile({batches}) OVER (ORDER BY row_id) - 1 AS batch FROM ({_VALID_FLOWERS})),
        steps(step, squared_error, w) AS (
            SELECT 0, 0::DOUBLE, [0, 0, 0, 0, 0]::DOUBLE[]
            UNION ALL
            SELECT step + 1, coalesce(sum((label - p) ** 2), 0), [{expand_template(update, terms)}]
            FROM (SELECT *, {_SCORE} AS p FROM steps LEFT JOIN used ON batch = step % {batches}
                  WHERE step < {epochs * batches})
            GROUP BY step, w)
        SELECT (step - 1) // {batches} + 1 AS epoch, sum(squared_error) AS squared_error,
               {expand_template("arg_max(w, step)[{i} + 1] AS w{i}", terms)}
        FROM steps WHERE step > 0 GROUP BY epoch"""


FLOWER_TWO_CLASS_TABLE = f"""
    SELECT row_id,
           {expand_template("if(isnan(features[{i} + 1]), NULL, features[{i} + 1]) AS {name}", MEASURES)},
           if(target = 2, 0, target) AS label
    FROM flowers WHERE len(features) = 4 AND target IS DISTINCT FROM 0"""

FLOWER_FIXED_SCORES = f"""
    SELECT row_id, target, {_SCORE} AS score, (score > 0.5)::INT AS predicted
    FROM (SELECT *, if({_HAS_VALID_FEATURES}, features, NULL) AS x,
                 [14.43, 0.39, 0.51, -2.93, -2.41]::DOUBLE[] AS w FROM flowers)"""

FLOWER_DESCENT_HISTORY = _gradient_descent_sql(epochs=1000, batches=1)

FLOWER_BATCHED_DESCENT = _gradient_descent_sql(epochs=100, batches=10)

COEFFICIENT_SET_RANKING = f"""
    WITH used AS ({_VALID_FLOWERS})
    SELECT *, n_right / nullif(n_rows, 0) AS accuracy,
           rank() OVER (ORDER BY n_right DESC)::INT AS set_rank
    FROM (
        SELECT set_id, (SELECT count(*) FROM used) AS n_rows,
               (SELECT count(*) FROM used WHERE ({_SCORE} > 0.5)::INT = label) AS n_right
        FROM (SELECT set_id, weights AS w FROM coefficient_sets)
        WHERE len(w) = 5 AND len([v FOR v IN w IF isfinite(v)]) = 5)"""
