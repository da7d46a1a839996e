"""Column expressions for linear scores, probabilities and predicted labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr, lit, nanvl

from tabwright.functions.columns import quoted, sql_literal


def linear_score(terms: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Compute ``w0 + w1*x1 + ...`` over SQL terms, summed left to right in double precision."""
    intercept, *weights = map(sql_literal, coefficients)
    products = [
        f"{weight} * ({term})" for weight, term in zip(weights, terms, strict=True)
    ]
    return expr(" + ".join([intercept, *products]))


def sigmoid(margin: Column) -> Column:
    """Apply the logistic function. Extreme margins saturate to exactly 0 or 1."""
    return 1.0 / (1.0 + exp(-margin))


def logistic_score(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    """Compute the positive-class probability. ``coefficients`` starts with the intercept."""
    return sigmoid(linear_score([quoted(name) for name in features], coefficients))


def threshold_label(
    score: Column, threshold: float = 0.5, *, inclusive: bool
) -> Column:
    """Return 1 for a score above the threshold, null for a missing score and 0 otherwise.

    If ``inclusive`` is true, a score equal to the threshold also predicts 1.
    """
    clean_score = nanvl(score, lit(None).cast("double"))
    return (clean_score >= threshold if inclusive else clean_score > threshold).cast(
        "int"
    )
