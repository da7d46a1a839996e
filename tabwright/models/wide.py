"""Logistic regression on high-dimensional one-hot features, using MLlib's sparse L-BFGS."""

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.functions.columns import column
from tabwright.models.features import Features
from tabwright.models.training import TrainingSet
from tabwright.operators.encoding import with_one_hot_vector

MAX_ITERATIONS = 5000
# MLlib fits an infinite intercept on single-class data. This value gives the same predictions.
_CERTAIN = 40.0


def fit_wide_logistic(
    training: TrainingSet, subset: int, c: float, penalty: str, penalize_intercept: bool
) -> np.ndarray:
    """Fit the weights of :class:`tabwright.models.logistic.LogisticRegression` on one subset."""
    features = training.scaled[subset]
    n_rows = float(training.term_sums[subset, 0])
    if not n_rows:
        return np.zeros(features.width + 1)
    train_df = _assemble_term_vectors(
        training.rows.where(training.subsets[subset]), features, training.label
    )
    # MLlib uses the mean loss, whereas ``c`` multiplies the summed loss.
    reg_param = 1 / (c * n_rows)
    # MLlib scales sparse rows without centring them; only an unpenalized intercept can compensate.
    use_mllib_scaling = features.mean is not None and not penalize_intercept
    if use_mllib_scaling:
        # Correct for MLlib using the sample rather than the population standard deviation.
        reg_param *= (1 - 1 / n_rows) ** (0.5 if penalty == "l1" else 1.0)
    elif features.mean is not None:
        train_df = _standardize_terms(train_df, features)
    train_df = VectorAssembler(
        inputCols=["one", "terms"], outputCol="features"
    ).transform(train_df)
    train_df = train_df.selectExpr("features", "label", "one AS weight")
    if penalize_intercept:
        # MLlib never penalizes its intercept and ignores constant features. An all-zero row gives
        # the constant term nonzero variance, and its loss is independent of the coefficients.
        zero_row = [(Vectors.sparse(features.width + 1, {}), 0.0, n_rows)]
        train_df = train_df.union(
            train_df.sparkSession.createDataFrame(zero_row, train_df.schema)
        )
        reg_param /= 2
    model = LogisticRegression(
        regParam=reg_param,
        elasticNetParam=float(penalty == "l1"),
        fitIntercept=not penalize_intercept,
        standardization=use_mllib_scaling,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=1e-10,
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(f"no convergence within {MAX_ITERATIONS} passes")
    weights = np.array(model.coefficients.toArray())
    weights[0] += np.nan_to_num(model.intercept, posinf=_CERTAIN, neginf=-_CERTAIN)
    if use_mllib_scaling:
        weights[0] += weights[1:] @ features.mean
        weights[1:] *= features.divisor
    return weights


def _assemble_term_vectors(df: DataFrame, features: Features, label: str) -> DataFrame:
    """Return the ``label``, the intercept term ``one`` and the sparse feature vector ``terms``."""
    numeric = {
        f"number_{i}": F.expr(f"double({sql})")
        for i, sql in enumerate(features.numbers)
    }
    sizes = {f"code_{i}": size for i, (_, size) in enumerate(features.coded)}
    exprs = {
        "label": column(label).cast("double"),
        **numeric,
        **dict(zip(sizes, features.codes)),
    }
    input_df = df.select(*(expr.alias(name) for name, expr in exprs.items()))
    assembler = VectorAssembler(inputCols=[*numeric, "hot"], outputCol="terms")
    assembled_df = assembler.transform(with_one_hot_vector(input_df, sizes, "hot"))
    return assembled_df.selectExpr("label", "1D AS one", "terms")


def _standardize_terms(rows: DataFrame, features: Features) -> DataFrame:
    centring = StandardScaler(
        withMean=True, withStd=False, inputCol="terms", outputCol="centred"
    )
    scale_factors = Vectors.dense(np.reciprocal(features.divisor))
    scaling = ElementwiseProduct(
        scalingVec=scale_factors, inputCol="centred", outputCol="terms"
    )
    return scaling.transform(centring.fit(rows).transform(rows).drop("terms"))
