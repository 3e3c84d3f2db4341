"""Fit MLlib linear models and convert them to plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit

RIDGE_PENALTY = 1e-4
SIGNIFICANT_DIGITS = 5


def fit_linear_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a least-squares model in one pass and return an expression predicting ``label_col``."""
    return _fit_linear_predictor(
        LinearRegression(solver="normal", regParam=RIDGE_PENALTY),
        train_df,
        features,
        label_col,
    )


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability."""
    estimator = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-4)
    return 1 / (
        1 + exp(-_fit_linear_predictor(estimator, train_df, features, label_col))
    )


def _fit_linear_predictor(
    estimator, train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit ``estimator`` and return its linear predictor as a column expression.

    Null features are imputed with 0 and given a missing-value indicator, so the model can learn
    from missingness. Weights are rounded for reproducibility: their trailing digits depend on
    task completion order and would differ between runs on the same data.
    """
    if train_df.isEmpty():
        return lit(0.0)
    imputed_features = [
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    ]
    inputs = imputed_features + [
        feature.isNull().cast("double") for feature in features
    ]
    assembled_df = train_df.select(
        array_to_vector(array(*inputs)), col(label_col).cast("double")
    )
    model = estimator.fit(assembled_df.toDF("features", "label"))
    coefficients = model.intercept, *model.coefficients
    intercept, *weights = (
        float(f"{coef:.{SIGNIFICANT_DIGITS}g}") for coef in coefficients
    )
    return sum(
        (weight * value for weight, value in zip(weights, inputs)), lit(intercept)
    )
