"""Fit MLlib models and return them as column expressions, so scoring runs as plain Spark SQL."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, penalty: float
) -> Column:
    """Fit a logistic regression with an L2 ``penalty`` and return the probability of ``label``.

    Falls back to the Laplace-smoothed positive rate unless both classes are present.
    """
    examples = _prepare_training_data(train_df, feature_cols, label, lit(1))
    num_examples, num_positive = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if num_positive in (0, num_examples):
        return lit((num_positive + 1) / (num_examples + 2))
    model = LogisticRegression(regParam=penalty, tol=1e-4).fit(examples)
    return 1 / (1 + exp(-_linear_predictor(model, feature_cols)))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label: Column, weight: Column
) -> Column:
    """Fit weighted least squares and return the predicted ``label``, or 0 for empty input."""
    examples = _prepare_training_data(train_df, feature_cols, label, weight)
    if examples.isEmpty():
        return lit(0.0)
    # A small L2 penalty keeps the system solvable when features are collinear.
    return _linear_predictor(
        LinearRegression(weightCol="weight", regParam=1e-6).fit(examples), feature_cols
    )


def _prepare_training_data(
    df: DataFrame, feature_cols: Sequence[str], label: Column, weight: Column
) -> DataFrame:
    return df.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )


def _linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    terms = zip(model.coefficients.toArray().tolist(), feature_cols, strict=True)
    return sum(
        (coefficient * col(name) for coefficient, name in terms), lit(model.intercept)
    )
