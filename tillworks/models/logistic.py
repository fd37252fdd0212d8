"""Logistic regression that exports the fitted model as a SQL expression."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list, named
from tillworks.sinks.workspace import materialize_with_metrics

DEFAULT_PROBABILITY = 0.5

_REGULARISATION = 0.001


def fit_logistic_regression(
    training_df: DataFrame, features: Sequence[str], label: str
) -> str:
    """Fit on ``features`` and return a SQL expression for the probability of the boolean ``label``.

    The expression scores any DataFrame with the training columns and runs in generated code.
    Returns the constant ``DEFAULT_PROBABILITY`` unless the training data contains both classes.
    """
    feature_exprs = [f"double({feature})" for feature in features]
    group_cols = named(
        values=f"array({comma_list(feature_exprs)})", label=f"double({label})"
    )
    weighted = training_df.groupBy(*group_cols).agg(*named(weight="count(*)"))
    examples, metrics = materialize_with_metrics(
        weighted, both_outcomes="min(label) < max(label)"
    )
    if not metrics["both_outcomes"]:
        return f"{DEFAULT_PROBABILITY}D"

    estimator = LogisticRegression(
        weightCol="weight", regParam=_REGULARISATION, tol=1e-4
    )
    model = estimator.fit(
        examples.withColumn("features", array_to_vector(F.col("values")))
    )
    # Round off floating-point noise from task summation order, so scores are reproducible.
    weights = (f"{weight:.6f}D" for weight in model.coefficients)
    terms = (
        f"{weight} * {expr}"
        for weight, expr in zip(weights, feature_exprs, strict=True)
    )
    return f"(1 / (1 + exp(-({model.intercept:.6f}D + {' + '.join(terms)}))))"
