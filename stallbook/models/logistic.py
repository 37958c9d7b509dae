"""Logistic regression whose fitted form is a column expression, so scoring stays in generated code."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.session import checkpoint

REGULARISATION = 0.01


def fit_logistic_regression(
    examples: DataFrame, label: str, features: Sequence[str]
) -> Column:
    """Learn the probability of a boolean `label`, as an expression over the non-null feature columns.

    Unless both labels occur, the features tell nothing, and every row gets the base rate by Laplace's rule.
    """
    values = [F.col(name).cast("double") for name in features]
    vectors = array_to_vector(F.array(*values)).alias("features")
    training = checkpoint(
        examples.select(F.col(label).cast("double").alias("label"), vectors)
    )
    n_true, n_false = training.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not n_true or not n_false:
        return F.lit((n_true + 1) / (n_true + n_false + 2))

    model = LogisticRegression(regParam=REGULARISATION, tol=1e-5).fit(training)
    terms = (
        weight * value
        for weight, value in zip(
            model.coefficients.toArray().tolist(), values, strict=True
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
