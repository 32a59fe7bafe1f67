"""Fit Spark ML linear models on column expressions and return them as scoring expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear_expression(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[Column],
) -> Column:
    """Fit on `train_df`, which needs `label` and `weight` columns, and return the linear predictor.

    Scoring with a column expression stays in whole-stage codegen and avoids a vector per row.
    """
    features = [feature.cast("double") for feature in features]
    assembled = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), "label", "weight"
    )
    model = estimator.setWeightCol("weight").fit(assembled)
    terms = zip(features, model.coefficients.toArray().tolist())
    return sum(
        (feature * coefficient for feature, coefficient in terms),
        F.lit(model.intercept),
    )
