"""Logistic regression with a fallback for empty or single-class training data."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

# Clip predicted probabilities so they are never exactly 0 or 1.
MIN_PROBABILITY = 1e-9


def fit_predict_probability(
    df: DataFrame, train_df: DataFrame, prior_weight: float, standardize: bool = True
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add the predicted ``probability`` to ``df``.

    Both inputs need ``features``; ``train_df`` also needs ``label`` and ``weight``. The L2 penalty acts as a fixed
    prior, so its effect shrinks as the training set grows. If the training set is empty or has a single class,
    every row gets the smoothed positive rate.
    """
    total, positives = train_df.selectExpr(
        "coalesce(sum(weight), 0)", "coalesce(sum(weight * label), 0)"
    ).first()
    if positives in (0, total):
        return df.selectExpr(
            "*", f"double({(positives + 1) / (total + 2)}) AS probability"
        )
    model = LogisticRegression(
        weightCol="weight",
        regParam=prior_weight / total,
        standardization=standardize,
        maxIter=40,
        tol=1e-4,
        rawPredictionCol="",
        predictionCol="",
        probabilityCol="chances",
    ).fit(train_df)
    scored = model.transform(df).withColumn("chances", vector_to_array("chances"))
    clipped_expr = (
        f"least(greatest(chances[1], {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY})"
    )
    return scored.selectExpr(*df.columns, f"{clipped_expr} AS probability")
