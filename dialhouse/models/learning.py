"""Shared feature and training helpers. Training is distributed over the feature rows with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from dialhouse.sources.scratch import materialize

_NUM_HASHED_FEATURES = 2048


def with_feature_vector(
    rows: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Add a `features` vector. Categorical columns are hashed, so null and unseen values need no vocabulary."""
    hasher = FeatureHasher(
        inputCols=list(categorical_cols),
        categoricalCols=list(categorical_cols),
        outputCol="_categories",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_cols, "_categories"], outputCol="features"
    )
    return assembler.transform(hasher.transform(rows)).drop("_categories")


def fit_and_score(
    df: DataFrame,
    label: str,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on the rows where `training` is true and return the rest with a `score`.

    The `label` column must be boolean and `numeric_cols` must not contain nulls. If the training set
    lacks either class, no model is fitted and every score is the Laplace-smoothed positive rate.
    """
    df = materialize(df, "examples")
    train_count, positive_count = (
        df.filter("training").selectExpr("count(*)", f"count_if({label})").first()
    )
    if positive_count in (0, train_count):
        return df.filter("NOT training").withColumn(
            "score", lit((positive_count + 1) / (train_count + 2))
        )
    vectorized_df = with_feature_vector(df, numeric_cols, categorical_cols)
    train_df = vectorized_df.filter("training").selectExpr(
        "features", f"double({label}) AS label"
    )
    model = LogisticRegression(regParam=0.002, maxIter=40, tol=1e-5).fit(train_df)
    scored_df = model.transform(vectorized_df.filter("NOT training"))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )
