"""Logistic regression on DataFrames of count features and labels."""

from collections.abc import Mapping
from itertools import compress

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import (
    ColumnOrName,
    as_column,
    all_not_null,
    sum_or_zero,
)
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.joins import join_null_safe
from tillbook.storage.scratch import ScratchFolder, materialize

# Target encoding prior: each category gets this many pseudo-observations at the base rate.
_SMOOTHING_WEIGHT = 2


def predict_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, ColumnOrName],
    label_col: str,
    output_col: str,
    regularization: float = 1e-3,
) -> DataFrame:
    """Fit a model for the boolean ``label_col`` on ``train_df`` and add its probability to ``scoring_df``.

    Features must be strings (nullable) or numbers (non-null). Identical training examples are aggregated
    into weighted rows, so with coarse features the cost of fitting does not depend on data volume.
    String features use smoothed target encoding, and unseen categories fall back to the base rate.
    If the label is constant, or all features are, every row is scored with the smoothed base rate.
    """
    feature_cols = {
        f"_feature_{name}": as_column(feature) for name, feature in features.items()
    }
    labelled_df = train_df.filter(all_not_null(label_col)).withColumns(feature_cols)
    group_keys = [*feature_cols, F.col(label_col).cast("int").alias("label")]
    with ScratchFolder(train_df.sparkSession) as scratch:
        weighted_df = scratch.store(
            aggregate(labelled_df, group_keys, weight=F.count("*"))
        )
        counts = collect_metrics(
            weighted_df,
            all=sum_or_zero("weight"),
            positive=sum_or_zero(F.expr("weight * label")),
        )
        base_rate = (counts.positive + 0.5) / (counts.all + 1)
        string_cols = [name for name, dtype in weighted_df.dtypes if dtype == "string"]
        encodings = {
            name: materialize(_compute_target_encoding(weighted_df, name, base_rate))
            for name in string_cols
        }

        def apply_target_encoding(df: DataFrame) -> DataFrame:
            for name, encoding_df in encodings.items():
                df = join_null_safe(df, encoding_df, [name], "left")
                df = df.withColumn(name, F.zeroifnull("_shift")).drop("_shift")
            return df

        weighted_df = (
            scratch.store(apply_target_encoding(weighted_df))
            if encodings
            else weighted_df
        )
        terms = [F.col(name).cast("double") for name in feature_cols]
        varies = collect_metrics(
            weighted_df, varies=F.array([F.min(term) < F.max(term) for term in terms])
        ).varies
        terms = list(compress(terms, varies))
        if not terms or counts.positive in (0, counts.all):
            return scoring_df.withColumn(output_col, F.lit(base_rate))
        # Newton's method (IRLS) needs far fewer passes than L-BFGS here, and converges to the same
        # coefficients regardless of row order.
        glm = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=regularization
        )
        # Normalize the weights. Spark initializes heavily weighted rows at a probability near 0 or 1,
        # which makes the solver diverge.
        training_cols = {
            "features": array_to_vector(F.array(*terms)),
            "weight": F.col("weight") / counts.all,
        }
        model = glm.fit(weighted_df.withColumns(training_cols))

    # Score with a native column expression so it is compiled with the rest of the query.
    weighted_terms = (
        term * float(coef) for term, coef in zip(terms, model.coefficients, strict=True)
    )
    log_odds = sum(weighted_terms, F.lit(model.intercept))
    probability = (1 / (1 + F.exp(-log_odds))).alias(output_col)
    return apply_target_encoding(scoring_df.withColumns(feature_cols)).select(
        *scoring_df.columns, probability
    )


def _compute_target_encoding(
    weighted_df: DataFrame, column: str, base_rate: float
) -> DataFrame:
    """Return the difference between each category's smoothed log-odds and the overall log-odds."""
    positive = F.sum(F.expr("weight * label")) + _SMOOTHING_WEIGHT * base_rate
    negative = F.sum("weight") + _SMOOTHING_WEIGHT - positive
    return aggregate(
        weighted_df,
        [column],
        _shift=F.log(positive / negative * (1 - base_rate) / base_rate),
    )
