"""Feature engineering, training and scoring for Spark ML linear models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import tau

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    greatest,
    least,
    lit,
    log2,
    rint,
    sin,
    when,
    zeroifnull,
)

from skyledger.sources.scratch import materialize

# Shrinks each coefficient towards 0 with the weight of a few rows, to regularize rare categories.
L2_PENALTY = 3.0
MAX_ITERATIONS = 30


@dataclass(frozen=True)
class FeatureSpec:
    """The feature definitions of a model.

    ``inputs`` are named, low-cardinality column expressions. Rows with identical inputs are
    aggregated into one weighted training example, so only the aggregation reads every row; the
    optimiser iterates over a table whose size doesn't grow with the data.

    ``numbers`` are numeric features derived from the inputs. ``categories`` names the categorical
    inputs, which are hashed into ``buckets``. Nulls and values unseen in training are allowed.
    """

    inputs: Mapping[str, Column]
    numbers: Sequence[Column]
    categories: Sequence[str]
    buckets: int = 256


def quantize_log_scale(
    value: Column, low: float, high: float, steps_per_doubling: int
) -> Column:
    """Clip ``value`` to two positive bounds and round it on a logarithmic scale."""
    clipped = when(value < low, low).when(value > high, high).otherwise(value)
    return F.pow(
        lit(2.0), rint(log2(clipped) * steps_per_doubling) / steps_per_doubling
    )


def fourier_features(
    position: Column, period: float, num_harmonics: int
) -> list[Column]:
    """Return sine and cosine terms that let a linear model fit daily or yearly seasonality."""
    angles = [
        position * (tau * harmonic / period) for harmonic in range(1, num_harmonics + 1)
    ]
    return [trig_fn(angle) for angle in angles for trig_fn in (sin, cos)]


def piecewise_linear_features(value: Column, knots: Sequence[float]) -> list[Column]:
    """Encode ``value`` as a 0-to-1 ramp per pair of adjacent knots, plus a missing-value indicator.

    A linear model fits a piecewise linear function from these. It is constant beyond the outer
    knots, so outliers can't cause extreme predictions.
    """
    ramps = [
        least(greatest((value - low) / (high - low), lit(0.0)), lit(1.0))
        for low, high in pairwise(knots)
    ]
    return [*ramps, value.isNull()]


def fit_predict(
    df: DataFrame,
    features: FeatureSpec,
    label: Column,
    is_past: Column,
    keep: Sequence[str],
) -> DataFrame:
    """Train on the ``is_past`` rows; return the ``keep`` columns and a ``prediction`` for the rest.

    A boolean label uses logistic regression and is predicted as a probability; a numeric label uses
    least squares. Unlabelled training rows are ignored, as are rows where ``is_past`` is null. If
    the training labels are constant, the prediction is that value, and if there are none it is 0.
    """
    input_columns = [column.alias(name) for name, column in features.inputs.items()]
    dataset_df = materialize(
        df.select(*keep, *input_columns, label.alias("label"), is_past.alias("is_past"))
    )
    is_classification = dict(dataset_df.dtypes)["label"] == "boolean"
    scoring_df = dataset_df.filter("NOT is_past").drop("label")

    # Least squares needs only the mean label per input combination; a classifier needs class counts.
    class_columns = [col("label").alias("outcome")] if is_classification else []
    train_df = materialize(
        dataset_df.filter("is_past AND label IS NOT NULL")
        .groupBy(*features.inputs, *class_columns)
        .agg(
            avg(col("label").cast("double")).alias("label"), count("*").alias("weight")
        )
    )
    row_count, min_label, max_label = train_df.agg(
        F.sum("weight"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        return scoring_df.select(*keep, lit(min_label or 0.0).alias("prediction"))

    params = {
        "weightCol": "weight",
        "regParam": L2_PENALTY / row_count,
        "standardization": False,
    }
    if is_classification:
        estimator = LogisticRegression(
            maxIter=MAX_ITERATIONS, family="binomial", **params
        )
        prediction = vector_to_array(col("probability"))[1]
    else:
        estimator = LinearRegression(solver="normal", **params)
        prediction = col("prediction")
    model = estimator.fit(_assemble_features(train_df, features))
    predictions_df = model.transform(_assemble_features(scoring_df, features))
    return predictions_df.select(*keep, prediction.alias("prediction"))


def _assemble_features(df: DataFrame, features: FeatureSpec) -> DataFrame:
    numeric = {
        f"_n{i}": zeroifnull(c.cast("double")) for i, c in enumerate(features.numbers)
    }
    categorical = {name: col(name).cast("string") for name in features.categories}
    hasher = FeatureHasher(
        numFeatures=features.buckets, inputCols=[*categorical], outputCol="_hash"
    )
    assembler = VectorAssembler(inputCols=[*numeric, "_hash"], outputCol="features")
    return assembler.transform(hasher.transform(df.withColumns(numeric | categorical)))
