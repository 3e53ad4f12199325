"""Regression with an additional learned offset per group, such as a route or a station.

The number of groups grows with the data, so offsets are joined from a table instead of being held as coefficients on
a single machine.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, to_column, null_to_zero
from layover.operators.frames import cached
from layover.sinks.folders import HadoopPath


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip a value to ``[low, high]`` so that outliers cannot distort a fit. Nulls are preserved."""
    value = to_column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


@dataclass(frozen=True)
class GroupedRegression:
    """Linear regression with per-group offsets, or logistic regression if ``is_binary`` is set.

    ``features`` returns numeric feature columns; nulls are treated as 0. Each group's offset is estimated from its
    residuals and shrunk towards zero, as if the group had ``prior_weight`` additional rows with zero residual.
    """

    features: Callable[[], list[Column]]
    group: str
    prior_weight: float
    is_binary: bool = False

    def fit(self, df: DataFrame, label: Column, path: str) -> None:
        """Fit the model and save it in a new folder. Nothing is saved for empty input."""
        with cached(
            self._with_features(df).select(
                self.group, "features", label.cast("double").alias("label")
            )
        ) as examples:
            if examples.isEmpty():
                return
            family = "binomial" if self.is_binary else "gaussian"
            model = GeneralizedLinearRegression(
                family=family, regParam=1e-4, tol=1e-4, linkPredictionCol="link"
            ).fit(examples)
            model.save(f"{path}/regression")

            prediction = F.col("prediction")
            weight = prediction * (1 - prediction) if self.is_binary else F.lit(1.0)
            offset = F.sum(F.col("label") - prediction) / (
                F.sum(weight) + self.prior_weight
            )
            model.transform(examples).groupBy(self.group).agg(
                offset.alias("offset")
            ).write.parquet(f"{path}/offsets")

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Add the saved model's ``estimate``, which is null if no model was saved.

        The estimate is rounded because floating-point summation order across tasks affects the low-order bits of a fit.
        """
        spark = df.sparkSession
        if not (HadoopPath(spark, path) / "regression").exists():
            return df.withColumn("estimate", F.lit(None).cast("double"))
        model = GeneralizedLinearRegressionModel.load(f"{path}/regression")
        offsets = spark.read.schema(f"{self.group} string, offset double").parquet(
            f"{path}/offsets"
        )
        linear_predictor = F.col("link") + null_to_zero("offset")
        estimate = (
            F.round(1 / (1 + F.exp(-linear_predictor)), 6)
            if self.is_binary
            else F.round(linear_predictor, 3)
        )
        scored = model.transform(self._with_features(df)).join(
            offsets, self.group, "left"
        )
        return scored.select(*df.columns, estimate.alias("estimate"))

    def _with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "features",
            array_to_vector(
                F.array(
                    *[
                        null_to_zero(feature.cast("double"))
                        for feature in self.features()
                    ]
                )
            ),
        )
