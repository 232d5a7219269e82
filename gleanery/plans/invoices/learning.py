"""Train a risk model and calibrate the heuristic scores using human review labels (`found_wrong`)."""

import math
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    lower,
    tanh,
    try_divide,
    upper,
    when,
)

from gleanery.functions import money
from gleanery.functions.dates import parse_date_with_format
from gleanery.functions.text import strip
from gleanery.operators.staging import checkpoint_with_metrics
from gleanery.plans.invoices.schemas import INVOICE_FIELDS
from gleanery.sources.store import TableStore


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression for the probability that a scored invoice is incorrect, with one weight per named feature."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def train(cls, scored: DataFrame) -> "RiskModel":
        """Fit the model on labeled rows. If either class is missing, predict the smoothed base rate for every record."""
        features = risk_features()
        training_df = scored.where("found_wrong is not null").select(
            array_to_vector(array(*features.values())).alias("features"),
            col("found_wrong").cast("double").alias("label"),
        )
        training_df, metrics = checkpoint_with_metrics(
            training_df, labels=count("*"), wrong=count_if(col("label") == 1)
        )
        incorrect_count = metrics["wrong"]
        correct_count = metrics["labels"] - metrics["wrong"]
        if not incorrect_count or not correct_count:
            return cls(math.log((incorrect_count + 1) / (correct_count + 1)), {})
        # With so few features, iteratively reweighted least squares needs far fewer passes than gradient methods.
        model = GeneralizedLinearRegression(
            family="binomial", regParam=0.002, maxIter=10, tol=0.01
        ).fit(training_df)
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, store: TableStore) -> "RiskModel":
        weights = store.read("risk_model").first().asDict()
        return cls(weights.pop("intercept"), weights)

    def save(self, store: TableStore) -> None:
        """Publish the intercept and weights as a single human-readable JSON object."""
        columns = [
            lit(value).alias(name)
            for name, value in {"intercept": self.intercept, **self.weights}.items()
        ]
        with store.publish() as run:
            run.replace(
                "risk_model",
                store.spark.range(1, numPartitions=1).select(*columns),
                "json",
            )

    def risk(self) -> Column:
        """Return the predicted probability that an invoice scored by `with_scores` is incorrect."""
        features = risk_features()
        terms = [features[name] * weight for name, weight in self.weights.items()]
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))


def risk_features() -> dict[str, Column]:
    """Return feature expressions in [0, 1] for a scored invoice, derived only from its six fields."""
    scores = col("field_confidence")
    total = col("total")
    vendor = col("vendor")
    ratio = try_divide(
        when(money.is_in_range(total), total), col("items_sum").cast("double")
    )
    features = {
        **{
            f"{name}_missing": scores[name] == 0
            for name in INVOICE_FIELDS
            if name != "line_items"
        },
        **{f"{name}_score": scores[name] for name in INVOICE_FIELDS},
        "no_items": ~(array_size("line_items") > 0).eqNullSafe(True),
        "unreconciled": ~col("reconciles"),
        "total_not_positive": total <= 0,
        "total_below_items": ratio < 0.999,
        "total_above_items": ratio > 1.001,
        "total_distance": tanh(F.abs(log(ratio))),
        "date_not_real": parse_date_with_format(
            col("invoice_date"), "yyyy-MM-dd"
        ).isNull(),
        "vendor_in_one_case": (vendor == upper(vendor)) | (vendor == lower(vendor)),
        "vendor_one_word": ~strip(vendor).contains(" "),
        "many_items": tanh(array_size("line_items") / 20),
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def calibrate(scored: DataFrame) -> DataFrame:
    """Estimate the probability of a correct invoice for each labeled confidence value, using isotonic regression."""
    calibration = (
        scored.where("found_wrong is not null")
        .groupBy(F.round(col("confidence") * 1000).alias("confidence_milli"))
        .agg(
            count("*").alias("reviewed"),
            count_if(~col("found_wrong")).alias("found_right"),
        )
        .withColumn("calibrated", col("found_right") / col("reviewed"))
    )
    # One partition is enough: at most 1,001 rows remain, one per confidence value.
    calibration, metrics = checkpoint_with_metrics(
        calibration.coalesce(1), scores=count("*")
    )
    if metrics["scores"]:
        estimator = IsotonicRegression(
            featuresCol="confidence_milli", labelCol="calibrated", weightCol="reviewed"
        )
        calibration = (
            estimator.fit(calibration)
            .transform(calibration)
            .withColumn("calibrated", col("prediction"))
        )
    return calibration.select(
        col("confidence_milli").cast("int"), "reviewed", "found_right", "calibrated"
    )
