"""Predict the probability that a ticker's next close is higher from its retail flow."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lead,
    lit,
    when,
)

from retailtide.functions.indicators import net_buy_ratio, clipped_log_power
from retailtide.models.profiles import get_latest_dates
from retailtide.operators.bars import WEEK_SESSIONS, date_asc_window
from retailtide.schemas import BAR_KEY
from retailtide.sources.scratch import materialize

HELD_OUT_SESSIONS = 20


def split_by_time(
    daily: DataFrame, held_out: int = HELD_OUT_SESSIONS
) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set and a holdout set of the latest market dates.

    Labels come from the next bar. To avoid leakage, a bar is used for training only if its next
    bar also precedes the holdout period.
    """
    holdout_start = min(get_latest_dates(daily, held_out), default=None)
    examples = materialize(
        daily.select(
            *BAR_KEY,
            lead("date").over(date_asc_window()).alias("next_date"),
            (lead("close").over(date_asc_window()) > col("close")).alias("went_up"),
            array(*_feature_columns()).alias("inputs"),
        )
    )
    training = examples.filter(
        (col("next_date") < holdout_start) & isnotnull("went_up")
    )
    return training, examples.filter(col("date") >= holdout_start)


def fit_direction_model(training: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression with L1 (lasso) regularization to drop uninformative features.

    The penalty is about one standard error of a coefficient, so it shrinks as the data grows. One
    all-zero example per class is added, so an empty training set predicts a probability of 0.5.
    """
    neutral_examples = training.sparkSession.range(1, numPartitions=1).select(
        explode(lit([True, False])).alias("went_up"),
        lit([0.0] * len(_feature_columns())).alias("inputs"),
    )
    examples = training.select("went_up", "inputs").unionByName(neutral_examples)
    labelled = examples.select(
        col("went_up").cast("double").alias("label"),
        array_to_vector("inputs").alias("features"),
    )
    reg_param = 0.5 / examples.count() ** 0.5
    return LogisticRegression(regParam=reg_param, elasticNetParam=1, tol=1e-4).fit(
        labelled
    )


def score_direction(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Return each example's label and the predicted ``probability`` of a higher next close."""
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    up_probability = vector_to_array("probability")[1]
    return scored.select(*BAR_KEY, "went_up", up_probability.alias("probability"))


def direction_quality(scored: DataFrame) -> DataFrame:
    """Return one row with the count, ROC AUC and Brier score of the labelled predictions."""
    labelled = scored.dropna().select(
        col("went_up").cast("double").alias("label"), "probability"
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = evaluator.evaluate(labelled)
    return labelled.agg(
        count("*").alias("bars"),
        when(F.min("label") < F.max("label"), auc).alias("roc_area"),
        avg((col("probability") - col("label")) ** 2).alias("brier_score"),
    )


def _feature_columns() -> list[Column]:
    """Return the features available at a bar's close. Each is 0 when neutral or missing."""
    power = clipped_log_power()
    trailing_avg = avg(power).over(date_asc_window().rowsBetween(1 - WEEK_SESSIONS, -1))
    return [
        coalesce(feature, lit(0.0))
        for feature in (power, trailing_avg, net_buy_ratio())
    ]
