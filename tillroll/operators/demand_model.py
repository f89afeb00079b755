"""A demand model that bends: a straight line, and boosted trees for what the line leaves over."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.features import series_window
from tillroll.operators.model import SEED, TARGET
from tillroll.operators.prior_features import PREDICTORS
from tillroll.operators.quality import ContractFailure
from tillroll.schemas import GRAIN

#: What the model knows beyond the point-in-time features: the series' usual day, and the calendar.
CONTEXT = ["usual_quantity", "usual_log_quantity", "weekday", "month"]
FORECASTS = ["predicted_quantity", "least_squares", "rolling_mean"]


def demand_inputs(features: DataFrame) -> DataFrame:
    """The rows of `point_in_time_features` with the predictors as numbers and `CONTEXT` added.

    Both means are over the series' earlier rows, so nothing from a row's own day or later is used.  What is not
    known yet counts as 0.
    """
    units = F.col(TARGET).cast("double")
    earlier = series_window(Window.unboundedPreceding, -1)
    added = {
        "usual_quantity": F.avg(units).over(earlier),
        # The mean of logarithms hardly moves with a single very large order.
        "usual_log_quantity": F.avg(F.log1p(F.greatest(units, F.lit(0.0)))).over(earlier),
        "weekday": F.dayofweek("sale_date"),
        "month": F.month("sale_date"),
    }
    numbers = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PREDICTORS + CONTEXT]
    kept = ["side"] if "side" in features.columns else []
    return features.withColumns(added).select(*GRAIN, *kept, TARGET, *numbers)


def _line(features: str, label: str, prediction: str) -> LinearRegression:
    return LinearRegression(featuresCol=features, labelCol=label, predictionCol=prediction, solver="normal")


def fit_demand(train: DataFrame, partitions: int = 64, cap_at: float = 0.999) -> PipelineModel:
    """The model and, for comparison, the plain least-squares fit on the point-in-time features.

    A few orders are a thousand times the usual size.  So the model learns from quantities up to the quantile
    `cap_at` and takes larger ones for that many; no row is left out.  The line carries the level of large
    series, which trees can't extend beyond what they saw.

    The rows are dealt out by their key to a fixed number of partitions and sorted there, so the same rows give
    the same model however they were stored.
    """
    assemblers = [
        VectorAssembler(inputCols=PREDICTORS, outputCol="known"),
        VectorAssembler(inputCols=PREDICTORS + CONTEXT, outputCol="all_known"),
    ]
    rows = train.repartition(partitions, *GRAIN).sortWithinPartitions(*GRAIN)
    rows = PipelineModel(assemblers).transform(rows.withColumn("units", F.col(TARGET).cast("double")))
    cap = rows.agg(F.percentile("units", F.lit(cap_at))).first()[0]
    if cap is None:
        raise ContractFailure("there are no rows to train on")
    cap = F.lit(max(1.0, cap))

    def capped(quantity: Column) -> Column:
        return F.greatest(-cap, F.least(quantity, cap))

    least_squares = _line("known", "units", "least_squares").fit(rows)
    line = _line("all_known", "capped", "level").fit(rows.withColumn("capped", capped(F.col("units"))))
    rest = line.transform(rows).withColumn("rest", capped(F.col("units") - F.col("level")))
    trees = GBTRegressor(
        featuresCol="all_known", labelCol="rest", predictionCol="bend",
        maxDepth=5, maxIter=20, stepSize=0.2, minInstancesPerNode=50, seed=SEED,
    ).fit(rest)
    return PipelineModel([*assemblers, least_squares, line, trees])


def forecast_demand(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Key and target of each row with the model's forecast and the two simpler ones."""
    return model.transform(rows).select(
        *GRAIN,
        TARGET,
        (F.col("level") + F.col("bend")).alias("predicted_quantity"),
        "least_squares",
        F.col("rolling_7d_quantity").alias("rolling_mean"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """One row: how many rows were tested, and mean absolute and root mean squared error of each forecast."""
    errors = {name: F.col(TARGET) - F.col(name) for name in FORECASTS}
    return forecasts.agg(
        F.count("*").alias("n_test"),
        *[F.avg(F.abs(e)).alias(f"{name}_mae") for name, e in errors.items()],
        *[F.sqrt(F.avg(e * e)).alias(f"{name}_rmse") for name, e in errors.items()],
    )
