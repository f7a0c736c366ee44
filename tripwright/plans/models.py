"""Planning models learned from past trips.

Both models first reduce lines to small sufficient statistics with partial
aggregates, so training cost follows the number of keys, not of lines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.functions.parsing import LONG_DELAY_BOUND, hour_of_day, month_index, month_key_of_index
from tripwright.plans.network import parsed_lines
from tripwright.session import stable

RISK_FEATURES = ("Route", "TransportType", "hour", "weekday")
MISSING_LABEL = "(missing)"


def monthly_hourly_load(parsed: DataFrame) -> DataFrame:
    """Mean passengers per route, departure hour and service month (m is a
    month index)."""
    return (
        parsed.where(
            F.col("route").isNotNull()
            & F.col("departure_minutes").isNotNull()
            & F.col("passengers").isNotNull()
            & F.col("service_date").isNotNull()
        )
        .groupBy(
            F.col("route").alias("Route"),
            hour_of_day("departure_minutes").alias("hour"),
            month_index(F.year("service_date"), F.month("service_date")).alias("m"),
        )
        .agg((F.sum("passengers") / F.count(F.lit(1))).alias("y"))
    )


def shrunk_level(series: DataFrame, shrink_months: float = 6.0) -> DataFrame:
    """Per route and hour: the mean of its monthly means, pulled toward the
    network mean of that hour as if ``shrink_months`` months of it were
    added. Keys with few months lean on their hour; long histories on
    themselves. Two grouped aggregates and a join on the 24 hours."""
    keys = series.groupBy("Route", "hour").agg(F.avg("y").alias("key_mean"), F.count(F.lit(1)).alias("months"))
    hours = series.groupBy("hour").agg(F.avg("y").alias("hour_mean"))
    k = F.lit(shrink_months)
    return keys.join(F.broadcast(hours), "hour").select(
        "Route",
        "hour",
        "months",
        "key_mean",
        ((F.col("months") * F.col("key_mean") + k * F.col("hour_mean")) / (F.col("months") + k)).alias("forecast"),
    )


def hourly_load_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's mean passengers per route and departure hour.

    The forecast is each key's level, shrunk toward its hour across the
    network; on held-out months it beats both the key's last month and its
    plain mean (see :func:`backtest_hourly_load`). The month forecast is the
    one after the newest service month (a single collected scalar). The hour
    table holds at most 24 rows, so broadcasting it is bounded.
    """
    series = stable(monthly_hourly_load(parsed_lines(spark, data_dir)))
    newest = series.agg(F.max("m")).first()[0]
    target = month_key_of_index(F.lit(newest + 1 if newest is not None else 0))
    return shrunk_level(series).select(
        "Route", "hour", target.alias("forecast_month"), F.col("forecast").alias("forecast_avg_passengers"), "months"
    )


def backtest_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out check: fit on all months but the newest, forecast the newest,
    and compare with two baselines (the key's last month and its plain mean).
    One row of mean absolute errors over keys seen in both periods."""
    series = stable(monthly_hourly_load(parsed_lines(spark, data_dir)))
    newest = series.agg(F.max("m")).first()[0]
    past = series.where(F.col("m") < newest)
    actual = series.where(F.col("m") == newest).select("Route", "hour", F.col("y").alias("actual"))
    fit = shrunk_level(past)
    last = past.groupBy("Route", "hour").agg(F.max_by("y", "m").alias("last"))
    scored = actual.join(fit, ["Route", "hour"]).join(last, ["Route", "hour"])
    return scored.agg(
        F.count(F.lit(1)).alias("keys"),
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("last") - F.col("actual"))).alias("last_month_mae"),
        F.avg(F.abs(F.col("key_mean") - F.col("actual"))).alias("mean_mae"),
    )


def risk_cells(parsed: DataFrame, split: Column | None = None) -> DataFrame:
    """Lines with a known delay, reduced to counts per (route, mode, hour,
    weekday) cell: lines and long delays. Missing labels form their own
    category; a missing hour or weekday is -1. With ``split``, cells are
    also keyed by it as ``held_out``."""
    extra = [split.alias("held_out")] if split is not None else []
    return (
        parsed.where(F.col("delay").isNotNull())
        .groupBy(
            *extra,
            F.coalesce("route", F.lit(MISSING_LABEL)).alias("Route"),
            F.coalesce("transport_type", F.lit(MISSING_LABEL)).alias("TransportType"),
            F.coalesce(hour_of_day("departure_minutes"), F.lit(-1)).alias("hour"),
            F.coalesce(F.weekday("service_date") + 1, F.lit(-1)).alias("weekday"),
        )
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("delay") > LONG_DELAY_BOUND, 1)).alias("long_delays"),
        )
    )


def _binomial_rows(cells: DataFrame) -> DataFrame:
    """Each cell as two weighted rows, label 1 (long) and 0: the logistic
    likelihood of these equals that of the individual lines."""
    both = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("long_delays").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), (F.col("lines") - F.col("long_delays")).cast("double").alias("weight")),
    )
    return cells.select(*RISK_FEATURES, F.inline(both)).where(F.col("weight") > 0)


def fit_risk_model(cells: DataFrame, reg: float = 0.03) -> PipelineModel:
    """One-hot features for the four keys and a weighted logistic regression."""
    stages = []
    for name in RISK_FEATURES:
        stages.append(StringIndexer(inputCol=name, outputCol=f"{name}_i", handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
    stages.append(OneHotEncoder(inputCols=[f"{n}_i" for n in RISK_FEATURES],
                                outputCols=[f"{n}_v" for n in RISK_FEATURES], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{n}_v" for n in RISK_FEATURES], outputCol="features"))
    stages.append(LogisticRegression(weightCol="weight", regParam=reg, maxIter=100, standardization=False))
    typed = _binomial_rows(cells).select(*[F.col(c).cast("string").alias(c) for c in RISK_FEATURES], "label", "weight")
    return Pipeline(stages=stages).fit(typed)


def score_cells(model: PipelineModel, cells: DataFrame) -> DataFrame:
    typed = cells.select(*[F.col(c).cast("string").alias(f"{c}_key") for c in RISK_FEATURES], *cells.columns)
    scored = model.transform(typed.select(*[F.col(f"{c}_key").alias(c) for c in RISK_FEATURES], *[
        F.col(c).alias(f"_{c}") for c in cells.columns
    ]))
    return scored.select(
        *[F.col(f"_{c}").alias(c) for c in cells.columns],
        vector_to_array("probability")[1].alias("long_delay_probability"),
    )


def long_delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned chance of a long delay (over 20 minutes) for every route,
    mode, departure hour and weekday combination seen, beside its observed
    rate and line count. No rows where no trip has a known delay."""
    cells = stable(risk_cells(parsed_lines(spark, data_dir)))
    if cells.isEmpty():
        return cells.select(*RISK_FEATURES, "lines", F.lit(0.0).alias("observed_rate"), F.lit(0.0).alias("long_delay_probability"))
    model = fit_risk_model(cells)
    return score_cells(model, cells).select(
        "Route",
        "TransportType",
        "hour",
        "weekday",
        "lines",
        (F.col("long_delays") / F.col("lines")).alias("observed_rate"),
        "long_delay_probability",
    )


def default_holdout_start(parsed: DataFrame, months: int = 6) -> str | None:
    """First day of the newest ``months`` service months (one scalar); None without dated lines."""
    newest = parsed.agg(F.max("service_date")).first()[0]
    if newest is None:
        return None
    index = newest.year * 12 + newest.month - 1 - (months - 1)
    return f"{index // 12:04d}-{index % 12 + 1:02d}-01"


def hourly_load_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of the load forecast on the newest month, beside
    the last-month and plain-mean baselines."""
    return backtest_hourly_load(spark, data_dir)


def long_delay_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out log loss of the risk model on the newest six service months,
    beside the log loss of the training base rate."""
    parsed = parsed_lines(spark, data_dir).where(F.col("service_date").isNotNull())
    return backtest_risk_model(spark, data_dir, default_holdout_start(parsed))


def backtest_risk_model(spark: SparkSession, data_dir: str, holdout_from: str | None) -> DataFrame:
    """Held-out check: train on service dates before ``holdout_from``, score
    the later lines, and report log loss of the model and of the training
    base rate. One scan builds the cells of both periods. No rows where one
    of them has no trips."""
    parsed = parsed_lines(spark, data_dir).where(F.col("service_date").isNotNull())
    cells = stable(risk_cells(parsed, F.col("service_date") >= F.lit(holdout_from)))
    train = cells.where(~F.col("held_out")).drop("held_out")
    test = cells.where(F.col("held_out")).drop("held_out")
    if train.isEmpty() or test.isEmpty():
        return spark.createDataFrame([], "lines long, model_log_loss double, base_rate_log_loss double")
    model = fit_risk_model(train)
    base = train.agg(F.sum("long_delays") / F.sum("lines")).first()[0]
    p = F.least(F.greatest(F.col("long_delay_probability"), F.lit(1e-9)), F.lit(1 - 1e-9))
    loss = -(F.col("long_delays") * F.log(p) + (F.col("lines") - F.col("long_delays")) * F.log(1 - p))
    base_loss = -(F.col("long_delays") * F.log(F.lit(base)) + (F.col("lines") - F.col("long_delays")) * F.log(F.lit(1 - base)))
    return score_cells(model, test).agg(
        F.sum("lines").alias("lines"),
        (F.sum(loss) / F.sum("lines")).alias("model_log_loss"),
        (F.sum(base_loss) / F.sum("lines")).alias("base_rate_log_loss"),
    )
