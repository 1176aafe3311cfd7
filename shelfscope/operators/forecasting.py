"""Look one month ahead: units bought and new bestsellers, from monthly states of scraped products.

An example pairs what was known of a product at the end of one month with what the next
calendar month showed. Models learn from all examples but those of the latest month,
which test them, so nothing scraped in that month can reach a forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import nan_to_null
from shelfscope.operators.ml import without_summary
from shelfscope.operators.trends import monthly_states

DEMAND_FEATURES = ["last_units", "usual_units"]


def consecutive_months(scrapes: DataFrame) -> DataFrame:
    """Each product's state of a month, what was known so far, and ``next_*`` values of the month after.

    ``latest`` is the latest month with a state of any product. The window holds a row
    for each month of a product, however often it was scraped.
    """
    states = monthly_states(scrapes, "stars", "reviews", "price", "isBestSeller", "boughtInLastMonth")
    months = Window.partitionBy("asin").orderBy("month")
    so_far = months.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = states.withColumns(
        {
            "usual_units": F.avg("boughtInLastMonth").over(so_far),
            "was_bestseller": F.max(F.col("isBestSeller").cast("int")).over(so_far),
            "next_month": F.lead("month").over(months),
            "next_units": F.lead("boughtInLastMonth").over(months),
            "next_bestseller": F.lead("isBestSeller").over(months),
            "latest": states.agg(F.max("month")).scalar(),
        }
    )
    return known.where(F.col("next_month") == F.add_months("month", 1))


def demand_examples(scrapes: DataFrame) -> DataFrame:
    """Examples with the units bought in both months; ``is_test`` marks those of the latest month."""
    return consecutive_months(scrapes).where("boughtInLastMonth IS NOT NULL AND next_units IS NOT NULL").select(
        "asin",
        F.col("boughtInLastMonth").alias("last_units"),
        F.col("next_units").alias("actual_units"),
        "usual_units",
        (F.col("next_month") == F.col("latest")).alias("is_test"),
    )


def fit_demand(examples: DataFrame) -> PipelineModel | None:
    """Linear regression of next month's units on last month's and the product's mean so far; None without examples."""
    train = examples.where("NOT is_test")
    if train.isEmpty():
        return None
    regression = LinearRegression(featuresCol="features", labelCol="actual_units", predictionCol="forecast")
    return Pipeline(stages=[VectorAssembler(inputCols=DEMAND_FEATURES, outputCol="features"), regression]).fit(train)


def forecast_demand(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Forecast units for the test examples, never below 0; without a model, last month's units again."""
    test = examples.where("is_test")
    scored = test.withColumn("forecast", F.lit(None).cast("double")) if model is None else model.transform(test)
    forecast = F.greatest(F.coalesce(nan_to_null(F.col("forecast")), F.col("last_units").cast("double")), F.lit(0.0))
    return scored.select("asin", "last_units", "actual_units", forecast.alias("forecast_units"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared error of the forecasts beside that of repeating last month's units."""

    def error(column: str):
        return F.sqrt(F.avg(F.pow(F.col(column) - F.col("actual_units"), F.lit(2.0))))

    return forecasts.agg(
        F.count("*").alias("products"), error("forecast_units").alias("forecast_rmse"), error("last_units").alias("repeat_rmse")
    )


def bestseller_examples(scrapes: DataFrame) -> DataFrame:
    """Products that weren't bestsellers in one month, and whether they were in the next."""
    return consecutive_months(scrapes).where("NOT isBestSeller AND next_bestseller IS NOT NULL").select(
        "asin",
        F.coalesce("boughtInLastMonth", F.lit(0)).alias("last_units"),
        F.coalesce("usual_units", F.lit(0.0)).alias("usual_units"),
        "reviews",
        "price",
        "stars",
        "was_bestseller",
        F.col("next_bestseller").cast("double").alias("label"),
        (F.col("next_month") == F.col("latest")).alias("is_test"),
    )


def fit_bestsellers(examples: DataFrame) -> PipelineModel | float:
    """Logistic regression on training examples; their share of later bestsellers if they lack a class."""
    train = examples.where("NOT is_test")
    counts = train.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("positives")).first()
    if counts.positives in (0, counts.n):
        return counts.positives / (counts.n or 1)
    # Numbers with long tails count by their magnitude; a missing one counts as none.
    logs = [f"ln(1 + greatest(coalesce(nanvl({c}, 0), 0), 0)) AS f_{c}" for c in ("last_units", "usual_units", "reviews", "price")]
    plain = ["coalesce(nanvl(stars, 0), 0) AS f_stars", "CAST(coalesce(was_bestseller, 0) AS DOUBLE) AS f_was_bestseller"]
    features = [e.rpartition(" AS ")[2] for e in logs + plain]
    stages = [
        SQLTransformer(statement=f"SELECT *, {', '.join(logs + plain)} FROM __THIS__"),
        VectorAssembler(inputCols=features, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", probabilityCol="both", regParam=1e-4),
    ]
    return without_summary(train.sparkSession, Pipeline(stages=stages).fit(train))


def bestseller_probabilities(model: PipelineModel | float, examples: DataFrame) -> DataFrame:
    """The probability that each test example becomes a bestseller, and whether it did."""
    test = examples.where("is_test")
    if isinstance(model, float):
        scored = test.withColumn("probability", F.lit(model))
    else:
        scored = model.transform(test).withColumn("probability", vector_to_array("both")[1])
    return scored.select("asin", "probability", F.col("label").cast("boolean").alias("became_bestseller"), "last_units")
