"""Bestseller model jobs: dataset, split, statistics, models, scores and metrics.

The labelled dataset (with its split) is written once per run and read back,
so model fitting, statistics passes and scoring re-read a compact table
instead of re-parsing the exports, and a lost executor never forces the
parse to run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.operators import drift, ml, tuning
from shelfscope.plans.feed_jobs import merged_catalog
from shelfscope.plans.inputs import loaded_rows
from shelfscope.plans.model_store import keep_model, load_model, model_path
from shelfscope.workspace import input_key, job_output, table_path, write_and_reload

STAND_IN_THRESHOLD = 1000


def stand_in_score():
    """A model-free bestseller score (units bought, null as 0) for checking the metrics."""
    return F.coalesce(F.col("boughtInLastMonth"), F.lit(0.0))


def labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """ml_dataset rows with their split, materialised under the job root.

    The rows are narrow but costly to parse, so export files of any layout are dealt
    out over the session's shuffle partitions before they are written: every later pass
    runs on as many tasks.
    """
    ds = ml.with_split(ml.ml_dataset(loaded_rows(spark, data_dir), extra=("categoryName",)))
    ds = ds.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *ml.ROW_KEY)
    return write_and_reload(ds, job_output(spark, data_dir, "ml", "dataset"))


def _train(ds: DataFrame) -> DataFrame:
    return ds.where(F.col("split") == "train")


def _test(ds: DataFrame) -> DataFrame:
    return ds.where(F.col("split") == "test")


def ml_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.ml_dataset(loaded_rows(spark, data_dir))


def ml_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.class_balance(ml.ml_dataset(loaded_rows(spark, data_dir)))


def ml_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.with_split(ml.ml_dataset(loaded_rows(spark, data_dir))).select("file_name", "line_no", "split")


def _stats(spark, ds) -> ml.FeatureStats:
    return ml.fit_feature_stats(_train(ds))


def ml_impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = _stats(spark, labelled(spark, data_dir))
    return spark.createDataFrame([(c, stats.medians[c]) for c in ml.FEATURES], "feature string, median double")


def ml_standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = _stats(spark, labelled(spark, data_dir))
    return spark.createDataFrame(
        [(c, stats.means[c], stats.stds[c]) for c in ml.FEATURES], "feature string, mean double, std double"
    )


def ml_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = labelled(spark, data_dir)
    return ml.feature_vectors(ds, _stats(spark, ds)).select("file_name", "line_no", "features", "label")


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training medians as MLlib's Imputer computes them (approximate quantile, default error)."""
    train = _train(labelled(spark, data_dir)).select(*[F.col(c).cast("double") for c in ml.FEATURES])
    model = Imputer(strategy="median", inputCols=ml.FEATURES, outputCols=[f"{c}_imp" for c in ml.FEATURES]).fit(train)
    row = model.surrogateDF.first()
    return spark.createDataFrame([(c, row[c]) for c in ml.FEATURES], "feature string, median double")


def auc_of_score(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = ml.ml_dataset(loaded_rows(spark, data_dir)).withColumn("_score", stand_in_score())
    return spark.createDataFrame([(ml.exact_auc(ds, "_score"),)], "auc double")


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = ml.ml_dataset(loaded_rows(spark, data_dir)).withColumn("_score", stand_in_score())
    return spark.createDataFrame([(ml.binned_auc(ds, "_score"),)], "auc double")


def accuracy_f1_of_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    ds = ml.ml_dataset(loaded_rows(spark, data_dir))
    ds = ds.withColumn("predicted", F.when(stand_in_score() >= STAND_IN_THRESHOLD, 1.0).otherwise(0.0))
    acc, f1 = ml.accuracy_f1(ds)
    return spark.createDataFrame([(acc, f1)], "accuracy double, f1 double")


# -------------------------------------------------------------- fitted models

MODEL_KINDS = {
    "forest": (ml.random_forest, False),
    "forest_with_category": (ml.random_forest, True),
    "logistic": (ml.logistic_regression, False),
}
#: The forest whose depth was chosen by cross-validation.
TUNED = "tuned_forest"


def fit_and_keep(spark: SparkSession, data_dir: str, kind: str) -> tuple[PipelineModel, DataFrame]:
    """Fit a bestseller model on training rows, save it, and return it with the labelled rows."""
    ds = labelled(spark, data_dir)
    make, with_category = MODEL_KINDS[kind]
    model, _ = ml.fit_model(_train(ds), make(), with_category)
    keep_model(spark, model_path(spark, data_dir, "listing_lines", kind), model)
    return model, ds


def kept_model(spark: SparkSession, data_dir: str, kind: str = "forest") -> PipelineModel:
    """The saved model of this input as it is now, fitted first if there is none."""
    model = load_model(spark, model_path(spark, data_dir, "listing_lines", kind))
    if model is None and kind == TUNED:
        model = tune_and_keep(spark, data_dir)[0]
    return model or fit_and_keep(spark, data_dir, kind)[0]


def tune_and_keep(spark: SparkSession, data_dir: str, depths: Sequence[int] = (3, 6, 9)) -> tuple[PipelineModel | None, DataFrame]:
    """Choose the forest's depth on training rows, refit and save the chosen one, and report on all depths."""
    ds = labelled(spark, data_dir)
    areas = tuning.cross_validate(_train(ds), {depth: ml.random_forest(depth=depth) for depth in depths})
    chosen = max(sorted(depths), key=lambda depth: -1.0 if areas[depth] is None else areas[depth])
    model, test_auc = None, None
    if not _train(ds).isEmpty():
        model, _ = ml.fit_model(_train(ds), ml.random_forest(depth=chosen))
        keep_model(spark, model_path(spark, data_dir, "listing_lines", TUNED), model)
        test_auc = ml.exact_auc(ml.score(model, _test(ds)), "probability")
    rows = [(depth, areas[depth], depth == chosen, test_auc if depth == chosen else None) for depth in depths]
    return model, spark.createDataFrame(rows, "max_depth int, cv_auc double, chosen boolean, test_auc double")


def bestseller_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated quality of each forest depth, and the chosen one's on unseen rows."""
    return tune_and_keep(spark, data_dir)[1]


def hold_out_quality(spark: SparkSession, model: PipelineModel, ds: DataFrame, name: str) -> DataFrame:
    """Split sizes, and AUC, accuracy and weighted F1 on the test rows.

    The test rows' class balance is printed and written beside the metrics in
    a one-row report table, since the metrics flatter a rare positive class.
    """
    scored = ml.score(model, _test(ds)).select("label", "probability", "predicted")
    scored = write_and_reload(scored, table_path(spark, "ml", f"hold_out_scores-{name}"))
    counts = ds.groupBy("split").count().collect()
    sizes = {r["split"]: r["count"] for r in counts}
    cells = ml.confusion(scored)
    positives, negatives = cells["tp"] + cells["fn"], cells["tn"] + cells["fp"]
    print(f"test rows: {positives + negatives} (bestsellers {positives}, others {negatives})")
    auc = ml.exact_auc(scored, "probability")
    acc, f1 = ml.accuracy_f1_from(cells)
    report = spark.createDataFrame(
        [(sizes.get("train", 0), sizes.get("test", 0), positives, negatives, auc, acc, f1)],
        "train_rows bigint, test_rows bigint, test_positives bigint, test_negatives bigint, "
        "auc double, accuracy double, f1 double",
    )
    write_and_reload(report, table_path(spark, "ml", f"report-{name}"))
    return report.drop("test_positives", "test_negatives")


def bestseller_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    model, ds = fit_and_keep(spark, data_dir, "forest")
    return hold_out_quality(spark, model, ds, f"forest-{input_key(data_dir)}")


def bestseller_forest_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    model, ds = fit_and_keep(spark, data_dir, "forest_with_category")
    return hold_out_quality(spark, model, ds, f"forest_with_category-{input_key(data_dir)}")


def bestseller_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    model, ds = fit_and_keep(spark, data_dir, "logistic")
    return hold_out_quality(spark, model, ds, f"logistic-{input_key(data_dir)}")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    model = kept_model(spark, data_dir)
    imp = model.stages[-1].featureImportances.toArray()
    rows = sorted(zip(ml.FEATURES, (float(x) for x in imp)), key=lambda r: -r[1])
    return spark.createDataFrame(rows, "feature string, importance double")


def forest_prediction_report(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    shown = _test(labelled(spark, data_dir)).orderBy("file_name", "line_no").limit(n)
    return ml.score(kept_model(spark, data_dir), shown).orderBy("file_name", "line_no").select(
        "file_name", "line_no",
        F.round("stars", 1).alias("stars"),
        F.round("price", 2).alias("price"),
        "reviews",
        F.col("label").alias("actual"),
        "predicted",
    )


def bestseller_scores(spark: SparkSession, data_dir: str, kind: str = "forest") -> DataFrame:
    """Probability and predicted class of every labelled row by a kept model, written as the scores table."""
    model, ds = kept_model(spark, data_dir, kind), labelled(spark, data_dir)
    scored = ml.score(model, ds).select("file_name", "line_no", "asin", "split", "probability", "predicted")
    return write_and_reload(scored, job_output(spark, data_dir, "bestseller_scores"))


def bestseller_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probability deciles on test rows beside the observed bestseller rate in each."""
    model, ds = kept_model(spark, data_dir), labelled(spark, data_dir)
    return ml.calibration(ml.score(model, _test(ds)))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the current catalog's features have moved from those that the bestseller models learn from."""
    train = _train(ml.with_split(ml.ml_dataset(loaded_rows(spark, data_dir))))
    return drift.feature_drift(train, merged_catalog(spark, data_dir), ml.FEATURES, ("training", "catalog"))
