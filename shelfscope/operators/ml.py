"""Bestseller classification: labelled rows, split, preprocessing, models, metrics.

Preprocessing statistics (exact lower medians, means, sample standard
deviations) are fitted on training rows only and baked into an MLlib
``SQLTransformer``, so the whole fitted model, preprocessing included, is one
``PipelineModel`` that can be saved, reloaded and applied on any cluster.
Statistics are computed by distributed aggregates that return a handful of
numbers to the driver; no training data passes through the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.hashing import md5_bucket
from shelfscope.functions.numbers import nan_to_null
from shelfscope.operators.cumulative import running_total
from shelfscope.workspace import checkpoint_root, new_run, table_path

FEATURES = ["stars", "reviews", "price", "boughtInLastMonth", "discount_percent"]
ROW_KEY = ["file_name", "line_no"]
SPLIT_SEED = 42
TRAIN_PERCENT = 80
ROWS_PER_FIT_TASK = 250_000


def guarded_discount(list_price: Column, price: Column) -> Column:
    """Discount percent when the list price is positive, else 0.0 (also for a null list price)."""
    return F.when(list_price > 0, (list_price - price) / list_price * F.lit(100.0)).otherwise(F.lit(0.0))


def ml_dataset(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Labelled rows: loaded numbers, a guarded discount, and label 1.0/0.0 from the flag.

    ``extra`` names further loaded columns to carry along (e.g. the category
    for models that use it).
    """
    return rows.where(F.col("isBestSeller").isNotNull()).select(
        *ROW_KEY, "asin", *extra, "stars", "reviews", "price", "listPrice", "boughtInLastMonth",
        guarded_discount(F.col("listPrice"), F.col("price")).alias("discount_percent"),
        F.col("isBestSeller").cast("double").alias("label"),
    )


def split_column(seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT) -> Column:
    """'train' or 'test' from a hash of the product code; a null code is 'test'."""
    b = md5_bucket(F.col("asin"), seed, 100)
    return F.when(b < train_percent, F.lit("train")).otherwise(F.lit("test"))


def with_split(
    dataset: DataFrame, seed: int = SPLIT_SEED, train_percent: int = TRAIN_PERCENT, method: str = "hash"
) -> DataFrame:
    """Add ``split``. ``hash`` (default) depends only on the product code; ``random``
    draws ``rand(seed)`` per row like ``randomSplit``, which is faster to reason about
    but changes with partitioning and retries."""
    if method == "random":
        col = F.when(F.rand(seed) < train_percent / 100, F.lit("train")).otherwise(F.lit("test"))
        return dataset.withColumn("split", col)
    return dataset.withColumn("split", split_column(seed, train_percent))


def class_balance(dataset: DataFrame) -> DataFrame:
    """Total, positive and negative row counts in one aggregate."""
    return dataset.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.count_if(F.col("label") == 0.0).alias("negatives"),
    )


# ---------------------------------------------------------------- statistics


def _values(columns: list[str]) -> dict[str, Column]:
    """The columns as doubles, with NaN as null."""
    return {c: nan_to_null(F.col(c).cast("double")) for c in columns}


@dataclass(frozen=True)
class _Range:
    """Where a sought value lies, how many values lie below that, and its rank; at first only its share is known."""

    low: float = -math.inf
    high: float = math.inf
    below: int = 0
    rank: int | None = None
    share: float = 0.5


def _brackets(df: DataFrame, ranges: dict[str, _Range], sketch_size: int) -> dict[str, tuple]:
    """Per column, two values that very likely enclose the sought one, and how many its range holds.

    One pass builds a KLL sketch of every column's values inside its range.
    """
    values, error = _values(list(ranges)), 4 / sketch_size**0.9
    sketches, found = [], []
    for c, at in ranges.items():
        inside = F.when(values[c].between(at.low, at.high), values[c])
        sketches += [F.count(inside).alias(f"n_{c}"), F.kll_sketch_agg_double(inside, sketch_size).alias(f"s_{c}")]
        sides = (max(at.share - error, 0.0), min(at.share + error, 1.0))
        ends = [F.when(F.col(f"n_{c}") > 0, F.kll_sketch_get_quantile_double(f"s_{c}", F.lit(side))) for side in sides]
        found.append(F.struct(*ends, f"n_{c}").alias(c))
    row = df.agg(*sketches).select(*found).first()
    return {c: tuple(row[c]) for c in ranges}


def exact_lower_quantiles(df: DataFrame, cols: list[str], q: float = 0.5, sketch_size: int = 4096, settled: int = 100_000) -> dict:
    """Per column, the smallest value v with at least ``q`` of the non-null values <= v.

    No interpolation (1, 2, 3, 10 gives 2 for the median). A first pass brackets the
    value by sketches, a second one counts the values below the bracket and each value
    in it, which settles the rank exactly. Brackets that may hold more than ``settled``
    values are narrowed by further sketches first, so the driver's share stays bounded.
    """
    result: dict = dict.fromkeys(cols)
    ranges = {c: _Range(share=q) for c in cols}
    while ranges:
        brackets = {c: b for c, b in _brackets(df, ranges, sketch_size).items() if b[2]}
        if not brackets:
            break
        values = _values(list(brackets))
        wide = {c for c, (_, _, n) in brackets.items() if 8 / sketch_size**0.9 * n > settled}
        places = []
        for c, (low, high, _) in brackets.items():
            v, no_value = values[c], F.lit(None).cast("double")
            side = F.when(v < low, -2).when(v == low, -1).when(v == high, 1).when(v > high, 2).when(v.isNotNull(), 0)
            inside = F.when(side == 0, no_value if c in wide else v)
            places.append(F.struct(F.lit(c).alias("c"), side.alias("side"), inside.alias("v")))
        counted = df.select(F.inline(F.array(*places))).where("side IS NOT NULL").groupBy("c", "side", "v").count().collect()
        still_open = {}
        for c, (low, high, _) in brackets.items():
            counts = sorted((r.side, r.v or 0.0, r["count"]) for r in counted if r.c == c)
            rank = ranges[c].rank or max(1, math.ceil(q * sum(n for *_, n in counts) - 1e-9))
            below = 0
            for side, value, n in counts:
                if below + n >= rank:
                    break
                below += n
            if abs(side) == 1 or side == 0 and c not in wide:
                result[c] = {-1: low, 0: value, 1: high}[side]
                continue
            after, before = math.nextafter(low, math.inf), math.nextafter(low, -math.inf)
            narrower = {
                -2: (ranges[c].low, before),
                0: (after, math.nextafter(high, -math.inf)),
                2: (math.nextafter(high, math.inf), ranges[c].high),
            }[side]
            if side == -2:
                below, n = ranges[c].below, n - ranges[c].below
            still_open[c] = _Range(*narrower, below, rank, min((rank - below) / n, 1.0))
        ranges = still_open
    return result


@dataclass(frozen=True)
class FeatureStats:
    """Training statistics of the five model features."""

    medians: dict
    means: dict
    stds: dict

    def rows(self) -> list[tuple]:
        return [(c, self.medians[c], self.means[c], self.stds[c]) for c in FEATURES]


def fit_feature_stats(train: DataFrame) -> FeatureStats:
    """Exact lower medians, then mean and sample std of the median-filled features."""
    medians = exact_lower_quantiles(train, FEATURES, 0.5)
    filled = [F.coalesce(F.col(c), F.lit(medians[c]).cast("double")).alias(c) for c in FEATURES]
    aggs = []
    for c in FEATURES:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_samp(c).alias(f"s_{c}")]
    r = train.select(*filled).agg(*aggs).first()
    return FeatureStats(medians, {c: r[f"m_{c}"] for c in FEATURES}, {c: r[f"s_{c}"] for c in FEATURES})


def _lit(x) -> str:
    return "CAST(NULL AS DOUBLE)" if x is None else f"CAST({float(x)!r} AS DOUBLE)"


def scaled_feature_sql(stats: FeatureStats) -> list[str]:
    """SQL expressions of the filled and scaled features (0 where the std is 0 or undefined)."""
    out = []
    for c in FEATURES:
        filled = f"coalesce(CAST(`{c}` AS DOUBLE), {_lit(stats.medians[c])})"
        std = stats.stds[c]
        if std is None or std == 0 or math.isnan(std):
            out.append(f"CASE WHEN {filled} IS NULL THEN NULL ELSE CAST(0.0 AS DOUBLE) END")
        else:
            out.append(f"({filled} - {_lit(stats.means[c])}) / {_lit(std)}")
    return out


def prepare_transformer(stats: FeatureStats, with_category: bool = False) -> SQLTransformer:
    """Fitted preprocessing as a SQLTransformer: fill with medians, centre and scale."""
    cols = [f"{e} AS `f_{c}`" for c, e in zip(FEATURES, scaled_feature_sql(stats))]
    if with_category:
        cols.append("nullif(categoryName, '') AS `category_key`")
    return SQLTransformer(statement=f"SELECT *, {', '.join(cols)} FROM __THIS__")


def feature_vectors(dataset: DataFrame, stats: FeatureStats) -> DataFrame:
    """The scaled five-feature array of every row (no row dropped), with its label."""
    prepared = prepare_transformer(stats).transform(dataset)
    return prepared.select(*ROW_KEY, F.array(*[F.col(f"f_{c}") for c in FEATURES]).alias("features"), "label")


def build_pipeline(stats: FeatureStats, classifier, with_category: bool = False) -> Pipeline:
    """Preprocessing (already fitted), optional category indicators, assembler and classifier."""
    stages = [prepare_transformer(stats, with_category)]
    scaled = VectorAssembler(inputCols=[f"f_{c}" for c in FEATURES], outputCol="scaled_features", handleInvalid="keep")
    stages.append(scaled)
    if with_category:
        stages += [
            StringIndexer(inputCol="category_key", outputCol="category_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["category_idx"], outputCols=["category_vec"], dropLast=False),
            VectorAssembler(inputCols=["scaled_features", "category_vec"], outputCol="features"),
        ]
    else:
        stages.append(SQLTransformer(statement="SELECT *, scaled_features AS features FROM __THIS__"))
    stages.append(classifier)
    return Pipeline(stages=stages)


def random_forest(seed: int = 42, trees: int = 100, depth: int = 6) -> RandomForestClassifier:
    """A forest that remembers where each row stands in each tree, so that rows don't start at the root for every level."""
    return RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed, cacheNodeIds=True
    )


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(labelCol="label", featuresCol="features")


def without_summary(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    """The fitted model, written and read back, as a stored model holds no training summary.

    A classifier's summary refers to the session. Scoring sends both to the tasks, which
    fails once that session has observed metrics of any frame.
    """
    path = new_run(table_path(spark, "ml", "fitted"))
    model.save(path)
    return PipelineModel.load(path)


def dealt_for_fitting(train: DataFrame, rows_per_task: int = ROWS_PER_FIT_TASK) -> DataFrame:
    """Training rows in partitions of bounded size; those that are small enough stay as they are.

    A forest keeps each row in memory with a count for every tree, many times its size in
    a file, so partitions that suit a scan are far too large. Rows are sorted, as their
    order decides what each tree draws.
    """
    sizes = train.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("largest"), F.sum("count").alias("n")).first()
    if (sizes.largest or 0) <= rows_per_task:
        return train
    return train.repartition(math.ceil(sizes.n / rows_per_task)).sortWithinPartitions(*train.columns)


def fit_prepared(train: DataFrame, stats: FeatureStats, classifier, with_category: bool = False) -> PipelineModel:
    """Fit the pipeline with given statistics. The model knows both classes even if the rows lack one."""
    classes = {"ml_attr": {"name": "label", "type": "nominal", "vals": ["0.0", "1.0"]}}
    used = dealt_for_fitting(train.select(*FEATURES, *(["categoryName"] if with_category else []), "label"))
    model = build_pipeline(stats, classifier, with_category).fit(used.withMetadata("label", classes))
    return without_summary(train.sparkSession, model)


def fit_model(train: DataFrame, classifier, with_category: bool = False) -> tuple[PipelineModel, FeatureStats]:
    """Fit statistics and the pipeline on training rows only."""
    stats = fit_feature_stats(train)
    return fit_prepared(train, stats, classifier, with_category), stats


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``probability`` (of the bestseller class) and ``predicted`` (1.0 when above 0.5)."""
    p = vector_to_array(F.col("probability")).getItem(1)
    out = model.transform(rows).withColumn("_p", p)
    return out.withColumn("predicted", F.when(F.col("_p") > 0.5, 1.0).otherwise(0.0)).withColumn(
        "probability", F.col("_p")
    ).drop("_p")


# ------------------------------------------------------------------- metrics


def exact_auc(df: DataFrame, score_col: str, label_col: str = "label", buckets: int = 1024) -> float | None:
    """Exact area under the ROC curve: P(positive scores above negative), ties counting one half.

    Rows are first reduced to distinct scores with positive and negative
    counts (combined map-side). The count of negatives below each score is a
    running total over distinct scores (``operators.cumulative``), which never
    sorts everything in one partition. Missing scores are left out after counting:
    a filter on the rows would make Spark compute a model's score twice.
    """
    checkpoint_root(df.sparkSession)
    g = (
        df.groupBy(F.col(score_col).cast("double").alias("s"))
        .agg(F.count_if(F.col(label_col) == 1.0).alias("pos"), F.count_if(F.col(label_col) == 0.0).alias("neg"))
        .checkpoint(eager=True)
        .where("s IS NOT NULL")
    )
    tot = g.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    if not tot["P"] or not tot["N"]:
        return None
    below = running_total(g, "s", "neg", "_neg_upto", buckets=buckets)
    strictly_below = F.col("_neg_upto") - F.col("neg")
    wins = below.select((F.col("pos") * (strictly_below + F.col("neg") * 0.5)).alias("w")).agg(F.sum("w")).first()[0]
    return float(wins) / (float(tot["P"]) * float(tot["N"]))


def binned_auc(df: DataFrame, score_col: str, label_col: str = "label", bins: int = 1000) -> float | None:
    """ROC area from at most ``bins`` score thresholds, as MLlib's default evaluator draws it."""
    counts = df.agg(F.count_if(F.col(label_col) == 1.0), F.count_if(F.col(label_col) == 0.0)).first()
    if not counts[0] or not counts[1]:
        return None
    ev = BinaryClassificationEvaluator(
        rawPredictionCol="_score", labelCol=label_col, metricName="areaUnderROC", numBins=bins
    )
    return ev.evaluate(df.select(F.col(score_col).cast("double").alias("_score"), F.col(label_col).cast("double")))


def confusion(df: DataFrame, pred_col: str = "predicted", label_col: str = "label") -> dict:
    """The four cells of the binary confusion matrix, from one aggregate."""
    y, p = F.col(label_col), F.col(pred_col)
    r = df.agg(
        F.count_if((y == 1.0) & (p == 1.0)).alias("tp"),
        F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"),
    ).first()
    return r.asDict()


def accuracy_f1(df: DataFrame, pred_col: str = "predicted", label_col: str = "label") -> tuple:
    """Accuracy and support-weighted F1 over classes 0 and 1."""
    return accuracy_f1_from(confusion(df, pred_col, label_col))


def accuracy_f1_from(cells: dict) -> tuple:
    """Accuracy and support-weighted F1 from confusion cells (tp, fp, tn, fn)."""
    tp, fp, tn, fn = (cells[k] for k in ("tp", "fp", "tn", "fn"))
    total = tp + fp + tn + fn
    if total == 0:
        return None, None

    def f1(hit, predicted, support):
        prec = hit / predicted if predicted else 0.0
        rec = hit / support if support else 0.0
        return 2 * prec * rec / (prec + rec) if prec + rec else 0.0

    f1_pos = f1(tp, tp + fp, tp + fn)
    f1_neg = f1(tn, tn + fn, tn + fp)
    weighted = (f1_pos * (tp + fn) + f1_neg * (tn + fp)) / total
    return (tp + tn) / total, weighted


def calibration(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Predicted bestseller probability in ``bins`` equal-width bands vs the observed rate."""
    band = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return scored.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.avg("label").alias("observed_rate"),
    )
