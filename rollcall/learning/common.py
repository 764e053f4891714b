"""Shared utilities for time-based splits, model training and evaluation."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    array_repeat,
    col,
    count_if,
    datediff,
    expr,
    floor,
    get,
    inline,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from rollcall.functions.times import day
from rollcall.session import create_small_dataframe
from rollcall.sources.store import Store

log = logging.getLogger(__name__)

# Distributed floating-point sums vary slightly between runs. Rounding keeps results reproducible.
DECIMALS = 6

_POINTS_PER_TASK = 100_000
_MIN_TASKS = 4


def split_train_test_periods(
    rsvps: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Expand dated RSVPs into a test period and a training period.

    The test period is cut off at ``cutoff``, and the training period ``horizon_days`` earlier.
    ``age`` is the number of days before the period's cutoff: positive for history, and 0 or less
    for the outcomes to predict. The training period excludes rows on or after ``cutoff``.
    """
    age = datediff(day(cutoff), "responded_date")
    periods = array(
        struct(lit(False).alias("is_training"), age.alias("age")),
        struct(
            when(age > 0, True).alias("is_training"), (age - horizon_days).alias("age")
        ),
    )
    return rsvps.select("*", inline(periods)).dropna(subset=["is_training", "age"])


def fit_and_score(
    examples: DataFrame,
    features: Sequence[Column],
    label_col: str,
    store: Store,
    name: str,
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the rest with a ``probability``.

    The model is saved under ``_models/<name>`` in the store and reloaded for scoring.
    """
    vectors = examples.withColumn("features", array_to_vector(array(*features)))
    # One all-zero example per class keeps the fit defined when there is little or no history.
    placeholders = create_small_dataframe(
        store.spark, [(0.0,), (1.0,)], "label double"
    ).select(
        array_to_vector(array_repeat(lit(0.0), len(features))).alias("features"),
        "label",
    )
    training = vectors.where("is_training").select(
        "features", col(label_col).cast("double")
    )
    path = f"{store.folder}/_models/{name}/{uuid.uuid4().hex}"
    LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(
        placeholders.union(training)
    ).save(path)
    log.info("Saved the model of %s to %s", name, path)

    scored = LogisticRegressionModel.load(path).transform(
        vectors.where(~col("is_training"))
    )
    return scored.withColumn(
        "probability", F.round(vector_to_array("probability")[1], DECIMALS)
    )


def area_under_roc(
    predictions: DataFrame, label_col: str, score_col: str
) -> float | None:
    """Return the ROC AUC, counting ties as half, or ``None`` if either class is missing.

    Scores are ranked within buckets of width 0.001, and then across buckets.
    """
    positives = col("positives")
    negatives = col("negatives")

    def count_concordant_pairs(window: WindowSpec, tie_weight: float) -> Column:
        return positives * (
            F.sum(negatives).over(window) - (1 - tie_weight) * negatives
        )

    buckets = (
        predictions.groupBy(floor(col(score_col) * 1000).alias("band"), score_col)
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn(
            "wins",
            count_concordant_pairs(
                Window.partitionBy("band").orderBy(score_col), tie_weight=0.5
            ),
        )
        .groupBy("band")
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
        .withColumn(
            "wins",
            col("wins")
            + count_concordant_pairs(Window.orderBy("band"), tie_weight=0.0),
        )
    )
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return buckets.agg(try_divide(F.sum("wins"), total_pairs)).first()[0]


def save_probabilities(
    store: Store, name: str, predictions: DataFrame, label_col: str, score_col: str
) -> DataFrame:
    """Save a classifier's predictions along with their ROC AUC."""
    table = store.table(name)
    draft = table.write(predictions, afresh=True)
    metrics = {
        "area_under_roc": area_under_roc(table.preview(draft), label_col, score_col)
    }
    table.publish(draft, notes={"quality": metrics})
    log.info("Quality of %s: %s", name, metrics)
    return table.read()


def save_estimates(
    store: Store,
    name: str,
    estimates: DataFrame,
    metrics: Mapping[str, Column],
    helpers: Sequence[str] = (),
) -> DataFrame:
    """Save estimates along with aggregate ``metrics``, which may use the ``helpers`` columns."""
    table = store.table(name)
    draft = table.write(estimates, afresh=True, totals=metrics, helpers=helpers)
    table.publish(draft, notes={"quality": draft.totals})
    log.info("Quality of %s: %s", name, draft.totals)
    return table.read()


def fit_kmeans_centroids(
    points: DataFrame, key: str, k: int, weight_col: str
) -> list[list[float]]:
    """Fit k-means on ``point`` and return up to ``k`` sorted centroids (none for empty input)."""
    num_points = points.count()
    if not num_points:
        return []
    # Initialization samples each partition in order, so partitioning and row order must be
    # deterministic.
    num_partitions = max(_MIN_TASKS, num_points // _POINTS_PER_TASK)
    partitioned = points.repartition(num_partitions, key).sortWithinPartitions(key)
    vectors = partitioned.select(array_to_vector("point").alias("features"), weight_col)
    model = KMeans(k=k, seed=0, weightCol=weight_col, maxIter=20).fit(vectors)
    return sorted(
        [round(float(x), 12) for x in centroid] for centroid in model.clusterCenters()
    )


def find_nearest_centroid(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the index of each row's nearest centroid, breaking ties by lowest index."""
    distances = _compute_squared_distances(feature_cols, centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def compute_silhouette(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the simplified silhouette score, or null if there is only one centroid.

    The score is 1 for a point at its centroid and 0 for one equidistant from the nearest two.
    """
    sorted_distances = sort_array(_compute_squared_distances(feature_cols, centroids))
    return 1 - sqrt(try_divide(get(sorted_distances, 0), get(sorted_distances, 1)))


def _compute_squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = ", ".join(
        " + ".join(
            f"({name} - {x!r}D) * ({name} - {x!r}D)"
            for name, x in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    return expr(f"array({distances or '0D'})")
