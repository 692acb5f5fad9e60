"""User segmentation by activity level."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.reports.engagement import COUNT_BY_ACTIVITY_TYPE
from tallyhouse.scratch import materialize
from tallyhouse.session import map_concurrently

COUNT_COLUMNS = ["n_logins", "n_deposits", "n_withdrawals"]


def user_segments(
    activities: DataFrame, n_segments: int = 5, n_restarts: int = 4
) -> DataFrame:
    """Assign each active user a ``segment`` using k-means on log-transformed activity counts.

    Users with identical counts are aggregated into one weighted point, which greatly reduces the training set.
    K-means converges to local optima, so the best of ``n_restarts`` runs is used.
    """
    by_user = activities.filter("user_id IS NOT NULL").groupBy("user_id")
    user_counts = materialize(
        by_user.agg(*named_exprs(**COUNT_BY_ACTIVITY_TYPE)), "users"
    )
    points = materialize(
        user_counts.groupBy(*COUNT_COLUMNS)
        .agg(*named_exprs(weight="count(*)"))
        .sortWithinPartitions(*COUNT_COLUMNS),
        "points",
    )
    if points.count() < 2:
        return user_counts.selectExpr("user_id", *COUNT_COLUMNS, "0 AS segment")

    def fit_k_means(seed: int) -> KMeansModel:
        # Alternate init modes: k-means|| finds small, distant clusters, while random is less sensitive to outliers.
        init_mode = "random" if seed % 2 else "k-means||"
        k_means = KMeans(
            k=n_segments,
            initMode=init_mode,
            seed=seed,
            tol=0.01,
            weightCol="weight",
            predictionCol="segment",
        )
        return k_means.fit(_with_features(points))

    def evaluate_model(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), model.summary.trainingCost

    best_model = min(
        map_concurrently(activities.sparkSession, fit_k_means, range(n_restarts)),
        key=evaluate_model,
    )
    return best_model.transform(_with_features(user_counts)).select(
        "user_id", *COUNT_COLUMNS, "segment"
    )


def _with_features(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, COUNT_COLUMNS)))
    )
