"""Rep segmentation using k-means clustering on activity mix."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from funnelmill.functions.numbers import ratio
from funnelmill.functions.sales import activity_counts
from funnelmill.session import materialize, run_concurrently
from funnelmill.sources import Source, open_crm

NUM_SEGMENTS = 3
MIN_TOUCHES = 20
# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 4

SHARE_FEATURES = {
    "call_share": "calls",
    "email_share": "emails",
    "meeting_share": "meetings",
}


def rep_activity_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Cluster reps with at least 20 calls, emails and meetings in total into three segments by activity mix.

    Segments are numbered by descending call share so that segment IDs are stable across reruns.
    """
    crm = open_crm(spark, source)
    activity_shares = materialize(
        crm.read("activities", "rep_id", "activity_type")
        .groupBy("rep_id")
        .agg(*activity_counts())
        .withColumn("touches", col("calls") + col("emails") + col("meetings"))
        .where(col("touches") >= MIN_TOUCHES)
        .join(crm.read("reps", "rep_id"), "rep_id")
        .select(
            "rep_id",
            "touches",
            *[
                ratio(count_col, "touches").alias(share_col)
                for share_col, count_col in SHARE_FEATURES.items()
            ]
        )
    )
    if activity_shares.isEmpty():
        return activity_shares.withColumn("segment", lit(0))

    features_df = activity_shares.withColumn(
        "features", array_to_vector(array(*SHARE_FEATURES))
    )
    # The default solver fails when there are fewer distinct points than segments.
    make_kmeans = partial(KMeans, k=NUM_SEGMENTS, maxIter=200, tol=1e-9, solver="row")
    fit_jobs = [
        partial(make_kmeans(seed=seed).fit, features_df)
        for seed in range(NUM_INITIALIZATIONS)
    ]
    best_model = min(
        run_concurrently(spark, fit_jobs), key=lambda model: model.summary.trainingCost
    )
    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    segment_ids = lit(
        [sorted(centroids, reverse=True).index(centroid) for centroid in centroids]
    )
    return best_model.transform(features_df).select(
        *activity_shares.columns, segment_ids[col("prediction")].alias("segment")
    )
