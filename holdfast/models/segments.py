"""Behavioural clustering of merchants into outreach segments."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit, try_element_at

from holdfast.config import TRAINING_PARTITIONS, SEED
from holdfast.operators.features import COUNT_FEATURES
from holdfast.operators.sampling import repartition_deterministically
from holdfast.runtime import nested_literal
from holdfast.sources.schemas import LABEL

BEHAVIOUR_FEATURES = (*COUNT_FEATURES, "recovered_sales_30d")

_KMEANS_RESTARTS = 10
_SEGMENT_MAP_TYPE = (
    "map<string, struct<segment:int, centre:array<double>, churn_rate:double>>"
)


def build_behaviour_vectors(cohort_df: DataFrame) -> DataFrame:
    """Build each merchant's ``point``: log-transformed (usage is heavy-tailed) and standardised."""
    log_exprs = [f"log1p(greatest({name}, 0))" for name in BEHAVIOUR_FEATURES]
    moments = cohort_df.selectExpr(
        *(
            f"struct(avg({x}), if(min({x}) < max({x}), stddev_pop({x}), NULL))"
            for x in log_exprs
        )
    ).first()
    scaled_cols = [
        (expr(x) - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_exprs, moments, strict=True)
    ]
    return cohort_df.select("merchant_id", LABEL, array(*scaled_cols).alias("point"))


def segment_merchants(
    cohort_df: DataFrame,
    segments: int = 4,
    seed: int = SEED,
    partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Assign k-means segments, numbered by descending size, and add each segment's churn rate.

    Labels are not used for clustering.
    """
    points_df = repartition_deterministically(
        build_behaviour_vectors(cohort_df), partitions
    )
    k = points_df.select("point").distinct().limit(segments).count()
    centroid = expr(
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(BEHAVIOUR_FEATURES)))})"
    )

    # K-means can leave a cluster empty, so retry with a different initialisation.
    for attempt in range(_KMEANS_RESTARTS):
        clustered_df = _run_kmeans(points_df, k, seed + attempt, init_steps=2 + attempt)
        clusters = (
            clustered_df.groupBy("cluster")
            .agg(
                count("*").alias("size"),
                F.min("merchant_id").alias("first_merchant"),
                centroid.alias("centre"),
                avg(LABEL).alias("churn_rate"),
            )
            .collect()
        )
        if len(clusters) == k:
            break
    else:
        raise RuntimeError(
            f"k-means found no {k} non-empty clusters in {_KMEANS_RESTARTS} attempts"
        )

    clusters.sort(key=lambda cluster: (-cluster.size, cluster.first_merchant))
    summaries = {
        row.cluster: row.asDict() | {"segment": i} for i, row in enumerate(clusters, 1)
    }
    summary_col = try_element_at(
        nested_literal(summaries, _SEGMENT_MAP_TYPE), col("cluster").cast("string")
    )
    squared_distance = " + ".join(
        f"pow(point[{i}] - own.centre[{i}], 2)" for i in range(len(BEHAVIOUR_FEATURES))
    )
    return clustered_df.withColumn("own", summary_col).selectExpr(
        "merchant_id",
        LABEL,
        "own.segment",
        f"sqrt({squared_distance}) AS distance",
        "own.churn_rate AS segment_churn_rate",
    )


def _run_kmeans(points_df: DataFrame, k: int, seed: int, init_steps: int) -> DataFrame:
    if k < 2:
        return points_df.withColumn("cluster", lit(0))
    vectors_df = points_df.withColumn("features", array_to_vector(col("point")))
    kmeans = KMeans(
        predictionCol="cluster",
        k=k,
        initSteps=init_steps,
        tol=0.002,
        maxIter=300,
        seed=seed,
    )
    return kmeans.fit(vectors_df).transform(vectors_df)
