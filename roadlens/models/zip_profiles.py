"""K-means risk profiles of ZIP codes by their alcohol, unlicensed and unrestrained rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_min, array_position, col, count, count_if

from roadlens.functions import conditions as row
from roadlens.sources.scratch import checkpoint
from roadlens.sources.tables import Source, load_table

SHARES = ["alcohol_share", "unlicensed_share", "unrestrained_share"]

Point = tuple[float, ...]

_ATTEMPTS = 20


def zip_risk_shares(persons: DataFrame, min_people: int) -> DataFrame:
    """Compute the rate of each risky behaviour per ZIP code with at least ``min_people`` people."""
    behaviours = [row.alcohol_positive(), row.is_unlicensed(), row.was_unrestrained()]
    return (
        persons.dropna(subset="drvr_zip")
        .groupBy("drvr_zip")
        .agg(
            count("*").alias("person_count"),
            *(
                (count_if(behaviour) / count("*")).alias(share_col)
                for share_col, behaviour in zip(SHARES, behaviours, strict=True)
            ),
        )
        .filter(col("person_count") >= min_people)
    )


def _fit_centroids(zip_shares: DataFrame, k: int) -> list[Point]:
    """Return the centroids of ``k`` non-empty clusters, or the distinct points if at most ``k``."""
    distinct_points = zip_shares.select(SHARES).distinct().take(k + 1)
    if len(distinct_points) <= k:
        return [tuple(point) for point in distinct_points]
    features = zip_shares.select(array_to_vector(array(*SHARES)).alias("features"))
    for seed in range(_ATTEMPTS):
        model = KMeans(k=k, seed=seed, maxIter=500, tol=1e-4).fit(features)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise ArithmeticError(
        f"k-means left a cluster empty in each of {_ATTEMPTS} attempts"
    )


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = array(
        *(
            sum(
                (col(share_col) - coord) ** 2
                for share_col, coord in zip(SHARES, centroid)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def zip_risk_clusters(
    spark: SparkSession, source: Source, k: int = 4, min_people: int = 20
) -> DataFrame:
    """Cluster ZIP codes into risk profiles, numbered from 0 in ascending order of overall risk."""
    zip_shares = checkpoint(
        zip_risk_shares(load_table(spark, source, "primary_person"), min_people)
    )
    return zip_shares.withColumn(
        "cluster_id", _nearest_centroid(sorted(_fit_centroids(zip_shares, k), key=sum))
    )
