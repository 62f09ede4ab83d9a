"""Fund similarity, clustering and PCA. A scheme's *profile* is its monthly returns over the last twelve full months."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    from_json,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from navlake.analytics.performance import monthly_bars
from navlake.functions.dates import months_before
from navlake.functions.percent import clip
from navlake.operators.neighbours import nearest_neighbours
from navlake.operators.ordering import top_n_per_group
from navlake.session import checkpoint
from navlake.sources.parquet import empty_table, literal_rows

PROFILE_MONTHS = 12
# Clip monthly returns to +/- this percentage so that a single split or bad price does not dominate a profile.
RETURN_LIMIT = 20.0
# On large inputs, a few schemes near cluster boundaries keep being reassigned for hundreds of iterations.
CONVERGENCE_TOLERANCE = 0.001
MAX_ITERATIONS = 300


def profile_months(run_date: date) -> list[date]:
    """Return the start date of each month that a profile covers, oldest first."""
    return [
        months_before(run_date.replace(day=1), offset)
        for offset in range(PROFILE_MONTHS, 0, -1)
    ]


def return_profiles(history: DataFrame, run_date: date) -> DataFrame:
    """Build ``scheme_code, profile`` rows for schemes that have a return in every profile month."""
    start = months_before(profile_months(run_date)[0], 1)
    end = run_date.replace(day=1)
    bars = monthly_bars(
        history.filter((col("nav_date") >= start) & (col("nav_date") < end))
    )
    monthly_return = struct(
        "month_start",
        clip(col("fund_return_pct"), -RETURN_LIMIT, RETURN_LIMIT).alias("pct"),
    )
    return (
        bars.filter(col("fund_return_pct").isNotNull())
        .groupBy("scheme_code")
        .agg(sort_array(collect_list(monthly_return))["pct"].alias("profile"))
        .filter(size("profile") == PROFILE_MONTHS)
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def similar_funds(profiles: DataFrame, n: int = 5, reach: float = 0.5) -> DataFrame:
    """Find each scheme's ``n`` nearest neighbours by profile correlation. The search is exact when ``reach`` is 1.

    Correlation is the dot product of mean-centred, L2-normalised profiles. Vectors that differ only by floating-point
    noise are deduplicated before the search. Each keeps its ``n + 1`` lowest codes, as only those can win a tie.
    """
    profile = col("profile")
    centred = col("centred")
    vectors = checkpoint(
        profiles.filter(array_min(profile) < array_max(profile))
        .withColumn("mean", _array_sum(profile) / size(profile))
        .withColumn("centred", transform(profile, lambda value: value - col("mean")))
        .withColumn(
            "length", sqrt(_array_sum(transform(centred, lambda value: value * value)))
        )
        .select(
            "scheme_code",
            transform(centred, lambda value: F.round(value / col("length"), 12)).alias(
                "vector"
            ),
        )
    )
    distinct_vectors = checkpoint(
        top_n_per_group(vectors, ["vector"], ["scheme_code"], n + 1)
        .groupBy("vector")
        .agg(
            F.min("scheme_code").alias("id"), collect_list("scheme_code").alias("codes")
        )
    )
    neighbour_codes = distinct_vectors.select(
        col("id").alias("neighbour"), explode("codes").alias("similar_code")
    )
    candidates = nearest_neighbours(distinct_vectors, n + 1, reach).join(
        neighbour_codes, "neighbour"
    )
    matches = (
        vectors.join(distinct_vectors.select("vector", "id"), "vector")
        .join(candidates, "id")
        .filter(col("similar_code") != col("scheme_code"))
        .withColumn("correlation", clip(col("similarity"), -1.0, 1.0))
    )
    top_matches = top_n_per_group(
        matches, ["scheme_code"], [desc("correlation"), "similar_code"], n
    )
    return top_matches.select("scheme_code", "place", "similar_code", "correlation")


def _centroid_distances(centroids: Sequence[Sequence[float]]) -> Column:
    """Return the Euclidean distance from a row's ``profile`` to each of ``centroids``."""
    centroid_array = from_json(
        lit(json.dumps([list(centroid) for centroid in centroids])),
        "array<array<double>>",
    )
    return transform(
        centroid_array,
        lambda c: sqrt(_array_sum(zip_with("profile", c, lambda a, b: (a - b) ** 2))),
    )


def cluster_funds(profiles: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Group schemes into ``k`` clusters by k-means on their profiles. A cluster's id is its lowest scheme code.

    MLlib can stop early or leave a cluster empty, so its centroids are refined until almost every scheme is assigned
    to its nearest one. Empty clusters are reseeded with the schemes farthest from their centroids.
    """
    profiles = checkpoint(profiles)
    if profiles.isEmpty():
        columns = {
            "scheme_code": "bigint",
            "cluster_id": "bigint",
            "distance": "double",
        }
        return empty_table(profiles.sparkSession, columns)
    features = profiles.select(array_to_vector("profile").alias("features"))
    # The block solver fails when initialisation finds fewer than k distinct centroids.
    centroids = (
        KMeans(k=k, seed=seed, maxIter=40, solver="row").fit(features).clusterCenters()
    )
    mean_profile = array(
        *(avg(col("profile")[month]) for month in range(len(centroids[0])))
    )
    min_distance = array_min("distances")
    for _ in range(MAX_ITERATIONS):
        assigned = profiles.withColumn("distances", _centroid_distances(centroids))
        assigned = assigned.withColumn(
            "cluster", array_position("distances", min_distance)
        )
        cluster_stats = assigned.groupBy("cluster").agg(
            mean_profile.alias("centre"),
            F.min("scheme_code").alias("least_code"),
            (F.min("profile") < F.max("profile")).alias("is_mixed"),
            F.max(struct(min_distance, "profile")).alias("farthest"),
        )
        clusters = sorted(cluster_stats.collect())
        outliers = sorted(
            (cluster.farthest for cluster in clusters if cluster.is_mixed), reverse=True
        )
        centroids = [cluster.centre for cluster in clusters] + [
            row.profile for row in outliers[: k - len(clusters)]
        ]

        position = array_position(
            lit([cluster.cluster for cluster in clusters]), col("cluster")
        ).cast("int")
        scored = assigned.withColumn(
            "distances", _centroid_distances(centroids)
        ).select(
            "scheme_code",
            element_at(lit([row.least_code for row in clusters]), position)
            .cast("bigint")
            .alias("cluster_id"),
            element_at("distances", position).alias("distance"),
            (element_at("distances", position) > min_distance + 1e-9)
            .cast("int")
            .alias("unsettled"),
        )
        if (
            len(centroids) == len(clusters)
            and scored.agg(avg("unsettled")).first()[0] <= CONVERGENCE_TOLERANCE
        ):
            return scored.drop("unsettled")
    raise RuntimeError(
        f"The clusters did not settle in {MAX_ITERATIONS} passes; try another seed."
    )


def return_factors(
    profiles: DataFrame, months: Sequence[date], n: int = 3
) -> DataFrame:
    """Compute the top ``n`` principal components of the profiles and their explained variance ratios.

    Spark aggregates the covariances. Only the months-by-months covariance matrix is decomposed on the driver.
    """
    spark = profiles.sparkSession
    columns = {
        "component": "int",
        "month_start": "date",
        "loading": "double",
        "explained_share": "double",
    }
    profiles = checkpoint(profiles.select("profile"))
    if len(profiles.distinct().take(n + 1)) <= n:
        return empty_table(spark, columns)
    month_pairs = combinations_with_replacement(range(len(months)), 2)
    covariance = np.zeros((len(months), len(months)))
    upper_triangle = profiles.selectExpr(
        *(f"covar_pop(profile[{i}], profile[{j}])" for i, j in month_pairs)
    ).first()
    covariance[np.triu_indices(len(months))] = list(upper_triangle)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    rows = []
    for component in range(1, n + 1):
        loadings = eigenvectors[:, -component]
        loadings = loadings * np.sign(loadings[np.abs(loadings).round(12).argmax()])
        variance_ratio = eigenvalues[-component] / np.trace(covariance)
        rows += [
            (component, month, loading, variance_ratio)
            for month, loading in zip(months, loadings)
        ]
    return literal_rows(spark, columns, rows)
