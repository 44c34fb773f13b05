"""User segmentation by category preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_list, count, expr, lit, sort_array
from pyspark.sql.types import StructType

from martline.operators.joins import look_up
from martline.operators.ordering import with_global_row_number
from martline.session import shuffle_partitions
from martline.workspace import materialized


def taste_segments(
    purchases: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster users with k-means on each category's share of their purchased quantity.

    Returns ``user_id``, ``total_quantity``, ``segment`` and the ``distance`` from the user's
    profile to the segment centroid. Identical profiles are assigned to the same segment.
    """
    quantities = materialized(
        purchases.filter("category_id IS NOT NULL")
        .groupBy("user_id", "category_id")
        .agg(F.sum("quantity").alias("quantity"))
    )
    profiles = _profile_vectors(quantities)
    if profiles.isEmpty():
        assignments = profiles.withColumn("segment", lit(0))
    else:
        kmeans = KMeans(
            k=num_segments, seed=seed, maxIter=20, tol=0.01, predictionCol="segment"
        )
        assignments = kmeans.fit(profiles).transform(profiles)
    return _with_distances(quantities, materialized(assignments.drop("features")))


def _profile_vectors(quantities: DataFrame) -> DataFrame:
    """Build one sparse feature vector per user, with one dimension per category.

    The vectors are written as structs in the ``VectorUDT`` storage layout and read back as vectors.
    """
    category_ids = quantities.select("category_id").distinct()
    categories = with_global_row_number(category_ids, ["category_id"], "place")
    entries = sort_array(
        collect_list(expr("struct(int(place - 1) AS dimension, quantity)"))
    )
    features_expr = f"""struct(
        0Y AS type, {categories.count()} AS size, entries.dimension AS indices,
        transform(entries.quantity, quantity -> quantity / total_quantity) AS values
    ) AS features"""
    # Profiles compress so well that size-based partitioning would give k-means too few tasks.
    profiles = (
        look_up(quantities, categories, "category_id")
        .repartition(shuffle_partitions(quantities.sparkSession), "user_id")
        .groupBy("user_id")
        .agg(F.sum("quantity").alias("total_quantity"), entries.alias("entries"))
        .selectExpr("user_id", "total_quantity", features_expr)
    )
    vector_schema = StructType(profiles.schema.fields[:2]).add("features", VectorUDT())
    return materialized(profiles, read_as=vector_schema)


def _with_distances(quantities: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each user's exact Euclidean distance to the centroid without densifying profiles.

    Each category the user has not purchased contributes its squared segment mean. Together these
    equal the centroid's total sum of squares minus the part from the user's purchased categories.
    """
    centroid_keys = ["segment", "category_id"]
    shares = look_up(quantities, users, "user_id").selectExpr(
        *users.columns, "category_id", "quantity / total_quantity AS share"
    )
    segment_sizes = users.groupBy("segment").agg(count("*").alias("members"))
    centroids = materialized(
        shares.groupBy(*centroid_keys)
        .agg(F.sum("share").alias("share"))
        .join(broadcast(segment_sizes), "segment")
        .selectExpr(*centroid_keys, "share / members AS mean")
    )
    squared_norms = centroids.groupBy("segment").agg(
        expr("sum(mean * mean) AS all_squares")
    )
    return (
        look_up(shares, centroids, centroid_keys)
        .groupBy("user_id", "total_quantity", "segment")
        .agg(
            expr("sum(pow(share - mean, 2)) AS bought"),
            expr("sum(mean * mean) AS own_squares"),
        )
        .join(broadcast(squared_norms), "segment")
        .selectExpr(
            "user_id",
            "total_quantity",
            "segment",
            "sqrt(bought + greatest(all_squares - own_squares, 0)) AS distance",
        )
    )
