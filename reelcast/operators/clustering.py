"""K-means over latent vectors and assignment to saved cluster centres.

A cluster model is a handful of centres (k rows), so the centres are read to
the driver and inlined as literals: assigning a vector to its nearest centre
is then a per-row expression with no join, and ties go to the lower cluster.
Fitting uses Spark ML's k-means|| on the vector column.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcast.functions.genres import decode_flags
from reelcast.functions.text import GENRE_SEPARATOR, join_list
from reelcast.functions.vectors import all_centre_distances, nearest_centre

MAX_CENTRES = 1_000

Centres = list[tuple[int, list[float]]]


def saved_centres(centroids: DataFrame, tag: str, side: str) -> Centres:
    """The saved centres of one model tag and side, as (cluster, vector) pairs."""
    rows = (centroids.where((F.col("model_tag") == tag) & (F.col("side") == side))
            .select("cluster", "centroid").limit(MAX_CENTRES + 1).collect())
    if not rows:
        raise ValueError(f"no {side} centres saved for model {tag!r}")
    if len(rows) > MAX_CENTRES:
        raise ValueError(f"more than {MAX_CENTRES} centres for model {tag!r}")
    return sorted((int(r["cluster"]), [float(x) for x in r["centroid"]]) for r in rows)


def assign(vectors: DataFrame, centres: Centres, features: str = "features") -> DataFrame:
    """Add ``cluster`` and ``sq_dist`` (squared distance to the nearest centre)."""
    best = nearest_centre(features, centres)
    return (vectors.withColumn("_best", best)
            .withColumn("cluster", F.col("_best.cluster"))
            .withColumn("sq_dist", F.col("_best.sq_dist")).drop("_best"))


def item_clusters(items: DataFrame, catalog: DataFrame, genre_names: dict[int, str],
                  centres: Centres) -> DataFrame:
    """Catalogued items with title, space-joined genres, nearest cluster and sq_dist."""
    joined = assign(items, centres).join(
        catalog.select(F.col("item_id").alias("id"), "title", "genre_flags"), "id")
    return joined.select(F.col("id").alias("item_id"), "title",
                         join_list(decode_flags("genre_flags", genre_names), GENRE_SEPARATOR).alias("genres"),
                         "cluster", "sq_dist")


def user_clusters(users: DataFrame, profiles: DataFrame, centres: Centres) -> DataFrame:
    """Profiled users with age, occupation, nearest cluster and sq_dist."""
    joined = assign(users, centres).join(
        profiles.select(F.col("user_id").alias("id"), "age", "occupation"), "id")
    return joined.select(F.col("id").alias("user_id"), "age", "occupation", "cluster", "sq_dist")


def item_cluster_lookup(items: DataFrame, centres: Centres, item_ids: list[int]) -> DataFrame:
    """The nearest cluster of the requested ids that have vectors."""
    wanted = items.where(F.col("id").isin([int(i) for i in item_ids]))
    return assign(wanted, centres).select(F.col("id").alias("item_id"), "cluster")


def cluster_members(assigned: DataFrame, id_col: str = "item_id") -> DataFrame:
    """One row per non-empty cluster: member count and ascending member ids."""
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.sort_array(F.collect_list(id_col)).alias("item_ids"))


def nearest_members(assigned: DataFrame, id_col: str, n: int = 10) -> DataFrame:
    """The n members closest to each centre, ties by id, numbered from 1.

    ``row_number() <= n`` lets Spark apply a partial per-cluster limit before
    the shuffle, so a cluster with most of the rows still moves only n rows
    per task.
    """
    window = Window.partitionBy("cluster").orderBy(F.col("sq_dist").asc(), F.col(id_col).asc())
    return (assigned.withColumn("rank", F.row_number().over(window))
            .where(F.col("rank") <= n))


def cluster_exemplars(item_assignments: DataFrame, n: int = 10) -> DataFrame:
    return nearest_members(item_assignments, "item_id", n).select(
        "cluster", F.col("rank").cast("int").alias("rank"), "item_id", "title", "genres", "sq_dist")


def within_cluster_cost(vectors: DataFrame, centres: Centres) -> DataFrame:
    """n_vectors and the sum of squared distances to the nearest centre."""
    return assign(vectors, centres).agg(F.count(F.lit(1)).alias("n_vectors"),
                                        F.sum("sq_dist").alias("wcss"))


def centre_distances(vectors: DataFrame, centres: Centres) -> DataFrame:
    """Squared distance from every vector to every centre."""
    exploded = vectors.select("id", F.explode(all_centre_distances("features", centres)).alias("d"))
    return exploded.select(F.col("id").alias("item_id"), F.col("d.cluster").alias("cluster"),
                           F.col("d.sq_dist").alias("sq_dist"))


def user_cluster_profile(user_assignments: DataFrame) -> DataFrame:
    """Per cluster: members, mean known age and most common occupation."""
    sizes = user_assignments.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n_users"),
        F.avg(F.when(F.col("age") > 0, F.col("age"))).alias("avg_age"))
    occ = F.lower(F.trim(F.col("occupation")))
    occ_counts = (user_assignments.where(F.col("occupation").isNotNull())
                  .groupBy("cluster", occ.alias("occupation")).agg(F.count(F.lit(1)).alias("n")))
    top = occ_counts.groupBy("cluster").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), "occupation")).alias("_top"))
    return (sizes.join(top, "cluster", "left")
            .select("cluster", "n_users", "avg_age", F.col("_top.occupation").alias("top_occupation")))


def fit_kmeans(vectors: DataFrame, k: int = 5, max_iter: int = 10, seed: int = 3) -> Centres:
    """Fit k-means|| on the ``features`` column and return the centres."""
    # k-means|| passes over the data once per step and iteration: keep it cached.
    data = vectors.select(array_to_vector("features").alias("vec")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="vec").fit(data)
    finally:
        data.unpersist()
    return [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]


def kmeans_summary(vectors: DataFrame, centres: Centres) -> DataFrame:
    """One row per centre: cluster, centroid, n_members, and the total wcss."""
    assigned = assign(vectors, centres)
    counts = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members"),
                                             F.sum("sq_dist").alias("_cost"))
    spark = vectors.sparkSession
    centre_rows = spark.createDataFrame([(c, v) for c, v in centres],
                                        "cluster int, centroid array<double>")
    table = centre_rows.join(counts, "cluster", "left").fillna(0, ["n_members"])
    total = F.sum(F.coalesce(F.col("_cost"), F.lit(0.0))).over(Window.partitionBy())
    return table.select("cluster", "centroid", "n_members", total.alias("wcss"))
