"""Named jobs over saved cluster centres and k-means fits of latent vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import clustering, genre_stats
from reelcast.plans.common import genre_names
from reelcast.sources import tables
from reelcast.sources.tables import DEFAULT_TAG

# Nearest saved centre per vector in SQL: distances to every centre, ties to the lower cluster.
_NEAREST_SQL = """
{side}_dist AS (
  SELECT f.id, c.cluster,
         list_sum(list_transform(list_zip(f.features, c.centroid), lambda x: (x[1] - x[2]) * (x[1] - x[2])))
           AS sq_dist
  FROM {side}_factors f JOIN centroids c
    ON c.model_tag = '20261201' AND c.side = '{side}'
  WHERE f.model_tag = '20261201'),
{side}_nearest AS (
  SELECT id, cluster, sq_dist FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY sq_dist, cluster) AS rn FROM {side}_dist)
  WHERE rn = 1)
"""
ITEM_NEAREST_SQL = "WITH " + _NEAREST_SQL.format(side="item")
USER_NEAREST_SQL = "WITH " + _NEAREST_SQL.format(side="user")
BOTH_NEAREST_SQL = ITEM_NEAREST_SQL + ", " + _NEAREST_SQL.format(side="user")
_CATALOG_SQL = """,
cat AS (SELECT item_id, any_value(title) AS title, any_value(genre_flags) AS genre_flags
        FROM movies GROUP BY item_id),
item_genre AS (SELECT c.item_id, g.genre_idx, g.genre FROM cat c
               JOIN genres g ON g.genre_idx < len(c.genre_flags) AND c.genre_flags[g.genre_idx + 1] = 1)
"""


def _item_centres(spark, folder, tag):
    return clustering.saved_centres(tables.centroids(spark, folder), tag, "item")


def _user_centres(spark, folder, tag):
    return clustering.saved_centres(tables.centroids(spark, folder), tag, "user")


def item_assignments(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Catalogued movies with title, genres, nearest saved cluster and sq_dist."""
    return clustering.item_clusters(tables.item_factors(spark, folder, tag),
                                    tables.catalog(spark, folder), genre_names(spark, folder),
                                    _item_centres(spark, folder, tag))


def item_clusters(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Each catalogued movie's nearest saved cluster centre."""
    return item_assignments(spark, folder, tag)


ITEM_CLUSTERS_SQL = ITEM_NEAREST_SQL + _CATALOG_SQL + """
SELECT n.id AS item_id, c.title,
       coalesce((SELECT string_agg(genre, ' ' ORDER BY genre_idx) FROM item_genre g
                 WHERE g.item_id = n.id), '') AS genres,
       n.cluster, n.sq_dist
FROM item_nearest n JOIN cat c ON c.item_id = n.id
"""


def user_clusters(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Each profiled user's nearest saved taste cluster."""
    return clustering.user_clusters(tables.user_factors(spark, folder, tag),
                                    tables.user_profiles(spark, folder),
                                    _user_centres(spark, folder, tag))


USER_CLUSTERS_SQL = USER_NEAREST_SQL + """
SELECT n.id AS user_id, p.age, p.occupation, n.cluster, n.sq_dist
FROM user_nearest n JOIN user_profiles p ON p.user_id = n.id
"""


def item_cluster_lookup(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG,
                        item_ids=(1,)) -> DataFrame:
    """The saved cluster of the requested movies."""
    return clustering.item_cluster_lookup(tables.item_factors(spark, folder, tag),
                                          _item_centres(spark, folder, tag), list(item_ids))


ITEM_CLUSTER_LOOKUP_SQL = ITEM_NEAREST_SQL + """
SELECT id AS item_id, cluster FROM item_nearest WHERE id IN (1)
"""


def cluster_members(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Catalogued movies grouped by nearest saved cluster."""
    return clustering.cluster_members(item_assignments(spark, folder, tag))


CLUSTER_MEMBERS_SQL = ITEM_NEAREST_SQL + """
SELECT cluster, count(*) AS n_items, list(id ORDER BY id) AS item_ids
FROM item_nearest WHERE id IN (SELECT item_id FROM movies) GROUP BY cluster
"""


def cluster_exemplars(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG, n: int = 10) -> DataFrame:
    """The n catalogued movies nearest each saved centre."""
    return clustering.cluster_exemplars(item_assignments(spark, folder, tag), n)


CLUSTER_EXEMPLARS_SQL = ITEM_NEAREST_SQL + _CATALOG_SQL + """,
ranked AS (SELECT n.*, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist, id) AS rank
           FROM item_nearest n WHERE id IN (SELECT item_id FROM movies))
SELECT r.cluster, CAST(r.rank AS INTEGER) AS rank, r.id AS item_id, c.title,
       coalesce((SELECT string_agg(genre, ' ' ORDER BY genre_idx) FROM item_genre g
                 WHERE g.item_id = r.id), '') AS genres,
       r.sq_dist
FROM ranked r JOIN cat c ON c.item_id = r.id WHERE r.rank <= 10
"""


def wcss(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Within-cluster sum of squares of the saved item and user clusterings."""
    items = clustering.within_cluster_cost(tables.item_factors(spark, folder, tag),
                                           _item_centres(spark, folder, tag))
    users = clustering.within_cluster_cost(tables.user_factors(spark, folder, tag),
                                           _user_centres(spark, folder, tag))
    return (items.select(F.lit("item").alias("side"), "n_vectors", "wcss")
            .unionByName(users.select(F.lit("user").alias("side"), "n_vectors", "wcss")))


WCSS_SQL = BOTH_NEAREST_SQL + """
SELECT 'item' AS side, count(*) AS n_vectors, sum(sq_dist) AS wcss FROM item_nearest
UNION ALL
SELECT 'user', count(*), sum(sq_dist) FROM user_nearest
"""


def item_centroid_distances(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Squared distance from every movie vector to every saved movie centre."""
    return clustering.centre_distances(tables.item_factors(spark, folder, tag),
                                       _item_centres(spark, folder, tag))


ITEM_CENTROID_DISTANCES_SQL = "WITH " + _NEAREST_SQL.format(side="item") + """
SELECT id AS item_id, cluster, sq_dist FROM item_dist
"""


def user_cluster_profile(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Size, mean age and most common occupation of each saved taste cluster."""
    return clustering.user_cluster_profile(user_clusters(spark, folder, tag))


USER_CLUSTER_PROFILE_SQL = USER_NEAREST_SQL + """,
m AS (SELECT n.cluster, p.age, lower(trim(p.occupation)) AS occ
      FROM user_nearest n JOIN user_profiles p ON p.user_id = n.id),
o AS (SELECT cluster, occ, count(*) AS n FROM m WHERE occ IS NOT NULL GROUP BY 1, 2),
t AS (SELECT cluster, occ FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY n DESC, occ) rn
                                FROM o) WHERE rn = 1)
SELECT m.cluster, count(*) AS n_users, avg(CASE WHEN age > 0 THEN age END) AS avg_age,
       any_value(t.occ) AS top_occupation
FROM m LEFT JOIN t USING (cluster) GROUP BY m.cluster
"""


def genre_cluster_mix(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Members per (saved movie cluster, genre)."""
    items = clustering.assign(tables.item_factors(spark, folder, tag), _item_centres(spark, folder, tag))
    catalog = tables.catalog(spark, folder)
    members = items.join(catalog.select(F.col("item_id").alias("id")), "id", "left_semi")
    return genre_stats.genre_cluster_mix(members, catalog, genre_names(spark, folder))


GENRE_CLUSTER_MIX_SQL = ITEM_NEAREST_SQL + _CATALOG_SQL + """
SELECT n.cluster, g.genre, count(*) AS n_items
FROM item_nearest n JOIN item_genre g ON g.item_id = n.id GROUP BY 1, 2
"""


def genre_affinity_by_cluster(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Mean rating per (saved user taste cluster, genre)."""
    users = clustering.assign(tables.user_factors(spark, folder, tag), _user_centres(spark, folder, tag))
    return genre_stats.genre_affinity_by_cluster(tables.ratings(spark, folder), users,
                                                 tables.catalog(spark, folder),
                                                 genre_names(spark, folder))


GENRE_AFFINITY_BY_CLUSTER_SQL = USER_NEAREST_SQL + _CATALOG_SQL + """
SELECT n.cluster, g.genre, count(*) AS n_rows, avg(r.rating) AS avg_rating
FROM ratings r JOIN user_nearest n ON n.id = r.user_id JOIN item_genre g ON g.item_id = r.item_id
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""


def kmeans_items(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG, k: int = 5,
                 max_iter: int = 10, seed: int = 3) -> DataFrame:
    """Fit k-means to all movie vectors of a model; centres, sizes and total cost."""
    vectors = tables.item_factors(spark, folder, tag)
    return clustering.kmeans_summary(vectors, clustering.fit_kmeans(vectors, k, max_iter, seed))


def kmeans_users(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG, k: int = 5,
                 max_iter: int = 10, seed: int = 3) -> DataFrame:
    """Fit k-means to all user vectors of a model; centres, sizes and total cost."""
    vectors = tables.user_factors(spark, folder, tag)
    return clustering.kmeans_summary(vectors, clustering.fit_kmeans(vectors, k, max_iter, seed))


def fitted_centres(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG, k: int = 5, max_iter: int = 10,
                   seed: int = 3) -> dict[str, clustering.Centres]:
    """Centres of k-means fitted to all movie and all user vectors of a model, by side."""
    return {"item": clustering.fit_kmeans(tables.item_factors(spark, folder, tag), k, max_iter, seed),
            "user": clustering.fit_kmeans(tables.user_factors(spark, folder, tag), k, max_iter, seed)}


def cluster_report(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG, k: int = 5, max_iter: int = 10,
                   n: int = 10, seed: int = 3, centres: dict[str, clustering.Centres] | None = None) -> DataFrame:
    """Fit k-means on both sides unless given its ``centres``, list each cluster's nearest members and the cost."""
    names = genre_names(spark, folder)
    item_vectors = tables.item_factors(spark, folder, tag)
    user_vectors = tables.user_factors(spark, folder, tag)
    centres = centres or fitted_centres(spark, folder, tag, k, max_iter, seed)
    item_centres, user_centres = centres["item"], centres["user"]
    item_cost = clustering.within_cluster_cost(item_vectors, item_centres).select("wcss")
    user_cost = clustering.within_cluster_cost(user_vectors, user_centres).select("wcss")
    items = clustering.item_clusters(item_vectors, tables.catalog(spark, folder), names, item_centres)
    users = clustering.user_clusters(user_vectors, tables.user_profiles(spark, folder), user_centres)
    item_rows = (clustering.nearest_members(items, "item_id", n)
                 .select(F.lit("item").alias("side"), "cluster", "rank", F.col("item_id").alias("id"),
                         F.col("title").alias("label"), "genres", "sq_dist"))
    user_rows = (clustering.nearest_members(users, "user_id", n)
                 .select(F.lit("user").alias("side"), "cluster", "rank", F.col("user_id").alias("id"),
                         F.col("occupation").alias("label"), F.lit(None).cast("string").alias("genres"),
                         "sq_dist"))
    costs = (item_cost.select(F.lit("item").alias("side"), "wcss")
             .unionByName(user_cost.select(F.lit("user").alias("side"), "wcss")))
    # Two rows of costs, one per side: broadcast by construction.
    return (item_rows.unionByName(user_rows).join(F.broadcast(costs), "side")
            .select("side", "cluster", F.col("rank").cast("int").alias("rank"), "id", "label",
                    "genres", "sq_dist", "wcss"))
