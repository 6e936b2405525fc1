"""Named jobs over saved factor models: loading, saving, scoring and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.operators import genre_stats, ranking, scoring
from reelcast.plans.common import genre_names, saved_model
from reelcast.sources import models, tables
from reelcast.sources.tables import DEFAULT_TAG

# Shared SQL pieces: the model's vectors and the sequential dot product.
_MODEL_VIEWS = """
WITH u AS (SELECT id, features FROM user_factors WHERE model_tag = '20261201'),
     i AS (SELECT id, features FROM item_factors WHERE model_tag = '20261201')
"""


def load_factor_model(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG,
                      model_path: str | None = None) -> DataFrame:
    """side, id, features of one saved model, checked for presence and equal lengths.

    ``model_path`` reads a model folder instead of the two-table layout.
    """
    model = models.load_model(spark, model_path) if model_path else saved_model(spark, folder, tag)
    return model.as_rows()


LOAD_FACTOR_MODEL_SQL = """
SELECT 'user' AS side, id, features FROM user_factors WHERE model_tag = '20261201'
UNION ALL
SELECT 'item' AS side, id, features FROM item_factors WHERE model_tag = '20261201'
"""


def save_factor_model(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG,
                      out_root: str | None = None, overwrite: bool = False) -> DataFrame:
    """Write ``ALSmodel_<tag>`` and report vectors and rank per side, as read back.

    Without ``out_root`` the folder goes below the session's checkpoint folder.
    """
    from reelcast.session import run_folder
    model = saved_model(spark, folder, tag)
    target = models.model_folder(out_root or run_folder(spark, "models"), tag)
    models.save_model(spark, model, target, overwrite)
    back = models.load_model(spark, target)
    return (back.as_rows().groupBy("side")
            .agg(F.count(F.lit(1)).alias("n_vectors"), F.max(F.size("features")).alias("rank")))


SAVE_FACTOR_MODEL_SQL = """
SELECT 'user' AS side, count(*) AS n_vectors, max(len(features))::INTEGER AS rank
FROM user_factors WHERE model_tag = '20261201'
UNION ALL
SELECT 'item', count(*), max(len(features))::INTEGER FROM item_factors WHERE model_tag = '20261201'
"""


def predict_ratings(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """A prediction for every distinct rated pair the model knows."""
    return scoring.predict_ratings(tables.ratings(spark, folder), saved_model(spark, folder, tag))


PREDICT_RATINGS_SQL = _MODEL_VIEWS + """
SELECT p.user_id, p.item_id, list_dot_product(u.features, i.features) AS prediction
FROM (SELECT DISTINCT user_id, item_id FROM ratings) p
JOIN u ON u.id = p.user_id JOIN i ON i.id = p.item_id
"""


def actual_vs_predicted(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Each non-null rating row next to the model's prediction."""
    return scoring.actual_vs_predicted(tables.ratings(spark, folder), saved_model(spark, folder, tag))


ACTUAL_VS_PREDICTED_SQL = _MODEL_VIEWS + """
SELECT r.user_id, r.item_id, r.rating, list_dot_product(u.features, i.features) AS prediction
FROM ratings r JOIN u ON u.id = r.user_id JOIN i ON i.id = r.item_id
WHERE r.rating IS NOT NULL
"""


def model_rmse(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Rows scored and RMSE of the model over all scorable ratings."""
    return scoring.model_rmse(tables.ratings(spark, folder), saved_model(spark, folder, tag))


MODEL_RMSE_SQL = _MODEL_VIEWS + """
SELECT count(*) AS n_scored,
       sqrt(avg(power(r.rating - list_dot_product(u.features, i.features), 2))) AS rmse
FROM ratings r JOIN u ON u.id = r.user_id JOIN i ON i.id = r.item_id
WHERE r.rating IS NOT NULL
"""


def held_out_rmse(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """RMSE on the training and held-out sides of the hash split."""
    return scoring.held_out_rmse(tables.ratings(spark, folder), saved_model(spark, folder, tag))


HELD_OUT_RMSE_SQL = _MODEL_VIEWS + """,
     s AS (SELECT CASE WHEN ('0x' || substr(md5('7856:' || r.user_id || ':' || r.item_id), 1, 8))::BIGINT
                            / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split,
                  power(r.rating - list_dot_product(u.features, i.features), 2) AS sq
           FROM ratings r JOIN u ON u.id = r.user_id JOIN i ON i.id = r.item_id
           WHERE r.rating IS NOT NULL),
     names AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
SELECT names.split, count(s.sq) AS n_scored, sqrt(avg(s.sq)) AS rmse
FROM names LEFT JOIN s USING (split) GROUP BY names.split
"""


def model_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage and error of every saved model on the same ratings."""
    return scoring.model_compare(tables.ratings(spark, folder), tables.user_factors(spark, folder),
                                 tables.item_factors(spark, folder))


MODEL_COMPARE_SQL = """
WITH tags AS (SELECT model_tag FROM user_factors UNION SELECT model_tag FROM item_factors),
     uc AS (SELECT f.model_tag, count(*) AS users_covered
            FROM (SELECT DISTINCT user_id FROM ratings) r JOIN user_factors f ON f.id = r.user_id
            GROUP BY 1),
     ic AS (SELECT f.model_tag, count(*) AS items_covered
            FROM (SELECT DISTINCT item_id FROM ratings) r JOIN item_factors f ON f.id = r.item_id
            GROUP BY 1),
     e AS (SELECT u.model_tag, count(*) AS n_scored,
                  sqrt(avg(power(r.rating - list_dot_product(u.features, i.features), 2))) AS rmse
           FROM ratings r JOIN user_factors u ON u.id = r.user_id
           JOIN item_factors i ON i.id = r.item_id AND i.model_tag = u.model_tag
           WHERE r.rating IS NOT NULL GROUP BY 1)
SELECT tags.model_tag, coalesce(users_covered, 0) AS users_covered,
       coalesce(items_covered, 0) AS items_covered, coalesce(n_scored, 0) AS n_scored, rmse
FROM tags LEFT JOIN uc USING (model_tag) LEFT JOIN ic USING (model_tag) LEFT JOIN e USING (model_tag)
"""


def cold_start_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rated users and movies each saved model cannot score."""
    return scoring.cold_start_report(tables.ratings(spark, folder), tables.user_factors(spark, folder),
                                     tables.item_factors(spark, folder))


COLD_START_REPORT_SQL = """
WITH tags AS (SELECT model_tag FROM user_factors UNION SELECT model_tag FROM item_factors),
     ru AS (SELECT DISTINCT user_id FROM ratings), ri AS (SELECT DISTINCT item_id FROM ratings)
SELECT t.model_tag,
       (SELECT count(*) FROM ru) AS users_rated,
       (SELECT count(*) FROM ru WHERE user_id NOT IN
          (SELECT id FROM user_factors f WHERE f.model_tag = t.model_tag)) AS users_cold,
       (SELECT count(*) FROM ri) AS items_rated,
       (SELECT count(*) FROM ri WHERE item_id NOT IN
          (SELECT id FROM item_factors f WHERE f.model_tag = t.model_tag)) AS items_cold,
       (SELECT count(*) FROM ratings r WHERE
          r.user_id NOT IN (SELECT id FROM user_factors f WHERE f.model_tag = t.model_tag)
          OR r.item_id NOT IN (SELECT id FROM item_factors f WHERE f.model_tag = t.model_tag))
         AS rows_unscorable
FROM tags t
"""


def users_with_factors(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Profiles of users the model knows, with their vectors."""
    users = tables.user_factors(spark, folder, tag).select(F.col("id").alias("user_id"), "features")
    return (tables.user_profiles(spark, folder).join(users, "user_id")
            .select("user_id", "age", "occupation", "features"))


USERS_WITH_FACTORS_SQL = """
SELECT p.user_id, p.age, p.occupation, f.features
FROM user_profiles p JOIN user_factors f ON f.id = p.user_id AND f.model_tag = '20261201'
"""


def items_with_factors(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Catalogued movies the model knows, with title, genre names and vectors."""
    return genre_stats.items_with_factors(tables.catalog(spark, folder), genre_names(spark, folder),
                                          tables.item_factors(spark, folder, tag))


def rating_residuals_by_genre(spark: SparkSession, folder: str, tag: str = DEFAULT_TAG) -> DataFrame:
    """Where the model predicts worst: residuals per genre."""
    scored = scoring.actual_vs_predicted(tables.ratings(spark, folder), saved_model(spark, folder, tag))
    return genre_stats.rating_residuals_by_genre(scored, tables.catalog(spark, folder),
                                                 genre_names(spark, folder))


def baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the mean and bias baselines, the bar a factor model must clear."""
    return scoring.baseline_rmse(tables.ratings(spark, folder))


BASELINE_RMSE_SQL = """
WITH r AS (SELECT user_id, item_id, rating,
                  ('0x' || substr(md5('7856:' || user_id || ':' || item_id), 1, 8))::BIGINT
                    / 4294967296.0 < 0.7 AS is_train
           FROM ratings WHERE rating IS NOT NULL),
mu AS (SELECT avg(rating) AS mu FROM r WHERE is_train),
bi AS (SELECT item_id, avg(rating - mu) AS bi FROM r, mu WHERE is_train GROUP BY item_id),
bu AS (SELECT user_id, avg(rating - mu - coalesce(bi, 0)) AS bu
       FROM r CROSS JOIN mu LEFT JOIN bi USING (item_id) WHERE is_train GROUP BY user_id),
s AS (SELECT CASE WHEN is_train THEN 'train' ELSE 'test' END AS split, rating - mu AS em,
             rating - mu - coalesce(bi, 0) - coalesce(bu, 0) AS eb
      FROM r CROSS JOIN mu LEFT JOIN bi USING (item_id) LEFT JOIN bu USING (user_id))
SELECT split, count(*) AS n_scored, sqrt(avg(em * em)) AS rmse_mean, sqrt(avg(eb * eb)) AS rmse_bias
FROM s GROUP BY split
"""


def ranking_quality(spark: SparkSession, folder: str, n: int = 5, min_rating: float = 5.0) -> DataFrame:
    """How often each saved model's n best movies contain the held-out movies that users love."""
    return ranking.ranking_quality(tables.ratings(spark, folder), tables.user_factors(spark, folder),
                                   tables.item_factors(spark, folder), n, min_rating)


RANKING_QUALITY_SQL = """
WITH split AS (SELECT user_id, item_id, rating,
                      CAST('0x' || substr(md5('7856:' || user_id || ':' || item_id), 1, 8) AS BIGINT)
                        / 4294967296 < 0.7 AS is_train FROM ratings),
     relevant AS (SELECT DISTINCT user_id, item_id FROM split
                  WHERE NOT is_train AND rating >= 5 AND NOT isnan(rating)),
     wanted AS (SELECT user_id, count(*) AS n FROM relevant GROUP BY user_id),
     u AS (SELECT f.model_tag, f.id, f.features, w.n FROM user_factors f JOIN wanted w ON w.user_id = f.id),
     s AS (SELECT u.model_tag, u.id AS user_id, i.id AS item_id, list_dot_product(u.features, i.features) AS score
           FROM u JOIN item_factors i USING (model_tag)
           WHERE NOT EXISTS (SELECT 1 FROM split t WHERE t.is_train AND t.user_id = u.id AND t.item_id = i.id)),
     top AS (SELECT *, row_number() OVER (PARTITION BY model_tag, user_id ORDER BY score DESC, item_id) AS rank
             FROM s QUALIFY rank <= 5),
     hits AS (SELECT model_tag, user_id, count(*) AS h, sum(1 / log2(rank + 1)) AS gain
              FROM top JOIN relevant USING (user_id, item_id) GROUP BY 1, 2),
     each AS (SELECT u.model_tag, u.n, coalesce(h, 0) AS h, coalesce(gain, 0)
                     / list_sum(list_transform(range(1, least(u.n, 5) + 1), lambda r: 1 / log2(r + 1))) AS ndcg
              FROM u LEFT JOIN hits ON hits.model_tag = u.model_tag AND hits.user_id = u.id),
     tags AS (SELECT model_tag FROM user_factors INTERSECT SELECT model_tag FROM item_factors)
SELECT t.model_tag, count(h) AS n_users, avg(CAST(h > 0 AS INTEGER)) AS hit_rate, avg(h / 5) AS precision,
       avg(h / n) AS recall, avg(ndcg) AS ndcg
FROM tags t LEFT JOIN each USING (model_tag) GROUP BY 1
"""
