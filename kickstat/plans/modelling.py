"""Modelling jobs over the modelling table; each takes ``(spark, data_dir)``.

The chain is: modelling table -> complete rows of 18 features -> seeded
train/test split -> scaling fitted on train rows -> forest and exact k-NN
classifiers of goals -> errors, predictions and profiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kickstat.functions.hashing import TWO_POW_32, md5_bucket
from kickstat.operators import forest as rf
from kickstat.operators import knn
from kickstat.operators import prepare as prep
from kickstat.operators import profile
from kickstat.plans.features import DEFAULT_LEAGUE, training_table
from kickstat.session import fresh_subdir, materialize
from kickstat.sources import tables

KNN_K = 26
KNN_P = 2
KNN_SEARCH_K = 29
KNN_SEARCH_POWERS = [1, 2]
FOREST_FOLDS = 3
KNN_FOLDS = 10
NUMERIC = [*prep.FEATURES, prep.LABEL]


def model_feature_matrix(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Complete modelling rows: keys, 18 numeric features and the goals label."""
    return prep.feature_matrix(training_table(spark, data_dir, league))


def split_rows(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
               seed: int = prep.SEED, test_share: float = prep.TEST_SHARE,
               split_key: str = "row") -> DataFrame:
    return prep.assign_split(model_feature_matrix(spark, data_dir, league), seed, test_share, split_key)


def train_test_assignment(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                          seed: int = prep.SEED, test_share: float = prep.TEST_SHARE,
                          split_key: str = "row") -> DataFrame:
    """Seeded, repeatable train/test split of the complete modelling rows."""
    return split_rows(spark, data_dir, league, seed, test_share, split_key).select(
        *prep.KEYS, "bucket", "split")


def scaled_rows(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                refit: bool = False) -> DataFrame:
    """Scaled rows with ``bucket``.

    The split rows are computed once: the statistics and every model read them.
    """
    return prep.scale(materialize(split_rows(spark, data_dir, league)), refit)


def scaled_features(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                    refit: bool = False) -> DataFrame:
    """Features standardised with train means and population deviations."""
    return scaled_rows(spark, data_dir, league, refit).drop("bucket")


def cv_fold_assignment(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                       k: int = FOREST_FOLDS) -> DataFrame:
    """Stratified cross-validation folds of the training rows."""
    rows = split_rows(spark, data_dir, league).where(F.col("split") == "train")
    return prep.assign_folds(rows, k)


def label_distribution(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Goals classes with counts, shares and the majority-class baseline."""
    return prep.label_counts(model_feature_matrix(spark, data_dir, league))


def _long(spark: SparkSession, data_dir: str, league: str) -> DataFrame:
    """(feature, value) rows, computed once: every profile reads them several times."""
    return materialize(profile.long_form(model_feature_matrix(spark, data_dir, league), NUMERIC))


def feature_histograms(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Freedman-Diaconis density histograms of every feature and the label."""
    return profile.histograms(_long(spark, data_dir, league))


def feature_densities(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Gaussian kernel density curves of every feature and the label."""
    return profile.densities(_long(spark, data_dir, league))


def feature_quantiles_approx(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Approximate 5/25/50/75/95 % quantiles of every feature and the label."""
    return profile.approx_quantiles(_long(spark, data_dir, league))


# ---- k-nearest neighbours ----------------------------------------------------
def _with_vector(rows: DataFrame) -> DataFrame:
    return rows.withColumn("vec", F.array(*prep.FEATURES))


def knn_neighbour_rows(scaled: DataFrame, k: int = KNN_K, p: int = KNN_P,
                       queries: DataFrame | None = None) -> DataFrame:
    """Top-k training rows of each query row (all rows by default)."""
    rows = _with_vector(scaled)
    train = rows.where(F.col("split") == "train")
    q = rows if queries is None else _with_vector(queries)
    return knn.neighbours(q, train, prep.KEYS, "vec", prep.LABEL, k, [p])


def knn_predict(scaled: DataFrame, k: int = KNN_K, p: int = KNN_P) -> DataFrame:
    """keys, split, goals and knn_goal_pred for every row."""
    votes = knn.vote(knn_neighbour_rows(scaled, k, p), prep.KEYS)
    votes = votes.select(*[F.col(f"q_{c}").alias(c) for c in prep.KEYS],
                         F.col("pred").alias("knn_goal_pred"))
    return scaled.select(*prep.KEYS, "split", prep.LABEL).join(votes, prep.KEYS, "left")


def knn_goal_predictions(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                         k: int = KNN_K, p: int = KNN_P) -> DataFrame:
    """Goals predicted by an unweighted vote of the k nearest training rows."""
    return knn_predict(scaled_rows(spark, data_dir, league), k, p)


def knn_neighbours(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                   k: int = KNN_K, p: int = KNN_P) -> DataFrame:
    """Each test row's k nearest training rows with their distances and goals."""
    scaled = scaled_rows(spark, data_dir, league)
    nb = knn_neighbour_rows(scaled, k, p, queries=scaled.where(F.col("split") == "test"))
    return nb.select(*[F.col(f"q_{c}").alias(c) for c in prep.KEYS], "place",
                     *[F.col(f"nb_{c}") for c in prep.KEYS], "distance",
                     F.col("nb_label").alias("nb_goals"))


def knn_search(train_rows: DataFrame, folds: DataFrame, k_max: int = KNN_SEARCH_K,
               powers: list[int] = KNN_SEARCH_POWERS) -> DataFrame:
    """Mean 10-fold accuracy of every (p, k) from one top-k_max search per power.

    Each held-out row's neighbours come from the other folds only; the votes
    for all k are read from prefixes of the same ordered neighbour list.
    """
    rows = _with_vector(train_rows.join(folds.select(*prep.KEYS, "fold"), prep.KEYS))
    nb = knn.neighbours(rows, rows, prep.KEYS, "vec", prep.LABEL, k_max, powers, fold_col="fold")
    votes = knn.prefix_votes(nb, prep.KEYS, k_max)
    truth = rows.select(*[F.col(c).alias(f"q_{c}") for c in prep.KEYS], F.col(prep.LABEL).alias("truth"))
    scored = votes.join(truth, [f"q_{c}" for c in prep.KEYS])
    per_fold = scored.groupBy("p", "k", "q_fold").agg(
        F.avg((F.col("pred") == F.col("truth")).cast("double")).alias("accuracy"))
    mean = per_fold.groupBy("p", "k").agg(F.avg("accuracy").alias("mean_accuracy"))
    # Equal accuracies tie exactly; rounding keeps float noise of the fold means from breaking ties.
    order = Window.orderBy(F.round("mean_accuracy", 12).desc(), F.col("k").asc(), F.col("p").asc())
    return mean.select(F.col("p").cast("int"), F.col("k").cast("int"), "mean_accuracy",
                       F.row_number().over(order).alias("rank"))


def knn_random_search(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Cross-validated accuracy of every neighbour count 1..29 and power 1, 2."""
    train = scaled_rows(spark, data_dir, league).where(F.col("split") == "train")
    return knn_search(train, prep.assign_folds(train, KNN_FOLDS))


def usable_embeddings(emb: DataFrame) -> DataFrame:
    """Labelled vectors without NULL elements and of the most common length."""
    clean = emb.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()
                      & ~F.exists("embedding", lambda x: x.isNull()))
    clean = clean.withColumn("dim", F.size("embedding"))
    lengths = clean.groupBy("dim").agg(F.count(F.lit(1)).alias("n"))
    top = lengths.orderBy(F.col("n").desc(), F.col("dim").asc()).limit(1).select("dim")
    return (clean.join(F.broadcast(top), "dim", "left_semi")
            .withColumn("vec", F.transform("embedding", lambda x: x.cast("double"))))


def knn_embeddings_classify(spark: SparkSession, data_dir: str, k: int = KNN_K, p: int = KNN_P) -> DataFrame:
    """Nearest-neighbour labels of held-out embedding vectors."""
    rows = usable_embeddings(tables.embeddings(spark, data_dir))
    bucket = md5_bucket(F.lit(str(prep.SEED)), F.col("vec_id"))
    rows = rows.withColumn("split", F.when(bucket < F.lit(prep.TEST_SHARE * TWO_POW_32), "test")
                           .otherwise("train"))
    nb = knn.neighbours(rows.where(F.col("split") == "test"), rows.where(F.col("split") == "train"),
                        ["vec_id"], "vec", "label", k, [p])
    votes = knn.vote(nb, ["vec_id"]).select(F.col("q_vec_id").alias("vec_id"), "pred")
    return (rows.where(F.col("split") == "test").select("vec_id", "label")
            .join(votes, "vec_id", "left")
            .select("vec_id", "label", F.col("pred").cast("int").alias("pred")))


# ---- random forest -------------------------------------------------------------
def forest_goal_predictions(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """The chosen forest fitted on train rows; a goals class for every row."""
    return rf.fit_predict(scaled_rows(spark, data_dir, league))


def _forest_search(spark: SparkSession, data_dir: str, league: str,
                   settings: list[rf.ForestSetting]) -> DataFrame:
    train = scaled_rows(spark, data_dir, league).where(F.col("split") == "train")
    folds = prep.assign_folds(train, FOREST_FOLDS)
    scores, _best = rf.cross_validate(train.join(folds.select(*prep.KEYS, "fold"), prep.KEYS),
                                      settings, FOREST_FOLDS)
    return scores


def forest_random_search(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """3-fold accuracy of 100 seeded random settings of the 4,320-setting space."""
    return _forest_search(spark, data_dir, league,
                          rf.sample_settings(rf.RANDOM_SPACE, rf.RANDOM_CANDIDATES))


def forest_grid_search(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """3-fold accuracy of every setting of the narrow 168-setting grid."""
    return _forest_search(spark, data_dir, league, rf.grid(rf.GRID_SPACE))


# ---- comparison and published tables ---------------------------------------------
def predictions(scaled: DataFrame) -> DataFrame:
    """Both models' predictions per row: keys, split, goals, goal_pred, knn_goal_pred."""
    forest = rf.fit_predict(scaled).select(*prep.KEYS, "goal_pred")
    near = knn_predict(scaled).select(*prep.KEYS, "knn_goal_pred")
    return (scaled.select(*prep.KEYS, "split", prep.LABEL)
            .join(forest, prep.KEYS, "left").join(near, prep.KEYS, "left"))


def long_predictions(both: DataFrame) -> DataFrame:
    return both.select("split", prep.LABEL, F.inline(F.array(
        F.struct(F.lit("forest").alias("model"), F.col("goal_pred").alias("predicted")),
        F.struct(F.lit("knn").alias("model"), F.col("knn_goal_pred").alias("predicted")))))


def publish_predictions(scaled: DataFrame, both: DataFrame, path: str | None) -> DataFrame:
    """Write the test rows with features and predictions as Parquet; returns the written table.

    The folder must be new; without one a new folder below the shared folder is taken.
    """
    spark = scaled.sparkSession
    path = path or fresh_subdir(spark, "test-predictions")
    test = scaled.where(F.col("split") == "test")
    (test.join(both.select(*prep.KEYS, "goal_pred", "knn_goal_pred"), prep.KEYS, "left")
     .select(*prep.KEYS, *prep.FEATURES, "goal_pred", prep.LABEL, "knn_goal_pred").write.parquet(path))
    return spark.read.parquet(path)


def model_comparison(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                     publish_to: str | None = None) -> DataFrame:
    """Train and test mean squared error of both classifiers; publishes the test predictions."""
    scaled = scaled_rows(spark, data_dir, league)
    both = materialize(predictions(scaled))
    publish_predictions(scaled, both, publish_to)
    return long_predictions(both).groupBy("model", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.pow(F.col(prep.LABEL) - F.col("predicted"), 2)).alias("mse"))


def prediction_table(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE,
                     publish_to: str | None = None) -> DataFrame:
    """The published test rows: scaled features, both models' predictions and the actual goals."""
    scaled = scaled_rows(spark, data_dir, league)
    return publish_predictions(scaled, predictions(scaled), publish_to)


def prediction_confusion(spark: SparkSession, data_dir: str, league: str = DEFAULT_LEAGUE) -> DataFrame:
    """Counts of (actual, predicted) goals per model and split."""
    scaled = scaled_rows(spark, data_dir, league)
    err = long_predictions(predictions(scaled))
    return err.groupBy("model", "split", prep.LABEL, "predicted").agg(
        F.count(F.lit(1)).alias("rows"))
