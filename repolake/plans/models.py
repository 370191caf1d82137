"""Models over the lake: star anomalies, language-mix clusters, language imputation and
archive risk. Features are DataFrame expressions; estimators are Spark ML's, so training
and scoring run distributed in the JVM."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repolake.operators.features import (
    ACTIVITY_FEATURES, activity_features, language_mix, name_tokens, star_changes,
)
from repolake.lake import ensure_checkpoint_dir
from repolake.operators.lookup import bounded_lookup, keep_values
from repolake.operators.snapshots import latest_run_id, observe, observe_by_id
from repolake.sources.tables import read_repo_snapshots, read_scan_runs

# Scale of the median absolute deviation that makes it estimate a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def flag_star_anomalies(changes: DataFrame, threshold: float = 5.0, min_change: int = 10) -> DataFrame:
    """Flag changes far from the repository's own typical change.

    Baseline is the median of the repository's run-to-run changes and spread their
    median absolute deviation (both per repository, so the group is one repository's
    runs). A change is flagged when it differs from the baseline by at least
    ``min_change`` stars and by more than ``threshold`` robust standard deviations
    (any such difference counts when the spread is 0).
    """
    per_repo = Window.partitionBy("id")
    with_base = changes.withColumn("baseline", F.percentile_approx("delta", 0.5, 10_000).over(per_repo))
    dev = F.abs(F.col("delta") - F.col("baseline"))
    with_spread = with_base.withColumn("spread", F.percentile_approx(dev, 0.5, 10_000).over(per_repo))
    sigma = F.col("spread") * F.lit(MAD_TO_SIGMA)
    score = F.when(sigma > 0, (F.col("delta") - F.col("baseline")) / sigma)
    flagged = (dev >= F.lit(min_change)) & (F.col("spread").isNull() | (F.col("spread") == 0)
                                            | (F.abs(score) > F.lit(threshold)))
    return (with_spread.withColumn("score", score.cast("double"))
                       .where(flagged)
                       .select("id", "run_id", "prev_run_id", "organization", "name", "prev_stars",
                               "stargazers_count", "delta", F.col("baseline").cast("double"),
                               F.col("spread").cast("double"), "score"))


def star_anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = 5.0,
                       min_change: int = 10) -> DataFrame:
    """Run-to-run star changes that are abnormal for their repository."""
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    return flag_star_anomalies(star_changes(obs), threshold, min_change)


def cluster_language_mix(obs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of organizations by the shares of their repositories' languages.

    Features are the shares of every language and of no language. Returns organization,
    cluster, repositories and the organization's dominant language: the most frequent one,
    of equally frequent ones the most common overall, and NULL where no repository has one.
    """
    languages = [r[0] for r in (obs.where(F.col("language").isNotNull()).groupBy("language").count()
                                .orderBy(F.col("count").desc(), F.col("language")).collect())]
    ensure_checkpoint_dir(obs.sparkSession)
    mix = language_mix(obs, languages).checkpoint(eager=True)
    shares = [c for c in mix.columns if c.startswith("share_")]
    n_orgs = mix.count()
    assembled = VectorAssembler(inputCols=shares, outputCol="features").transform(mix)
    model = KMeans(k=max(1, min(k, n_orgs)), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(assembled)
    named = F.array(*shares[:len(languages)])
    dominant = F.when(F.array_max(named) > 0, F.get(
        F.lit(languages), F.array_position(named, F.array_max(named)).cast("int") - 1)) if languages else F.lit(None)
    return model.transform(assembled).select(
        "organization", F.col("cluster").cast("int"), F.col("repos").cast("bigint"),
        dominant.cast("string").alias("dominant_language"))


def org_language_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Organizations clustered by the language mix of their repositories in the newest run."""
    snapshots = read_repo_snapshots(spark, data_dir)
    obs = observe(snapshots.where(F.col("run_id") == F.lit(latest_run_id(snapshots))))
    return cluster_language_mix(obs, k)


def fit_language_model(known: DataFrame, features: int = 1 << 14, smoothing: float = 0.5):
    """Multinomial naive Bayes from name words and organization to language."""
    tokens = known.withColumn("tokens", name_tokens())
    indexer = StringIndexer(inputCol="language", outputCol="label", handleInvalid="skip").fit(tokens)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=features)
    model = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(tf.transform(indexer.transform(tokens)))
    return tf, indexer, model


def predict_language(fitted, rows: DataFrame) -> DataFrame:
    """Add ``predicted_language`` and ``confidence`` (the model's probability for it)."""
    tf, indexer, model = fitted
    scored = model.transform(tf.transform(rows.withColumn("tokens", name_tokens())))
    back = IndexToString(inputCol="prediction", outputCol="predicted_language", labels=indexer.labels)
    return (back.transform(scored)
                .withColumn("confidence", F.array_max(vector_to_array("probability")))
                .drop("tokens", "features", "rawPrediction", "probability", "prediction"))


def language_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A predicted language for each repository whose latest observation has none.

    Trained on the latest observation of every repository that has a language, from
    the words of its name and its organization. The per-repository table is
    checkpointed once, so fitting and scoring do not recompute it.
    """
    ensure_checkpoint_dir(spark)
    obs = observe_by_id(read_repo_snapshots(spark, data_dir))
    latest = (obs.groupBy("id").agg(F.max_by(F.struct("organization", "name", "language"), "run_id")
                                     .alias("_l"))
                 .select("id", "_l.organization", "_l.name", "_l.language")
                 .checkpoint(eager=True))
    fitted = fit_language_model(latest.where(F.col("language").isNotNull()))
    missing = latest.where(F.col("language").isNull()).drop("language")
    return predict_language(fitted, missing).select("id", "organization", "name", "predicted_language",
                                                    "confidence")


def forecast_stars(series: DataFrame, horizon: int) -> DataFrame:
    """``(id, last_stars, predicted_stars)``: each repository's stars ``horizon`` days after ``as_of``.

    ``series`` holds ``(id, run_id, date, as_of, stargazers_count)``. The line fitted to a
    repository's observations gives its growth per day, which continues from its last one. A
    repository seen on one date only keeps its stars.
    """
    day = F.datediff("date", F.lit("2000-01-01").cast("date"))
    ahead = F.datediff("as_of", "date") + F.lit(horizon)
    fitted = series.groupBy("id").agg(
        F.max_by(F.struct("stargazers_count", ahead.alias("ahead")), "run_id").alias("last"),
        F.regr_slope(F.col("stargazers_count").cast("double"), day.cast("double")).alias("slope"))
    slope = F.coalesce(F.nanvl("slope", F.lit(0.0)), F.lit(0.0))
    return fitted.select("id", F.col("last.stargazers_count").alias("last_stars"), F.greatest(
        F.lit(0.0), F.col("last.stargazers_count") + slope * F.col("last.ahead")).alias("predicted_stars"))


def star_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2024-03-23", horizon: int = 7) -> DataFrame:
    """Every repository's expected stars ``horizon`` days after ``cutoff``, from its observations up to then."""
    day = F.lit(str(cutoff)).cast("date")
    runs = read_scan_runs(spark, data_dir).where(F.col("run_date") <= day).select("run_id", F.col("run_date").alias("date"))
    obs = observe_by_id(keep_values(read_repo_snapshots(spark, data_dir), "run_id", runs.select("run_id")))
    series = obs.where(F.col("stargazers_count").isNotNull()).join(bounded_lookup(runs), "run_id")
    return forecast_stars(series.withColumn("as_of", day), horizon).select(
        "id", "last_stars", F.date_add(day, horizon).alias("forecast_date"), "predicted_stars")


def archive_examples(obs: DataFrame, run_starts: DataFrame) -> DataFrame:
    """Observations of active repositories with features and ``label``: 1 when a later
    observation of the repository is archived."""
    later = Window.partitionBy("id").orderBy("run_id").rowsBetween(1, Window.unboundedFollowing)
    labelled = obs.withColumn("_future", F.max(F.col("archived").cast("int")).over(later))
    active = labelled.where(~F.coalesce(F.col("archived"), F.lit(False)))
    with_time = active.join(run_starts, "run_id")
    return (activity_features(with_time, F.col("started_at"))
            .withColumn("label", F.coalesce(F.col("_future"), F.lit(0)).cast("double")))


def fit_archive_model(examples: DataFrame, reg: float = 0.01):
    """Scaled logistic regression on the activity features."""
    assembled = VectorAssembler(inputCols=ACTIVITY_FEATURES, outputCol="raw").transform(examples)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(assembled)
    model = LogisticRegression(regParam=reg, maxIter=50, tol=1e-4, labelCol="label").fit(scaler.transform(assembled))
    return scaler, model


def score_archive(fitted, rows: DataFrame) -> DataFrame:
    """Add ``score``, the predicted chance of being archived later.

    The fitted scaler and coefficients are folded into one column expression,
    sigmoid(b + sum(w_i / std_i * x_i)), so scoring is plain built-in arithmetic in
    generated code rather than a model UDF.
    """
    scaler, model = fitted
    weights = model.coefficients.toArray()
    stds = scaler.std.toArray()
    z = F.lit(float(model.intercept))
    for name, w, sd in zip(ACTIVITY_FEATURES, weights, stds):
        if sd > 0:
            z = z + F.lit(float(w / sd)) * F.col(name)
    return rows.withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-z)))


def archive_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each active repository of the newest run, scored by its chance of being archived later.

    Trained on earlier runs' active observations, labelled by whether the repository
    was archived in a later run. The feature table is checkpointed once to the shared
    folder, so the estimator's passes do not recompute deduplication and windows.
    """
    ensure_checkpoint_dir(spark)
    snapshots = read_repo_snapshots(spark, data_dir)
    newest = latest_run_id(snapshots)
    obs = observe_by_id(snapshots)
    starts = bounded_lookup(read_scan_runs(spark, data_dir).select("run_id", "started_at"))
    columns = ["id", "run_id", "organization", "name", "label", *ACTIVITY_FEATURES]
    examples = archive_examples(obs, starts).select(*columns).checkpoint(eager=True)
    fitted = fit_archive_model(examples.where(F.col("run_id") < F.lit(newest)))
    current = examples.where(F.col("run_id") == F.lit(newest))
    return score_archive(fitted, current).select("id", "organization", "name", "score")
