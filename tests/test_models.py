"""Models on made-up data with a planted signal, checked by brute force or held-out quality."""

import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from repolake.operators.features import ACTIVITY_FEATURES
from repolake.operators.snapshots import observe_by_id
from repolake.plans import models
from repolake.sources.tables import read_repo_snapshots, read_scan_runs


def _lower_median(values):
    s = sorted(values)
    return s[math.ceil(0.5 * len(s)) - 1]


def test_star_anomalies_match_brute_force(spark):
    rnd = random.Random(5)
    series = {1: [rnd.randint(0, 3) for _ in range(12)], 2: [5] * 12, 3: [rnd.randint(0, 3) for _ in range(12)]}
    series[1][7] = 400
    series[2][3] = 60
    series[3][2] = -90
    rows = [(i, r + 1, r, "ORG", f"r{i}", 100, 100 + d, d) for i, ds in series.items() for r, d in enumerate(ds)]
    changes = spark.createDataFrame(rows, "id bigint, run_id bigint, prev_run_id bigint, organization string, "
                                          "name string, prev_stars int, stargazers_count int, delta int")
    got = {(r.id, r.run_id) for r in models.flag_star_anomalies(changes, 5.0, 10).collect()}
    expected = set()
    for i, ds in series.items():
        base = _lower_median(ds)
        spread = _lower_median([abs(d - base) for d in ds])
        for r, d in enumerate(ds):
            dev = abs(d - base)
            if dev >= 10 and (spread == 0 or dev / (1.4826 * spread) > 5.0):
                expected.add((i, r + 1))
    assert got == expected and {(1, 8), (2, 4), (3, 3)} <= got


def test_language_mix_clusters_recover_planted_groups(spark):
    mixes = {"py": ["Python"] * 8 + ["Shell"] * 2, "jv": ["Java"] * 7 + ["Kotlin"] * 3,
             "go": ["Go"] * 6 + [None] * 4}
    rows, n = [], 0
    for group, langs in mixes.items():
        for k in range(4):
            for lang in langs * (k + 1):
                n += 1
                rows.append((n, f"{group.upper()}-{k}", lang))
    obs = spark.createDataFrame(rows, "id bigint, organization string, language string")
    out = models.cluster_language_mix(obs, k=3).collect()
    clusters = {}
    for r in out:
        clusters.setdefault(r.organization.split("-")[0], set()).add(r.cluster)
    assert all(len(c) == 1 for c in clusters.values())
    assert len({next(iter(c)) for c in clusters.values()}) == 3


def test_language_model_held_out_accuracy(spark):
    rnd = random.Random(11)
    hints = {"Python": ["py", "django", "notebook"], "Rust": ["rs", "cargo", "tokio"],
             "JavaScript": ["js", "react", "node"]}
    words = ["core", "api", "tool", "lab", "service", "agent"]
    rows = []
    for i in range(900):
        lang = rnd.choice(list(hints))
        name = f"{rnd.choice(words)}-{rnd.choice(hints[lang])}-{rnd.choice(words)}"
        if rnd.random() < 0.1:
            lang = rnd.choice(list(hints))
        rows.append((i, f"ORG{i % 5}", name, lang))
    df = spark.createDataFrame(rows, "id bigint, organization string, name string, language string")
    train, test = df.randomSplit([0.75, 0.25], seed=2)
    pred = models.predict_language(models.fit_language_model(train), test)
    accuracy = pred.select(F.avg((F.col("predicted_language") == F.col("language")).cast("double"))).first()[0]
    majority = max(test.groupBy("language").count().collect(), key=lambda r: r[1])[1] / test.count()
    assert accuracy > 0.85 and accuracy > majority + 0.3


def test_archive_model_held_out_auc(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(1500):
        stale = rnd.uniform(0, 2000)
        stars = rnd.uniform(0, 8)
        p = 1 / (1 + math.exp(-(stale / 300 - 3 - stars / 4)))
        label = 1.0 if rnd.random() < p else 0.0
        rows.append((i, stale, rnd.uniform(0, 4000), stars, rnd.uniform(0, 5), rnd.uniform(0, 3),
                     rnd.uniform(0, 10), float(rnd.random() < 0.1), label))
    df = spark.createDataFrame(rows, ["id", *ACTIVITY_FEATURES, "label"])
    train, test = df.randomSplit([0.7, 0.3], seed=4)
    scored = models.score_archive(models.fit_archive_model(train), test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="score").evaluate(scored)
    assert auc > 0.8


def test_dominant_language_is_a_language(spark):
    rows = [("A", None)] * 5 + [("A", "Zig"), ("B", None), ("C", "Go"), ("C", "Go"), ("C", "Zig")]
    out = models.cluster_language_mix(spark.createDataFrame(rows, "organization string, language string"), k=2)
    assert {r.organization: r.dominant_language for r in out.collect()} == {"A": "Zig", "B": None, "C": "Go"}


def test_star_forecast_halves_the_error_of_no_change(spark, sf001):
    forecast = models.star_forecast(spark, sf001)
    later = observe_by_id(read_repo_snapshots(spark, sf001)).join(
        read_scan_runs(spark, sf001).where("run_date = DATE '2024-03-30'"), "run_id").groupBy("id").agg(
        F.max_by("stargazers_count", "run_id").alias("actual"))
    error, plain = forecast.join(later, "id").select(
        F.sum(F.abs(F.col("actual") - F.col("predicted_stars"))), F.sum(F.abs(F.col("actual") - F.col("last_stars")))).first()
    assert 0 < error <= plain / 2
    assert forecast.where("predicted_stars IS NULL OR predicted_stars < 0 OR isnan(predicted_stars)").count() == 0


def test_languages_that_differ_in_case_are_apart(spark):
    from repolake.operators.features import language_mix
    rows = [("A", "Python"), ("A", "python"), ("A", "Python"), ("A", None), ("B", "Go")]
    mix = language_mix(spark.createDataFrame(rows, "organization string, language string"), ["Python", "python"])
    assert sorted(map(tuple, mix.collect())) == [("A", 4, 0.5, 0.25, 0.0, 0.25), ("B", 1, 0.0, 0.0, 1.0, 0.0)]
