"""Learning jobs on engagement features: withdrawal risk, result forecasting and
student clustering, all trained with Spark ML on features built by Spark.

Held-out rows are chosen by id (``id % 5 == 0``) so the split is stable and
needs no sampling pass; nothing held out feeds a training feature.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.functions import class_key, kind_key, parse_int_part
from batchflow.operators import broadcast_if_small, cut_lineage
from batchflow.paths import fresh_dir
from batchflow.plans.common import current_students, first_scans, table_job, valid_results
from batchflow.plans.io import read_back
from batchflow.spec import CodeStep, Sink


def is_held_out(c) -> F.Column:
    """Rows whose id is a multiple of five form the test set."""
    return (F.col(c) % 5) == 0


def scan_features(attendance: DataFrame) -> DataFrame:
    """Per badge: distinct scans, absence and lateness rates, and days seen."""
    s = first_scans(attendance.where(F.col("student_id").isNotNull()), ["student_id", "kind", "scanned_at"]).select(
        "student_id", kind_key("kind").alias("k"), F.to_date("scanned_at").alias("day"))
    return s.groupBy("student_id").agg(
        F.count(F.lit(1)).alias("scans"),
        (F.count(F.when(F.col("k") == "absent", 1)) / F.count(F.lit(1))).alias("absent_rate"),
        (F.count(F.when(F.col("k") == "late", 1)) / F.count(F.lit(1))).alias("late_rate"),
        F.count_distinct("day").alias("days_seen"))


def result_features(scores: DataFrame) -> DataFrame:
    """Per student: results, valid results, mean percent and its spread."""
    v = valid_results(scores, ["student_id", "pct"]).where(F.col("student_id").isNotNull())
    return v.groupBy("student_id").agg(F.count(F.lit(1)).alias("n_valid"), F.avg("pct").alias("avg_pct"),
                                       F.stddev_samp("pct").alias("sd_pct"))


def _assemble(features: list[str]) -> list:
    filled = [f"{c}_f" for c in features]
    return [Imputer(inputCols=features, outputCols=filled, strategy="mean"),
            VectorAssembler(inputCols=filled, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)]


WITHDRAWAL_FEATURES = ["scans", "absent_rate", "late_rate", "days_seen", "n_valid", "avg_pct", "sd_pct",
                       "versions", "age_num"]


def withdrawal_table(students: DataFrame, attendance: DataFrame, scores: DataFrame) -> DataFrame:
    """One row per labelled current student (badge 1 excluded) with engagement features."""
    cur = current_students(students).where(F.col("withdrew").isNotNull() & (F.col("student_id") != 1)).select(
        "student_id", F.col("withdrew").alias("label"), "versions", parse_int_part("age").cast("double").alias("age_num"))
    t = cur.join(scan_features(attendance), "student_id", "left").join(result_features(scores), "student_id", "left")
    return t.select("student_id", "label", *[F.col(c).cast("double").alias(c) for c in WITHDRAWAL_FEATURES])


def withdrawal_model(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression on engagement features predicting withdrawal; held-out students scored.

    The fitted pipeline (imputation, scaling, model) is saved under the work
    folder, and the test predictions are written next to it and read back.
    """
    root = fresh_dir(spark, "withdrawal_model")
    model_dir = f"{root}/model"

    def train_and_score(students, attendance, scores):
        # Stored, since every training step reads the features anew.
        data = cut_lineage(spark, withdrawal_table(students, attendance, scores), "withdrawal_features")
        train = data.where(~is_held_out("student_id")).withColumn("label", F.col("label").cast("double"))
        test = data.where(is_held_out("student_id"))
        pipe = Pipeline(stages=_assemble(WITHDRAWAL_FEATURES) + [
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)])
        model = pipe.fit(train)
        model.write().overwrite().save(model_dir)
        scored = model.transform(test)
        return scored.select("student_id", F.col("label").cast("int").alias("label"),
                             vector_to_array("probability")[1].alias("prob"))

    table_job(spark, base, ["students", "attendance", "scores"], [
        CodeStep(inputs=("students", "attendance", "scores"), fn=train_and_score, output_df="out")],
        [Sink(frame="out", target=f"{root}/predictions")], name="withdrawal_model")
    return read_back(spark, f"{root}/predictions")


FORECAST_FEATURES = ["student_mean", "student_n", "student_subject_mean", "student_subject_n", "subject_mean",
                     "term_mean", "absent_rate", "late_rate", "max_score"]


def forecast_table(scores: DataFrame, attendance: DataFrame) -> DataFrame:
    """Valid results with features from the student's *other training* results and attendance.

    A training row's own percent is left out of its student means (leave one
    out); a test row sees only training rows.  Test rows' percents never enter
    any feature.
    """
    v = valid_results(scores, ["score_id", "student_id", "subject", "term", "max_score", "pct"]).where(
        F.col("student_id").isNotNull()).withColumn("test", is_held_out("score_id"))
    v = cut_lineage(v.sparkSession, v, "valid_results")  # five aggregations and joins read it
    train_pct = F.when(~F.col("test"), F.col("pct"))
    own = F.when(~F.col("test"), F.col("pct")).otherwise(F.lit(0.0))
    own_n = F.when(~F.col("test"), F.lit(1)).otherwise(F.lit(0))
    s = v.groupBy("student_id").agg(F.sum(train_pct).alias("_s"), F.count(train_pct).alias("_n"))
    ss = v.groupBy("student_id", "subject").agg(F.sum(train_pct).alias("_ss"), F.count(train_pct).alias("_sn"))
    # Stored first, so that checking their size does not compute the results again.
    subj = cut_lineage(v.sparkSession, v.groupBy("subject").agg(F.avg(train_pct).alias("subject_mean")), "subject_means")
    term = cut_lineage(v.sparkSession, v.groupBy("term").agg(F.avg(train_pct).alias("term_mean")), "term_means")
    j = v.join(s, "student_id").join(ss, ["student_id", "subject"]).join(broadcast_if_small(subj), "subject").join(
        broadcast_if_small(term), "term").join(scan_features(attendance).select("student_id", "absent_rate", "late_rate"),
                                        "student_id", "left")
    n_other = F.col("_n") - own_n
    sn_other = F.col("_sn") - own_n
    return j.select(
        "score_id", "test", "pct",
        F.when(n_other > 0, (F.coalesce("_s", F.lit(0.0)) - own) / n_other).alias("student_mean"),
        n_other.cast("double").alias("student_n"),
        F.when(sn_other > 0, (F.coalesce("_ss", F.lit(0.0)) - own) / sn_other).alias("student_subject_mean"),
        sn_other.cast("double").alias("student_subject_n"),
        "subject_mean", "term_mean", "absent_rate", "late_rate", F.col("max_score").cast("double").alias("max_score"))


def result_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees predicting a result's percent from the student's other results
    and attendance; held-out results scored.  The fitted pipeline is saved."""
    model_dir = fresh_dir(spark, "result_forecast")

    def train_and_score(scores, attendance):
        # Stored, since every training step reads the features anew.
        data = cut_lineage(spark, forecast_table(scores, attendance), "forecast_features")
        train, test = data.where(~F.col("test")), data.where(F.col("test"))
        pipe = Pipeline(stages=_assemble(FORECAST_FEATURES) + [
            GBTRegressor(featuresCol="features", labelCol="pct", maxIter=20, maxDepth=4, seed=7)])
        model = pipe.fit(train)
        model.write().overwrite().save(model_dir)
        return model.transform(test).select("score_id", F.col("pct").alias("actual"),
                                            F.col("prediction").alias("predicted"))

    return table_job(spark, base, ["scores", "attendance"], [
        CodeStep(inputs=("scores", "attendance"), fn=train_and_score, output_df="out")],
        name="result_forecast")["out"]


CLUSTER_COUNT = 4


def student_clusters(spark: SparkSession, base: str) -> DataFrame:
    """K-means groups of current students by attendance rates and mean percent per subject.

    One row per current student (badge 1 excluded): ``cluster`` (0 to 3) and
    the main features, for advisers to read.  Missing features take the mean.
    """
    def cluster(students, attendance, scores):
        cur = current_students(students).where(F.col("student_id") != 1).select(
            "student_id", class_key("class").alias("class_key"))
        v = valid_results(scores, ["student_id", "subject", "pct"]).where(F.col("student_id").isNotNull())
        # The pivot columns are the subjects examined: a short list, known before the pivot runs.
        subjects = [r["subject"] for r in v.select("subject").distinct().orderBy("subject").collect()]
        per_subject = v.groupBy("student_id").pivot("subject", subjects).agg(F.avg("pct"))
        renamed = per_subject.select("student_id", *[F.col(f"`{s}`").alias(f"pct_{s}") for s in subjects])
        feats = ["absent_rate", "late_rate", "avg_pct"] + [f"pct_{s}" for s in subjects]
        t = cur.join(scan_features(attendance), "student_id", "left").join(
            result_features(scores), "student_id", "left").join(renamed, "student_id", "left")
        # Stored, since every training step reads the features anew.
        t = cut_lineage(spark, t.select("student_id", "class_key", *[F.col(c).cast("double").alias(c) for c in feats]),
                        "cluster_features")
        pipe = Pipeline(stages=_assemble(feats) + [KMeans(featuresCol="features", k=CLUSTER_COUNT, seed=11,
                                                          predictionCol="cluster")])
        model = pipe.fit(t)
        return model.transform(t).select("student_id", "class_key", F.col("cluster").cast("int"),
                                         "absent_rate", "late_rate", "avg_pct")

    return table_job(spark, base, ["students", "attendance", "scores"], [
        CodeStep(inputs=("students", "attendance", "scores"), fn=cluster, output_df="out")],
        name="student_clusters")["out"]
