"""Training sets, look-alike models, metrics and scoring."""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallsense.functions.columns import keyed_fraction, safe_div
from mallsense.functions.ranking import global_row_number
from mallsense.operators.lookalike import FEATURES
from mallsense.plans.store import create_text


def top_prospects(features: DataFrame) -> tuple[DataFrame, int]:
    """The top N prospects by ``social_sim`` (ties by userid), N = 2 x prospects with a call tie to a seed."""
    prospects = features.where(F.col("kind") == "target")
    n = 2 * prospects.where(F.col("social_sim") > 0).count()
    ranked = global_row_number(prospects, [F.col("social_sim").desc(), F.col("userid").asc()], "_r")
    return ranked.where(F.col("_r") <= n).drop("_r"), n


def with_split(df: DataFrame, salt: str, holdout: float) -> DataFrame:
    """Adds ``holdout`` by a keyed hash of userid, so a user is always on one side."""
    return df.withColumn("holdout", keyed_fraction("userid", salt + "/split") < holdout)


def oversampled_set(features: DataFrame, salt: str, holdout: float) -> DataFrame:
    """Top prospects labelled 0 and seeds labelled 1, each seed repeated ``max(1, N div seeds)`` times.

    Users are split before repetition, so no user lands on both sides.
    """
    top, n = top_prospects(features)
    seeds = features.where(F.col("kind") == "vip")
    n_seeds = seeds.count()
    reps = max(1, n // n_seeds) if n_seeds else 1
    neg = top.withColumn("label", F.lit(0))
    pos = seeds.withColumn("label", F.lit(1)).withColumn("_rep", F.explode(F.sequence(F.lit(1), F.lit(reps)))).drop("_rep")
    return with_split(neg.unionByName(pos), salt, holdout)


def undersampled_set(features: DataFrame, salt: str, holdout: float, share: float) -> DataFrame:
    """Seeds labelled 1 and a keyed-hash ``share`` of the top N prospects labelled 0."""
    top, _ = top_prospects(features)
    neg = top.where(keyed_fraction("userid", salt + "/sample") < share).withColumn("label", F.lit(0))
    pos = features.where(F.col("kind") == "vip").withColumn("label", F.lit(1))
    return with_split(neg.unionByName(pos), salt, holdout)


def assembled(df: DataFrame) -> DataFrame:
    """Nine features with missing values as 0, as a vector column ``features``."""
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)


def fit_forest(train: DataFrame, trees: int = 40, depth: int = 14, seed: int = 7) -> PipelineModel:
    """Random forest on the nine features; the label is used as given (no re-indexing)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed)
    filled = train.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})
    return Pipeline(stages=[assembler, forest]).fit(filled.withColumn("label", F.col("label").cast("double")))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Adds ``probability`` (class 1) and ``predict`` (1.0 above 0.5); missing features score as 0.

    The input's feature columns are left as they are (NULL kept); the model reads filled copies.
    """
    filled = df.withColumns({f"_f_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in FEATURES})
    vec = VectorAssembler(inputCols=[f"_f_{c}" for c in FEATURES], outputCol="features").transform(filled)
    out = model.stages[-1].transform(vec)
    out = out.withColumn("probability", F.coalesce(F.get(vector_to_array("probability"), 1), F.lit(0.0)))
    out = out.withColumn("predict", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
    return out.select(*df.columns, "probability", "predict")


def binary_metrics(pred: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    """Confusion matrix with precision, recall and F1 of class 1, as one row."""
    y, p = F.col(label).cast("int"), F.col(predict).cast("int")
    c = pred.agg(F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
                 F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))
    prec = safe_div(F.col("tp"), F.col("tp") + F.col("fp"))
    rec = safe_div(F.col("tp"), F.col("tp") + F.col("fn"))
    return c.select("tp", "fp", "fn", "tn", prec.alias("precision"), rec.alias("recall"),
                    safe_div(2 * prec * rec, prec + rec).alias("f1"))


def weighted_metrics(pred: DataFrame, label: str = "label", predict: str = "predict") -> DataFrame:
    """Overall precision and recall (both the accuracy) and support-weighted precision, recall and F1."""
    y, p = F.col(label).cast("int"), F.col(predict).cast("int")
    per = pred.groupBy(y.alias("cls")).agg(F.count(F.lit(1)).alias("support"), F.count_if(p == y).alias("tp"))
    predicted = pred.groupBy(p.alias("cls")).agg(F.count(F.lit(1)).alias("npred"))
    j = per.join(predicted, "cls", "left")
    prec = F.coalesce(safe_div(F.col("tp"), F.col("npred")), F.lit(0.0))
    rec = safe_div(F.col("tp"), F.col("support"))
    f1 = F.coalesce(safe_div(2 * prec * rec, prec + rec), F.lit(0.0))
    total = F.sum("support")
    return j.agg(
        (F.sum("tp") / total).alias("precision"), (F.sum("tp") / total).alias("recall"),
        (F.sum(prec * F.col("support")) / total).alias("weighted_precision"),
        (F.sum(rec * F.col("support")) / total).alias("weighted_recall"),
        (F.sum(f1 * F.col("support")) / total).alias("weighted_f1"))


def fit_logistic(train: DataFrame, reg: float = 0.5) -> tuple[DataFrame, object]:
    """L2 logistic regression on standardized features; weights are reported on the original scale.

    With no training rows there is nothing to fit: every weight is NULL and no model is returned.
    """
    if train.isEmpty():
        rows = [(c, None) for c in FEATURES] + [("intercept", None)]
        return train.sparkSession.createDataFrame(rows, "feature string, weight double"), None
    lr = LogisticRegression(labelCol="label", featuresCol="features", regParam=reg, elasticNetParam=0.0,
                            standardization=True)
    model = lr.fit(assembled(train).withColumn("label", F.col("label").cast("double")))
    rows = [(c, float(w)) for c, w in zip(FEATURES, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    weights = train.sparkSession.createDataFrame(rows, "feature string, weight double")
    return weights, model


def score_logistic(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Margin, sigmoid and class 1 above 0.5, from a weight table (one row per feature plus intercept)."""
    w = {r["feature"]: r["weight"] or 0.0 for r in weights.collect()}
    margin = F.lit(w.get("intercept", 0.0))
    for c in FEATURES:
        margin = margin + F.coalesce(F.col(c).cast("double"), F.lit(0.0)) * F.lit(w.get(c, 0.0))
    prob = 1.0 / (1.0 + F.exp(-margin))
    return df.withColumn("probability", prob).withColumn("predict", F.when(prob > 0.5, 1.0).otherwise(0.0))


def save_model(model: PipelineModel, path: str, period: str) -> None:
    """Save a model with the names of its features and the period that it was trained on."""
    model.write().overwrite().save(path)
    spark = SparkSession.active()
    create_text(spark, f"{path}/about.json", json.dumps({"features": list(FEATURES), "period": period}))


def model_facts(spark: SparkSession, path: str) -> dict:
    """``features`` and ``period`` of a saved model."""
    return json.loads(spark.read.text(f"{path}/about.json", wholetext=True).first()[0])


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """A saved model; an error if it was trained on other features than those that prospects have now."""
    own = model_facts(spark, path)["features"]
    if own != list(FEATURES):
        raise ValueError(f"the model at {path} needs the features {own}, not {list(FEATURES)}")
    return PipelineModel.load(path)
