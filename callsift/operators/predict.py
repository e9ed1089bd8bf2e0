"""Learn call quality, first-call resolution and promoter score from transcripts.

Human QA reviews are the labels; features come from the transcript only:
cue-phrase counts of every kind, a stated follow-up promise, rule sentiment,
length, and hashed word counts. Models are Spark MLlib estimators trained on
the reviewed calls and applied to every call. Quality is reported as
out-of-fold scores over a hashed 5-fold split of the reviewed calls.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, functions as F

from ..functions.lexicon import Lexicon
from ..schemas import QUALITY_LEVELS
from .reviews import qa_review_latest
from .rules import PROMISE_PATTERN

NUMERIC_FEATURES = ["pos", "neg", "res", "fol", "promise", "sent", "log_words"]
HASH_BUCKETS = 1 << 12
# Hashed word counts overfit when there are few reviews; cue counts carry the signal.
USE_WORDS = False
FOLDS = 5


@dataclass
class Fitted:
    predictions: DataFrame
    metrics: dict[str, float]


def calls_to_score(calls: DataFrame) -> DataFrame:
    """One transcript per distinct audiofile (an arbitrary but fixed one if several differ)."""
    return (calls.where(F.col("audiofile").isNotNull() & F.col("conversation").isNotNull())
            .groupBy("audiofile")
            .agg(F.max_by("conversation", F.xxhash64("conversation")).alias("conversation")))


def features(calls: DataFrame, lex: Lexicon) -> DataFrame:
    low = F.lower(F.col("conversation"))
    p = lex.count(low, "positive").cast("double")
    n = lex.count(low, "negative").cast("double")
    return calls.select(
        "audiofile", "conversation",
        p.alias("pos"), n.alias("neg"),
        lex.count(low, "resolved").cast("double").alias("res"),
        lex.count(low, "followup").cast("double").alias("fol"),
        F.col("conversation").rlike(PROMISE_PATTERN).cast("double").alias("promise"),
        F.when(p + n > 0, (p - n) / (p + n)).otherwise(F.lit(0.0)).alias("sent"),
        F.log1p(F.regexp_count(F.col("conversation"), F.lit(r"\S+")).cast("double")).alias("log_words"))


def _pipeline(estimator) -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="conversation", outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=HASH_BUCKETS, binary=True),
        VectorAssembler(inputCols=NUMERIC_FEATURES + (["_tf"] if USE_WORDS else []), outputCol="features"),
        estimator,
    ])


def _fold(col: str = "audiofile", seed: int = 11) -> F.Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(col)), F.lit(FOLDS))


def _out_of_fold(labelled: DataFrame, make_estimator, cache_cols: list[str]) -> DataFrame:
    labelled = labelled.withColumn("_fold", _fold()).cache()
    parts = []
    for k in range(FOLDS):
        train = labelled.where(F.col("_fold") != k)
        test = labelled.where(F.col("_fold") == k)
        if train.limit(1).count() == 0 or test.limit(1).count() == 0:
            continue
        model = _pipeline(make_estimator()).fit(train)
        parts.append(model.transform(test).select(*cache_cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _labelled(calls: DataFrame, reviews: DataFrame, lex: Lexicon, label_expr, name: str) -> tuple[DataFrame, DataFrame]:
    feats = features(calls_to_score(calls), lex).cache()
    labels = qa_review_latest(reviews).select("audiofile", label_expr.alias(name)).where(F.col(name).isNotNull())
    return feats, feats.join(labels, "audiofile")


def predict_call_quality(calls: DataFrame, reviews: DataFrame, lex: Lexicon) -> Fitted:
    """Good, Average or Poor for every call, with out-of-fold accuracy."""
    index = F.create_map(*[x for i, q in enumerate(QUALITY_LEVELS) for x in (F.lit(q), F.lit(float(i)))])
    feats, labelled = _labelled(calls, reviews, lex, F.element_at(index, F.col("call_quality")), "label")

    def est():
        return LogisticRegression(family="multinomial", regParam=0.05, elasticNetParam=0.0, maxIter=200)
    names = F.array(*[F.lit(q) for q in QUALITY_LEVELS])
    oof = _out_of_fold(labelled, est, ["audiofile", "label", "prediction"])
    acc = oof.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    model = _pipeline(est()).fit(labelled)
    preds = model.transform(feats).select(
        "audiofile", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_quality"))
    return Fitted(preds, {"oof_accuracy": float(acc or 0.0)})


def predict_first_call_resolution(calls: DataFrame, reviews: DataFrame, lex: Lexicon) -> Fitted:
    """Probability each call was resolved at first contact, with out-of-fold AUC."""
    feats, labelled = _labelled(calls, reviews, lex, F.col("resolved").cast("double"), "label")

    def est():
        return LogisticRegression(regParam=0.05, maxIter=200)
    oof = _out_of_fold(labelled, est, ["audiofile", "label", "rawPrediction"])
    auc = BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(oof)
    model = _pipeline(est()).fit(labelled)
    preds = model.transform(feats).select("audiofile", vector_to_array("probability")[1].alias("p_resolved"))
    return Fitted(preds, {"oof_auc": float(auc)})


def predict_promoter_score(calls: DataFrame, reviews: DataFrame, lex: Lexicon) -> Fitted:
    """Promoter score 10..100 for every call, with out-of-fold mean absolute error."""
    feats, labelled = _labelled(calls, reviews, lex, F.col("promoter_score").cast("double"), "label")

    def est():
        return LinearRegression(regParam=1.0, elasticNetParam=0.0, maxIter=200)
    clip = F.least(F.greatest(F.col("prediction"), F.lit(10.0)), F.lit(100.0))
    oof = _out_of_fold(labelled, est, ["audiofile", "label", "prediction"])
    mae = oof.agg(F.avg(F.abs(clip - F.col("label")))).first()[0]
    mean = labelled.agg(F.avg("label")).first()[0]
    base = labelled.agg(F.avg(F.abs(F.col("label") - F.lit(mean)))).first()[0]
    model = _pipeline(est()).fit(labelled)
    preds = model.transform(feats).select("audiofile", clip.alias("predicted_score"))
    return Fitted(preds, {"oof_mae": float(mae), "mean_baseline_mae": float(base)})
