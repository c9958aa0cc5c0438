"""Churn model: training, held-out evaluation and appending scores to the prediction log.

The classifier is a Spark ML pipeline (imputation, one-hot contract and
segment, a vector assembler and a logistic regression), so training is a
distributed optimisation over all customers and scoring a map over
partitions.  A fifth of the customers, chosen by a hash of ``customer_id``,
never reach training; the 90-day probability is scored on them and its ROC
AUC is recorded next to the AUC of ordering them by the rule risk tier.

The label is whether a customer has left at all, and the features cover the
whole history, so the model tells leavers from stayers rather than forecasting a
date.  Its probability is logged as the 90-day one; shorter horizons assume a
constant hazard over the window, ``p_h = 1 - (1 - p_90) ** (h / 90)``, which
keeps ``p_30 <= p_60 <= p_90`` for every customer.  A customer's top
features are the five largest ``|coefficient * (value - training mean)|``
terms of the linear score, computed with array expressions inside the JVM.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.operators.ranking import with_global_row_number
from churnforge.sources.store import TableStore, materialize

PREDICTION_COLUMNS = [
    "prediction_id", "customer_id", "scored_at", "churn_probability_30d", "churn_probability_60d",
    "churn_probability_90d", "predicted_risk_tier", "model_version", "top_features",
]
LOG_TABLE = "churn_prediction_log"
METRICS_TABLE = "churn_model_metrics"
MODEL_FOLDER = "models"

# Numeric columns of the cleaned customer table used as features.
NUMERIC_FEATURES = [
    "age", "tenure_months", "monthly_logins", "weekly_active_days", "avg_session_time", "features_used",
    "usage_growth_rate", "last_login_days_ago", "monthly_fee", "total_revenue", "payment_failures",
    "support_tickets", "avg_resolution_time", "csat_score", "escalations", "email_open_rate",
    "marketing_click_rate", "nps_score", "referral_count",
]
# Boolean columns of the cleaned customer table, used as 0/1.
FLAG_FEATURES = [
    "discount_applied", "price_increase_last_3m", "payment_risk_flag", "low_csat_flag",
    "low_login_flag", "inactive_30d_flag",
]
# Per-customer aggregates of the loaded facts.
FACT_FEATURES = [
    "fact_tickets", "fact_escalated_tickets", "fact_payment_attempts", "fact_failed_payments",
    "fact_surveys", "fact_survey_csat", "fact_survey_nps", "usage_months", "usage_engagement_mean",
]
CATEGORICAL_FEATURES = ["contract_type", "customer_segment"]

HOLDOUT_BUCKETS = 5
# Rule tier order used as the baseline score (higher is riskier).
RULE_TIER_SCORE = {"Critical": 4, "High": 3, "Elevated": 2, "Baseline": 1}
HIGH_CUTOFF, MEDIUM_CUTOFF = 0.5, 0.2
TOP_FEATURES = 5


def held_out(customer_id: Column) -> Column:
    """A fixed fifth of the customers, by hash of the id, kept out of training."""
    return F.pmod(F.xxhash64(customer_id), F.lit(HOLDOUT_BUCKETS)) == 0


def customer_features(clean: DataFrame, tickets: DataFrame, payments: DataFrame, surveys: DataFrame,
                      engagement_monthly: DataFrame) -> DataFrame:
    """One row per cleaned customer: label, rule tier, and every feature column (numeric, possibly null)."""
    ticket_aggs = tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_tickets"),
        F.count(F.when(F.col("escalated"), 1)).alias("fact_escalated_tickets"),
    )
    payment_aggs = payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_payment_attempts"),
        F.count(F.when(F.col("status") == "Failed", 1)).alias("fact_failed_payments"),
    )
    survey_aggs = surveys.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("fact_surveys"),
        F.avg(F.col("csat_score").cast("double")).alias("fact_survey_csat"),
        F.avg(F.col("nps_score").cast("double")).alias("fact_survey_nps"),
    )
    usage_aggs = engagement_monthly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("usage_months"),
        F.avg(F.col("engagement_score").cast("double")).alias("usage_engagement_mean"),
    )
    base = clean.select(
        "customer_id",
        F.col("churn").cast("double").alias("label"),
        "customer_status",
        "risk_tier",
        *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES],
        *[F.col(c).cast("double").alias(c) for c in FLAG_FEATURES],
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in CATEGORICAL_FEATURES],
    )
    joined = (
        base.join(ticket_aggs, "customer_id", "left")
        .join(payment_aggs, "customer_id", "left")
        .join(survey_aggs, "customer_id", "left")
        .join(usage_aggs, "customer_id", "left")
    )
    counts = ["fact_tickets", "fact_escalated_tickets", "fact_payment_attempts", "fact_failed_payments",
              "fact_surveys", "usage_months"]
    return joined.select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) if c in counts else F.col(c).cast("double").alias(c)
          if c in FACT_FEATURES else F.col(c) for c in joined.columns]
    )


def churn_pipeline() -> Pipeline:
    numeric = NUMERIC_FEATURES + FLAG_FEATURES + FACT_FEATURES
    imputed = [f"{c}__i" for c in numeric]
    indexed = [f"{c}__idx" for c in CATEGORICAL_FEATURES]
    onehot = [f"{c}__oh" for c in CATEGORICAL_FEATURES]
    return Pipeline(stages=[
        Imputer(inputCols=numeric, outputCols=imputed, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=onehot, handleInvalid="keep"),
        VectorAssembler(inputCols=imputed + onehot, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])


def feature_names(scored: DataFrame) -> list[str]:
    """Names of the assembled feature slots, from the vector's ML attribute metadata."""
    attrs = scored.schema["features"].metadata["ml_attr"]["attrs"]
    slots = sorted((a["idx"], a["name"]) for group in attrs.values() for a in group)
    return [name.replace("__i", "").replace("__oh_", "=") for _, name in slots]


def horizon_probability(p90: Column, days: int) -> Column:
    return F.lit(1.0) - F.pow(F.lit(1.0) - p90, F.lit(days / 90.0))


def probability_decimal(p: Column) -> Column:
    return F.round(F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0)), 4).cast("decimal(5,4)")


def risk_tier(p90: Column) -> Column:
    return F.when(p90 >= HIGH_CUTOFF, "High").when(p90 >= MEDIUM_CUTOFF, "Medium").otherwise("Low")


def top_features_json(features: Column, names: list[str], coefficients: list[float], means: list[float]) -> Column:
    """JSON object of the (up to) five largest |coef * (x - mean)| terms, feature name to importance."""
    terms = F.arrays_zip(
        vector_to_array(features).alias("x"),
        F.array(*[F.lit(float(c)) for c in coefficients]).alias("c"),
        F.array(*[F.lit(float(m)) for m in means]).alias("m"),
        F.array(*[F.lit(n) for n in names]).alias("n"),
    )
    scored = F.transform(terms, lambda t: F.struct(
        F.round(F.abs(t["c"] * (t["x"] - t["m"])), 4).alias("v"), t["n"].alias("k")
    ))
    positive = F.filter(scored, lambda s: s["v"] > 0)
    ranked = F.array_sort(positive, lambda a, b: F.when(a["v"] > b["v"], -1).when(a["v"] < b["v"], 1).otherwise(
        F.when(a["k"] < b["k"], -1).when(a["k"] > b["k"], 1).otherwise(0)
    ))
    top = F.slice(ranked, 1, TOP_FEATURES)
    return F.to_json(F.map_from_entries(F.transform(top, lambda s: F.struct(s["k"], s["v"]))))


def rule_score(tier: Column) -> Column:
    expr = None
    for name, score in RULE_TIER_SCORE.items():
        expr = F.when(tier == name, F.lit(float(score))) if expr is None else expr.when(tier == name, F.lit(float(score)))
    return expr.otherwise(F.lit(0.0))


def auc(df: DataFrame, score: str) -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderROC")
    return float(evaluator.evaluate(df))


def next_prediction_base(log: DataFrame | None) -> int:
    if log is None:
        return 0
    row = log.agg(F.max("prediction_id").alias("m")).first()
    return int(row["m"] or 0)


def epoch_micros(ts: dt.datetime) -> int:
    """Epoch microseconds of ``ts`` (a naive value is taken as UTC)."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    delta = ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def train_churn_model(store: TableStore, features: DataFrame, model_version: str, scored_at: dt.datetime,
                      existing_log: DataFrame | None = None) -> DataFrame:
    """Fit, evaluate on held-out customers, save the model, append active customers' scores to the log.

    ``existing_log`` holds earlier scores (its prediction ids are never reused).
    Returns the rows appended by this run.
    """
    spark = features.sparkSession
    scored_at_col = F.timestamp_micros(F.lit(epoch_micros(scored_at)))
    features = materialize(features.withColumn("__holdout", held_out(F.col("customer_id"))))
    train = features.filter(~F.col("__holdout"))
    model = churn_pipeline().fit(train)
    model.write().overwrite().save(os.path.join(store.root, MODEL_FOLDER, model_version))
    logit = model.stages[-1]

    p90 = vector_to_array(F.col("probability"))[1]
    scored = model.transform(features).withColumn("p90", p90)
    holdout = scored.filter(F.col("__holdout")).withColumn("rule_score", rule_score(F.col("risk_tier")))
    holdout = materialize(holdout.select("label", "p90", "rule_score"))
    metrics = spark.createDataFrame(
        [(model_version, auc(holdout, "p90"), auc(holdout, "rule_score"), holdout.count())],
        "model_version STRING, holdout_auc DOUBLE, rule_tier_auc DOUBLE, holdout_customers BIGINT",
    ).select("model_version", scored_at_col.alias("scored_at"), "holdout_auc", "rule_tier_auc", "holdout_customers")
    store.append(metrics, METRICS_TABLE)

    names = feature_names(scored)
    means = scored.filter(~F.col("__holdout")).agg(
        Summarizer.mean(F.col("features")).alias("m")
    ).first()["m"].toArray().tolist()
    active = scored.filter(F.col("customer_status") == "Active")
    p90d = probability_decimal(F.col("p90"))
    rows = active.select(
        "customer_id",
        scored_at_col.alias("scored_at"),
        probability_decimal(horizon_probability(F.col("p90"), 30)).alias("churn_probability_30d"),
        probability_decimal(horizon_probability(F.col("p90"), 60)).alias("churn_probability_60d"),
        p90d.alias("churn_probability_90d"),
        risk_tier(p90d).alias("predicted_risk_tier"),
        F.lit(model_version).alias("model_version"),
        top_features_json(F.col("features"), names, logit.coefficients.toArray().tolist(), means).alias("top_features"),
    )
    logged = store.read(LOG_TABLE) if store.exists(LOG_TABLE) else None
    base = max(next_prediction_base(existing_log), next_prediction_base(logged))
    numbered = with_global_row_number(rows, [F.col("customer_id").asc()], "__n")
    appended = materialize(
        numbered.withColumn("prediction_id", (F.lit(base) + F.col("__n")).cast("bigint")).select(*PREDICTION_COLUMNS)
    )
    store.append(appended, LOG_TABLE)
    return appended


def model_metrics(store: TableStore) -> DataFrame:
    return store.read(METRICS_TABLE)


def load_model(store: TableStore, model_version: str) -> PipelineModel:
    return PipelineModel.load(os.path.join(store.root, MODEL_FOLDER, model_version))
