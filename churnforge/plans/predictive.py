"""Questions over the churn model's append-only score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.numeric import mean_rounded
from churnforge.operators.dedupe import latest_per_key
from churnforge.operators.ranking import rank_within_top, values_strictly_greater
from churnforge.plans.stats import count_if

PREDICTION_COLUMNS = [
    "customer_id", "prediction_id", "scored_at", "churn_probability_30d", "churn_probability_60d",
    "churn_probability_90d", "predicted_risk_tier", "model_version", "top_features",
]
def active() -> F.Column:
    """Customer status is Active."""
    return F.col("customer_status") == "Active"


def latest_churn_predictions(predictions: DataFrame) -> DataFrame:
    """Each customer's most recent score (greatest scored_at, then greatest prediction_id)."""
    return latest_per_key(predictions, ["customer_id"], ["scored_at", "prediction_id"]).select(*PREDICTION_COLUMNS)


def scored_active(clean: DataFrame, latest: DataFrame) -> DataFrame:
    """Active customers with their latest score (inner join: unscored customers drop out)."""
    return clean.filter(active()).join(latest.drop("customer_status"), "customer_id")


def top_predicted_churners(latest: DataFrame, clean: DataFrame, k: int = 200) -> DataFrame:
    """The k active customers with the highest latest 90-day probability (nulls first)."""
    rows = scored_active(clean.select("customer_id", "customer_status", "monthly_fee"), latest)
    top = rank_within_top(
        rows, k, [F.col("churn_probability_90d").desc_nulls_first()], [F.col("customer_id").asc()], "urgency_rank"
    )
    return top.select(
        "customer_id", "churn_probability_30d", "churn_probability_60d", "churn_probability_90d",
        "predicted_risk_tier", "monthly_fee", F.col("urgency_rank").cast("int"),
    )


def feature_pairs(predictions: DataFrame) -> DataFrame:
    """(feature_name, importance) for each key of each top_features JSON object; non-objects give none."""
    parsed = predictions.select(F.from_json("top_features", "map<string,string>").alias("__m"))
    pairs = parsed.select(F.explode("__m").alias("feature_name", "__v"))
    return pairs.select("feature_name", F.col("__v").try_cast("decimal(30,10)").alias("importance"))


def leading_model_features(predictions: DataFrame) -> DataFrame:
    """How often each feature is named a top driver, and its mean importance."""
    return feature_pairs(predictions).groupBy("feature_name").agg(
        F.count(F.lit(1)).alias("times_appeared_as_top_feature"),
        mean_rounded(F.col("importance"), 4, num_scale=10, precision=20).alias("avg_feature_importance"),
    )


def model_vs_composite_rank(latest_snapshot: DataFrame, latest: DataFrame, k: int = 100) -> DataFrame:
    """Model probability rank against composite risk rank for active scored customers; top k by probability."""
    members = (
        latest_snapshot.filter(active()).select("customer_id", "composite_risk_score")
        .join(latest.select("customer_id", "churn_probability_90d"), "customer_id")
    )
    top = rank_within_top(
        members, k, [F.col("churn_probability_90d").desc_nulls_first()], [F.col("customer_id").asc()],
        "ml_probability_rank",
    )
    ranked = values_strictly_greater(members, "composite_risk_score", top, "composite_risk_score", "__greater")
    out = ranked.select(
        "customer_id", "churn_probability_90d", F.col("ml_probability_rank").cast("int"),
        "composite_risk_score", (F.col("__greater") + 1).cast("int").alias("composite_score_rank"),
    ).withColumn("rank_gap", F.col("ml_probability_rank") - F.col("composite_score_rank"))
    return out.orderBy(F.col("churn_probability_90d").desc_nulls_first(), "customer_id")


def predicted_risk_by_segment_contract(clean_engaged: DataFrame, latest: DataFrame) -> DataFrame:
    """Mean latest 90-day probability and engagement of active scored customers per segment and contract."""
    rows = scored_active(clean_engaged, latest.select("customer_id", "churn_probability_90d"))
    agg = rows.groupBy("customer_segment", "contract_type").agg(
        F.count(F.lit(1)).alias("customer_count"),
        mean_rounded(F.col("churn_probability_90d"), 4, num_scale=4, precision=10).alias("avg_predicted_churn_prob_90d"),
        mean_rounded(F.col("engagement_score"), 2, num_scale=2, precision=10).alias("avg_actual_engagement_score"),
        (F.sum("churn_probability_90d") / F.count("churn_probability_90d")).alias("__mean"),
    )
    # One row per segment x contract: the rank runs over the grouped result.
    ranked = agg.withColumn("predicted_risk_rank", F.rank().over(Window.orderBy(F.col("__mean").desc_nulls_first())))
    return ranked.drop("__mean").withColumn("predicted_risk_rank", F.col("predicted_risk_rank").cast("int"))


def prediction_coverage(clean: DataFrame, predictions: DataFrame) -> DataFrame:
    """Active customers, scored customers and their score rows per rule tier, plus an 'ALL' row."""
    per_customer = predictions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("__rows"))
    active_rows = clean.filter(active()).select("customer_id", "risk_tier").join(per_customer, "customer_id", "left")
    rolled = active_rows.rollup("risk_tier").agg(
        F.grouping("risk_tier").alias("__total"),
        F.count(F.lit(1)).alias("active_customers"),
        count_if(F.col("__rows") > 0).alias("scored_customers"),
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("prediction_rows"),
    )
    return rolled.select(
        F.when(F.col("__total") == 1, F.lit("ALL")).otherwise(F.col("risk_tier")).alias("risk_tier"),
        "active_customers", "scored_customers", "prediction_rows",
    )
