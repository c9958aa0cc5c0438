"""How good logged churn scores were, and how they move from one model version to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.dates import utc_date
from churnforge.operators.selection import lower_median
from churnforge.plans.snapshot import AS_OF

_PROBABILITY = "churn_probability_90d"

#: Shares below this count as this much in the stability index, which has no value for an empty tier.
LEAST_SHARE = 0.0001


def prediction_accuracy(scores: DataFrame, dim: DataFrame, as_of: dt.date = AS_OF, days: int = 90) -> DataFrame:
    """Per model version: scored rows whose ``days`` are over, who churned in them, and how well the scores told.

    Scores have few different values, so rows are counted by value first; the
    counts give the exact area under the curve, equal scores included.
    """
    day = utc_date(F.col("scored_at"))
    rows = scores.filter(F.col(_PROBABILITY).isNotNull()).withColumn("day", day).join(dim.select("customer_id", "signup_date", "churn_date"), "customer_id")
    subscribed = (F.col("signup_date") <= F.col("day")) & (F.col("churn_date").isNull() | (F.col("churn_date") > F.col("day")))
    rows = rows.filter(subscribed & (F.date_add("day", days) <= F.lit(as_of)))
    churned = F.coalesce(F.col("churn_date") <= F.date_add("day", days), F.lit(False))
    values = rows.groupBy("model_version", F.col(_PROBABILITY).cast("double").alias("p")).agg(F.count("*").alias("n"), F.count_if(churned).alias("lost"))

    lower = Window.partitionBy("model_version").orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.col("n") - F.col("lost")
    beaten = F.coalesce(F.sum(stayed).over(lower), F.lit(0)) + stayed / 2
    p, n, lost = F.col("p"), F.col("n"), F.col("lost")
    sums = values.withColumn("won", beaten * lost).groupBy("model_version").agg(
        F.sum(n).alias("scored"),
        F.sum(lost).alias("churned"),
        (F.sum(p * n) / F.sum(n)).alias("avg_probability"),
        (F.sum(lost) / F.sum(n)).alias("churn_rate"),
        (F.sum(lost * (p - 1) * (p - 1) + (n - lost) * p * p) / F.sum(n)).alias("brier_score"),
        F.sum("won").alias("won"),
    )
    pairs = F.col("churned") * (F.col("scored") - F.col("churned"))
    return sums.withColumn("auc", F.when(pairs > 0, F.col("won") / pairs)).drop("won")


def model_score_drift(scores: DataFrame) -> DataFrame:
    """Each model version's scores by risk tier next to those of the version before it, with the stability index."""
    rows = scores.filter(F.col(_PROBABILITY).isNotNull())
    version, tier = "model_version", "predicted_risk_tier"
    when = lower_median(rows.select(version, F.unix_micros("scored_at").alias("at")), version, "at")
    in_order = Window.orderBy("at", version)  # one row for each version
    versions = when.select(version, F.lag(version).over(in_order).alias("previous_version")).filter("previous_version IS NOT NULL")
    tiers = rows.groupBy(version, tier).agg(F.count("*").alias("scores"), F.avg(F.col(_PROBABILITY).cast("double")).alias("avg_probability"))
    tiers = tiers.withColumn("share", F.col("scores") / F.sum("scores").over(Window.partitionBy(version)))

    values = ["scores", "share", "avg_probability"]
    now = versions.join(tiers, version)
    before = versions.join(tiers.withColumnRenamed(version, "previous_version"), "previous_version")
    before = before.select(version, "previous_version", tier, *(F.col(c).alias(f"previous_{c}") for c in values))
    both = now.join(before, [version, "previous_version", tier], "full").fillna(0, ["scores", "share", "previous_scores", "previous_share"])
    s, p = (F.greatest(c, F.lit(LEAST_SHARE)) for c in ("share", "previous_share"))
    both = both.withColumn("stability_index", (s - p) * F.ln(s / p))
    return both.select(
        version, "previous_version", tier, "previous_scores", "scores", "previous_share", "share",
        "previous_avg_probability", "avg_probability", "stability_index",
        F.sum("stability_index").over(Window.partitionBy(version)).alias("version_stability_index"),
    )
