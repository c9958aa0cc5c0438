"""Landing the subscriber extract: one current row per customer, rule breaks quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators.dedupe import latest_per_key

def landing_rules() -> list[tuple[str, F.Column]]:
    """Value rules of a landed subscriber row: (column, condition that breaks its rule).

    A null value breaks no rule (comparisons with null are not true).
    """
    return [
        ("age", ~F.col("age").between(18, 90)),
        ("csat_score", ~F.col("csat_score").between(1, 5)),
        ("tenure_months", F.col("tenure_months") < 0),
        ("monthly_fee", F.col("monthly_fee") < 0),
        ("total_revenue", F.col("total_revenue") < 0),
        ("payment_failures", F.col("payment_failures") < 0),
        ("support_tickets", F.col("support_tickets") < 0),
    ]


def broken_rules(rules) -> F.Column:
    """Comma-joined names of the rules a row breaks, in rule order ('' when none)."""
    return F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in rules])


def land_subscriber_extract(raw: DataFrame) -> DataFrame:
    """Current row per customer (greatest extracted_at); rows that break value rules stay."""
    return latest_per_key(raw, ["customer_id"], ["extracted_at"])


def rule_breaking(current: DataFrame) -> DataFrame:
    """The landed rows that break value rules, with a ``broken_rules`` column."""
    return current.withColumn("broken_rules", broken_rules(landing_rules())).filter("broken_rules <> ''")
