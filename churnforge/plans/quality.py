"""Data quality checks of the raw feeds and the loaded tables.

Each check returns the violating rows or a small metrics table; an empty
result (or all-matching counts) means the check passed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnforge import schemas
from churnforge.functions.dates import micros_since_midnight_of, utc_date
from churnforge.functions.text import word_initcap, yes_flag
from churnforge.plans.landing import broken_rules

LATE_AFTER_DAYS = 30
EVENT_FEEDS = ["support_ticket", "payment_attempt", "survey_reply", "usage_daily", "churn_prediction"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reconcile_row_counts(raw: DataFrame, clean: DataFrame, dim: DataFrame) -> DataFrame:
    """Row counts of raw, raw distinct customers, clean and dim, and whether each equals the customer count."""
    counts = (
        raw.agg(F.count(F.lit(1)).alias("raw"), F.count_distinct("customer_id").alias("raw_customers"))
        .crossJoin(clean.agg(F.count(F.lit(1)).alias("clean")))
        .crossJoin(dim.agg(F.count(F.lit(1)).alias("dim")))
    )
    stages = ["raw", "raw_customers", "clean", "dim"]
    rows = F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("row_count")) for s in stages])
    return counts.select(F.explode(rows).alias("r"), "raw_customers").select(
        "r.stage", "r.row_count", (F.col("r.row_count") == F.col("raw_customers")).alias("matches_customers")
    )


def key_text(name: str) -> F.Column:
    """Natural key of a feed as text (usage: customer|seat|yyyy-MM-dd)."""
    if name == "usage_daily":
        return F.concat_ws("|", F.col("customer_id"), F.col("seat_id").cast("string"), F.date_format("usage_date", "yyyy-MM-dd"))
    return F.col(schemas.FEED_KEYS[name][0]).cast("string")


def duplicate_keys(name: str, feed: DataFrame) -> DataFrame:
    """Keys of one feed with more than one row, with the number of distinct full rows."""
    distinct_rows = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("__n"))
    per_key = distinct_rows.groupBy(key_text(name).alias("key_value")).agg(
        F.sum("__n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("row_count") > 1).select(F.lit(name).alias("table_name"), "key_value", "row_count", "distinct_rows")


def check_duplicate_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """Natural keys occurring more than once in each raw feed (distinct_rows 1 = exact copies only)."""
    return _union([duplicate_keys(name, df) for name, df in feeds.items()])


# Extract columns profiled for unexpected spellings.
PROFILED_COLUMNS = [
    "gender", "country", "city", "customer_segment", "signup_channel", "contract_type",
    "payment_method", "discount_applied", "price_increase_last_3m", "complaint_type",
    "survey_response", "churn",
]


def _normalised(col: str) -> F.Column:
    c = F.col(col)
    if col in ("discount_applied", "price_increase_last_3m"):
        return yes_flag(c).cast("string")
    if col == "complaint_type":
        t = F.trim(c)
        return F.when(t.isNull() | (t == ""), F.lit("No Complaint")).otherwise(t)
    if col == "churn":
        return c.cast("string")
    return word_initcap(c)


def profile_categorical_values(raw: DataFrame) -> DataFrame:
    """Distinct raw values of the categorical columns, with their normalised form and counts (one scan)."""
    cells = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw_value"), _normalised(c).alias("normalised_value"))
        for c in PROFILED_COLUMNS
    ])
    exploded = raw.select(F.explode(cells).alias("v")).select("v.*")
    return exploded.groupBy("column_name", "raw_value", "normalised_value").agg(F.count(F.lit(1)).alias("row_count"))


def range_rules() -> list[tuple[str, F.Column]]:
    """Impossible extract values: (rule name, condition); nulls break nothing."""
    return [
        ("age", ~F.col("age").between(18, 90)),
        ("tenure", F.col("tenure_months") < 0),
        ("csat", ~F.col("csat_score").between(1, 5)),
        ("logins", F.col("monthly_logins") < 0),
        ("active_days", F.col("weekly_active_days") < 0),
    ]


def check_value_ranges(raw: DataFrame) -> DataFrame:
    """Extract rows (exact copies once) holding impossible values, with the rules they break."""
    rows = raw.dropDuplicates(["customer_id", "extracted_at"]).withColumn("broken_rules", broken_rules(range_rules()))
    return rows.filter(F.col("broken_rules") != "").select(
        "customer_id", "extracted_at", "age", "tenure_months", "csat_score", "monthly_logins",
        "weekly_active_days", "broken_rules",
    )


def check_fact_coverage(clean: DataFrame, tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """Customers whose loaded ticket or failed-payment counts differ from the extract's counts."""
    t = tickets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual_tickets"))
    f = payments.filter(F.col("status") == "Failed").groupBy("customer_id").agg(F.count(F.lit(1)).alias("actual_failures"))
    joined = clean.select(
        "customer_id",
        F.coalesce(F.col("support_tickets"), F.lit(0)).alias("expected_tickets"),
        F.coalesce(F.col("payment_failures"), F.lit(0)).alias("expected_failures"),
    ).join(t, "customer_id", "left").join(f, "customer_id", "left")
    filled = joined.select(
        "customer_id", "expected_tickets",
        F.coalesce(F.col("actual_tickets"), F.lit(0)).alias("actual_tickets"),
        "expected_failures",
        F.coalesce(F.col("actual_failures"), F.lit(0)).alias("actual_failures"),
    )
    return filled.filter(
        (F.col("expected_tickets") != F.col("actual_tickets")) | (F.col("expected_failures") != F.col("actual_failures"))
    )


def _event_day(name: str) -> F.Column:
    col = schemas.EVENT_DATE_COLUMN[name]
    return utc_date(F.col(col)) if name == "churn_prediction" else F.col(col)


def feed_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows, customers, date range and late-arriving rows of each event feed."""
    frames = []
    for name in EVENT_FEEDS:
        df = feeds[name]
        day = _event_day(name)
        if name == "churn_prediction":
            late = F.lit(0).cast("long")
        else:
            late = F.count(F.when(micros_since_midnight_of(F.col("ingested_at"), day) > F.lit(LATE_AFTER_DAYS * 86_400_000_000), 1))
        frames.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.min(day).alias("min_date"),
            F.max(day).alias("max_date"),
            late.alias("late_rows"),
        ))
    return _union(frames)


def check_referential_integrity(feeds: dict[str, DataFrame], raw: DataFrame) -> DataFrame:
    """Event rows and distinct customers per feed whose customer is in no extract."""
    known = raw.select("customer_id").distinct().withColumn("known", F.lit(True))
    frames = []
    for name in EVENT_FEEDS:
        # Counted per customer first, so that one with very many rows is a single row in the join.
        # An anti join would be moved before the count, and sort all rows by customer.
        per_customer = feeds[name].groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        orphans = per_customer.join(known, "customer_id", "left").filter("known IS NULL")
        frames.append(orphans.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
            F.count("customer_id").alias("orphan_customers"),
        ))
    return _union(frames)


def schema_differences(name: str, actual: StructType) -> list[tuple]:
    """(table, column, issue, declared type, actual type) for one table's stored schema."""
    declared = {f.name.lower(): f for f in schemas.FEEDS[name].fields}
    stored = {f.name.lower(): f for f in actual.fields}
    out = []
    for key, field in declared.items():
        if key not in stored:
            out.append((name, field.name, "missing", field.dataType.simpleString(), None))
        elif stored[key].dataType != field.dataType:
            out.append((name, field.name, "type", field.dataType.simpleString(), stored[key].dataType.simpleString()))
    for key, field in stored.items():
        if key not in declared:
            out.append((name, field.name, "extra", None, field.dataType.simpleString()))
    return out


def check_schema_contract(spark: SparkSession, stored: dict[str, list[StructType]]) -> DataFrame:
    """Columns of each raw table that are missing, undeclared or of another type than declared.

    ``stored`` has the schemas that the files of each table are stored with, so
    one file that departs is enough to be reported.  A column is reported once:
    for another type rather than for being missing in further files.
    """
    found = {}
    for name, actual in stored.items():
        differences = [row for schema in actual for row in schema_differences(name, schema)]
        for row in sorted(differences, key=lambda row: (row[2] != "type", row[4] or "")):
            found.setdefault((name, row[1].lower()), row)
    return spark.createDataFrame(
        list(found.values()), "table_name STRING, column_name STRING, issue STRING, declared_type STRING, actual_type STRING"
    )
