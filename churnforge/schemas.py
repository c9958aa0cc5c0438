"""Declared schemas of the raw feeds and of the tables the warehouse writes.

Raw feeds are always read under these schemas, never by inference, so a
changed upstream type fails loudly or is reported by ``check_schema_contract``.
"""

import re

from pyspark.sql import types as T

_SIMPLE = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "SMALLINT": T.ShortType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
}
_COLUMN = re.compile(r"\s*(\w+)\s+(DECIMAL\((\d+),(\d+)\)|\w+)\s*(?:,|$)")


def _schema(ddl: str) -> T.StructType:
    """StructType of a flat 'name TYPE, ...' column list (parsed without a Spark session)."""
    fields = []
    for name, type_name, precision, scale in _COLUMN.findall(ddl):
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE[type_name]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


SUBSCRIBER_RAW = _schema(
    "customer_id STRING, gender STRING, age INT, country STRING, city STRING, "
    "customer_segment STRING, tenure_months INT, signup_channel STRING, "
    "contract_type STRING, monthly_logins INT, weekly_active_days INT, "
    "avg_session_time DECIMAL(10,4), features_used INT, usage_growth_rate DECIMAL(10,4), "
    "last_login_days_ago INT, monthly_fee INT, total_revenue INT, payment_method STRING, "
    "payment_failures INT, discount_applied STRING, price_increase_last_3m STRING, "
    "support_tickets INT, avg_resolution_time DECIMAL(10,4), complaint_type STRING, "
    "csat_score DECIMAL(3,1), escalations INT, email_open_rate DECIMAL(5,4), "
    "marketing_click_rate DECIMAL(5,4), nps_score INT, survey_response STRING, "
    "referral_count INT, churn SMALLINT, signup_date DATE, extracted_at TIMESTAMP"
)

SUPPORT_TICKET = _schema(
    "ticket_id BIGINT, customer_id STRING, ticket_date DATE, complaint_type STRING, "
    "resolution_time_hours DECIMAL(6,2), escalated BOOLEAN, ingested_at TIMESTAMP"
)

PAYMENT_ATTEMPT = _schema(
    "payment_id BIGINT, customer_id STRING, payment_date DATE, amount DECIMAL(10,2), "
    "status STRING, ingested_at TIMESTAMP"
)

SURVEY_REPLY = _schema(
    "survey_id BIGINT, customer_id STRING, survey_date DATE, csat_score DECIMAL(3,1), "
    "nps_score INT, survey_response STRING, ingested_at TIMESTAMP"
)

USAGE_DAILY = _schema(
    "customer_id STRING, seat_id BIGINT, usage_date DATE, login_count INT, "
    "feature_usage_count INT, session_duration DOUBLE, ingested_at TIMESTAMP"
)

CHURN_PREDICTION = _schema(
    "prediction_id BIGINT, customer_id STRING, scored_at TIMESTAMP, "
    "churn_probability_30d DECIMAL(5,4), churn_probability_60d DECIMAL(5,4), "
    "churn_probability_90d DECIMAL(5,4), predicted_risk_tier STRING, "
    "model_version STRING, top_features STRING"
)

# Raw feed name -> declared schema.
FEEDS = {
    "subscriber_raw": SUBSCRIBER_RAW,
    "support_ticket": SUPPORT_TICKET,
    "payment_attempt": PAYMENT_ATTEMPT,
    "survey_reply": SURVEY_REPLY,
    "usage_daily": USAGE_DAILY,
    "churn_prediction": CHURN_PREDICTION,
}

# Event feeds with the column holding each event's date.
EVENT_DATE_COLUMN = {
    "support_ticket": "ticket_date",
    "payment_attempt": "payment_date",
    "survey_reply": "survey_date",
    "usage_daily": "usage_date",
    "churn_prediction": "scored_at",
}

# When each row came in.
ARRIVAL_COLUMN = {name: "ingested_at" for name in FEEDS} | {"subscriber_raw": "extracted_at", "churn_prediction": "scored_at"}

# Natural keys of the raw feeds (rows equal in these are copies or versions).
FEED_KEYS = {
    "subscriber_raw": ["customer_id"],
    "support_ticket": ["ticket_id"],
    "payment_attempt": ["payment_id"],
    "survey_reply": ["survey_id"],
    "usage_daily": ["customer_id", "seat_id", "usage_date"],
    "churn_prediction": ["prediction_id"],
}
