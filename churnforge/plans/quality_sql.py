"""Reference SQL of the data quality checks (see ``quality``)."""

from churnforge.plans.warehouse_sql import initcap_sql, query

RECONCILE_ROW_COUNTS_SQL = query("""
, c AS (SELECT (SELECT count(*) FROM subscriber_raw) AS raw, (SELECT count(DISTINCT customer_id) FROM subscriber_raw) AS rc,
               (SELECT count(*) FROM clean) AS cl, (SELECT count(*) FROM dim) AS dm)
SELECT 'raw' AS stage, raw AS row_count, raw = rc AS matches_customers FROM c
UNION ALL SELECT 'raw_customers', rc, true FROM c
UNION ALL SELECT 'clean', cl, cl = rc FROM c
UNION ALL SELECT 'dim', dm, dm = rc FROM c""")


def _dups(name: str, key: str) -> str:
    return f"""SELECT '{name}' AS table_name, {key} AS key_value, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY 2 HAVING sum(n) > 1"""


CHECK_DUPLICATE_KEYS_SQL = query("\n" + "\nUNION ALL\n".join([
    _dups("subscriber_raw", "customer_id"),
    _dups("support_ticket", "CAST(ticket_id AS VARCHAR)"),
    _dups("payment_attempt", "CAST(payment_id AS VARCHAR)"),
    _dups("survey_reply", "CAST(survey_id AS VARCHAR)"),
    _dups("usage_daily", "customer_id || '|' || CAST(seat_id AS VARCHAR) || '|' || strftime(usage_date, '%Y-%m-%d')"),
    _dups("churn_prediction", "CAST(prediction_id AS VARCHAR)"),
]))


def _profile(col: str) -> str:
    if col in ("discount_applied", "price_increase_last_3m"):
        norm = f"CAST(trim({col}) = 'Yes' AS VARCHAR)"
    elif col == "complaint_type":
        norm = f"CASE WHEN {col} IS NULL OR trim({col}) = '' THEN 'No Complaint' ELSE trim({col}) END"
    elif col == "churn":
        norm = f"CAST({col} AS VARCHAR)"
    else:
        norm = initcap_sql(col)
    return (f"SELECT '{col}' AS column_name, CAST({col} AS VARCHAR) AS raw_value, {norm} AS normalised_value, "
            f"count(*) AS row_count FROM subscriber_raw GROUP BY 2, 3")


PROFILE_CATEGORICAL_VALUES_SQL = query("\n" + "\nUNION ALL\n".join(_profile(c) for c in [
    "gender", "country", "city", "customer_segment", "signup_channel", "contract_type", "payment_method",
    "discount_applied", "price_increase_last_3m", "complaint_type", "survey_response", "churn",
]))

CHECK_VALUE_RANGES_SQL = query("""
, r AS (SELECT DISTINCT ON (customer_id, extracted_at) * FROM subscriber_raw),
b AS (SELECT customer_id, extracted_at, age, tenure_months, csat_score, monthly_logins, weekly_active_days,
             concat_ws(',', CASE WHEN age NOT BETWEEN 18 AND 90 THEN 'age' END,
                            CASE WHEN tenure_months < 0 THEN 'tenure' END,
                            CASE WHEN csat_score NOT BETWEEN 1 AND 5 THEN 'csat' END,
                            CASE WHEN monthly_logins < 0 THEN 'logins' END,
                            CASE WHEN weekly_active_days < 0 THEN 'active_days' END) AS broken_rules
      FROM r)
SELECT * FROM b WHERE broken_rules <> ''""")

CHECK_FACT_COVERAGE_SQL = query("""
, t AS (SELECT customer_id, count(*) AS n FROM tickets GROUP BY 1),
f AS (SELECT customer_id, count(*) AS n FROM payments WHERE status = 'Failed' GROUP BY 1),
j AS (SELECT c.customer_id, coalesce(c.support_tickets, 0) AS expected_tickets, coalesce(t.n, 0) AS actual_tickets,
             coalesce(c.payment_failures, 0) AS expected_failures, coalesce(f.n, 0) AS actual_failures
      FROM clean c LEFT JOIN t USING (customer_id) LEFT JOIN f USING (customer_id))
SELECT * FROM j WHERE expected_tickets <> actual_tickets OR expected_failures <> actual_failures""")


def _coverage(name: str, day: str, late: str) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT customer_id) AS distinct_customers,
       min({day}) AS min_date, max({day}) AS max_date, {late} AS late_rows FROM {name}"""


def _late(day: str) -> str:
    return f"count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST({day} AS TIMESTAMP)) > 30 * 86400000000)"


FEED_COVERAGE_SQL = query("\n" + "\nUNION ALL\n".join([
    _coverage("support_ticket", "ticket_date", _late("ticket_date")),
    _coverage("payment_attempt", "payment_date", _late("payment_date")),
    _coverage("survey_reply", "survey_date", _late("survey_date")),
    _coverage("usage_daily", "usage_date", _late("usage_date")),
    _coverage("churn_prediction", "CAST(scored_at AT TIME ZONE 'UTC' AS DATE)", "0"),
]))

CHECK_REFERENTIAL_INTEGRITY_SQL = query("\n" + "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, count(*) AS orphan_rows, count(DISTINCT customer_id) AS orphan_customers
FROM {name} WHERE customer_id NOT IN (SELECT customer_id FROM subscriber_raw)"""
    for name in ["support_ticket", "payment_attempt", "survey_reply", "usage_daily", "churn_prediction"]
))
