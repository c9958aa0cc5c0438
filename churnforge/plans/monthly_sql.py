"""Reference SQL of the month-by-month views and table checks."""

from churnforge.plans.warehouse_sql import pct_sql, query, rdiv_sql

CALENDAR_DIMENSION_SQL = """
WITH dates AS (SELECT signup_date AS d FROM subscriber_raw UNION ALL SELECT ticket_date FROM support_ticket
  UNION ALL SELECT payment_date FROM payment_attempt UNION ALL SELECT survey_date FROM survey_reply
  UNION ALL SELECT usage_date FROM usage_daily UNION ALL SELECT CAST(scored_at AT TIME ZONE 'UTC' AS DATE) FROM churn_prediction)
SELECT CAST(d AS DATE) AS date_key, year(d) AS year, month(d) AS month, monthname(d) AS month_name, quarter(d) AS quarter,
       dayofweek(d) AS day_of_week, dayofweek(d) IN (0, 6) AS is_weekend
FROM (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS d FROM dates)"""

MRR_MOVEMENTS_SQL = query(f"""
, months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(least(signup_date, churn_date))),
    date_trunc('month', max(greatest(signup_date, churn_date))), INTERVAL 1 MONTH)) AS DATE) AS month FROM dim),
sums AS (SELECT month,
    (SELECT coalesce(sum(monthly_fee), 0) FROM dim WHERE date_trunc('month', signup_date) < month) AS joined_before,
    (SELECT coalesce(sum(monthly_fee), 0) FROM dim WHERE date_trunc('month', churn_date) < month) AS lost_before,
    (SELECT coalesce(sum(monthly_fee), 0) FROM dim WHERE date_trunc('month', signup_date) = month) AS new_mrr,
    (SELECT coalesce(sum(monthly_fee), 0) FROM dim WHERE date_trunc('month', churn_date) = month) AS churned_mrr,
    (SELECT count(*) FROM dim WHERE date_trunc('month', signup_date) = month) AS new_customers,
    (SELECT count(*) FROM dim WHERE date_trunc('month', churn_date) = month) AS churned_customers FROM months)
SELECT month, joined_before - lost_before AS opening_mrr, new_mrr, churned_mrr,
       joined_before - lost_before + new_mrr - churned_mrr AS closing_mrr, new_customers, churned_customers,
       {pct_sql('churned_mrr', 'joined_before - lost_before')} AS churned_mrr_pct FROM sums""")

COHORT_RETENTION_CURVE_SQL = query(f"""
, cohorts AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_cohort, * FROM dim),
grid AS (SELECT DISTINCT signup_cohort, CAST(n AS INT) AS months_since_signup
         FROM cohorts, range(0, 1000) AS r(n) WHERE n < date_diff('month', signup_cohort, DATE '2026-06-01'))
SELECT g.signup_cohort, months_since_signup, count(*) AS cohort_size,
       count(*) FILTER (WHERE churn = 0 OR tenure_months > months_since_signup) AS retained,
       {pct_sql('count(*) FILTER (WHERE churn = 0 OR tenure_months > months_since_signup)', 'count(*)')} AS retention_pct
FROM grid g JOIN cohorts c ON c.signup_cohort = g.signup_cohort GROUP BY ALL""")

_STEP = "CASE {} WHEN 'low' THEN 1 WHEN 'medium' THEN 2 ELSE 3 END"
SNAPSHOT_TIER_MIGRATION_SQL = query(f"""
, moves AS (SELECT b.snapshot_month, a.risk_tier AS from_tier, b.risk_tier AS to_tier FROM snapshot a JOIN snapshot b
  ON a.customer_id = b.customer_id AND b.snapshot_month = a.snapshot_month + INTERVAL 1 MONTH
  WHERE a.composite_risk_score IS NOT NULL AND b.composite_risk_score IS NOT NULL)
SELECT m.snapshot_month, from_tier, to_tier, count(*) AS customers, {pct_sql('count(*)', 'any_value(t.n)')} AS pct_of_from_tier,
       {_STEP.format('to_tier')} - {_STEP.format('from_tier')} AS tier_steps
FROM moves m JOIN (SELECT snapshot_month, from_tier, count(*) AS n FROM moves GROUP BY ALL) t USING (snapshot_month, from_tier)
GROUP BY m.snapshot_month, from_tier, to_tier""")

TICKET_BACKLOG_BY_MONTH_SQL = query(f"""
, months AS (SELECT complaint_type, CAST(unnest(generate_series(date_trunc('month', min(ticket_date)),
    (SELECT date_trunc('month', max(ticket_date)) FROM tickets), INTERVAL 1 MONTH)) AS DATE) AS ticket_month FROM tickets GROUP BY 1)
SELECT ticket_month, m.complaint_type, count(*) FILTER (WHERE own) AS tickets, count(*) FILTER (WHERE own AND open) AS open_tickets,
       count(*) FILTER (WHERE open) AS open_backlog,
       {pct_sql('count(*) FILTER (WHERE own AND escalated)', 'count(*) FILTER (WHERE own)')} AS escalation_rate_pct
FROM (SELECT m.*, t.escalated, date_trunc('month', t.ticket_date) = ticket_month AS own, t.resolution_time_hours IS NULL AS open
      FROM months m JOIN tickets t ON t.complaint_type IS NOT DISTINCT FROM m.complaint_type
       AND date_trunc('month', t.ticket_date) <= ticket_month) m GROUP BY ALL""")

FAILED_PAYMENT_RECOVERY_SQL = query(f"""
, failures AS (SELECT * FROM payments f WHERE status = 'Failed' AND NOT EXISTS (SELECT 1 FROM payments e
    WHERE e.customer_id = f.customer_id AND e.status = 'Failed' AND (e.payment_date, e.payment_id) < (f.payment_date, f.payment_id)
      AND e.payment_date >= f.payment_date - 14)),
waits AS (SELECT f.*, (SELECT min(s.payment_date) - f.payment_date FROM payments s WHERE s.customer_id = f.customer_id
    AND s.status = 'Success' AND (s.payment_date, s.payment_id) > (f.payment_date, f.payment_id)
    AND s.payment_date <= f.payment_date + 14) AS wait FROM failures f)
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS failure_month, count(*) AS failures, count(wait) AS recovered,
       {pct_sql('count(wait)', 'count(*)')} AS recovery_rate_pct, {rdiv_sql('coalesce(sum(wait), 0)', 'count(wait)')} AS avg_days_to_recovery,
       coalesce(sum(amount) FILTER (WHERE wait IS NULL), 0) AS uncollected_amount
FROM waits GROUP BY 1""")


def _leaks(name: str, table: str, column: str) -> str:
    return f"SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count({column}) AS populated_rows, count(*) - count({column}) AS null_rows FROM {table}"


CHECK_NULL_LEAKS_SQL = query(" UNION ALL ".join([
    _leaks("clean_subscribers", "clean", "complaint_type"), _leaks("build_dim_customers", "dim", "customer_status"),
    _leaks("build_customer_monthly_snapshot", "snapshot", "customer_status"), _leaks("load_support_tickets", "tickets", "theme_id"),
]))


def _range(column: str) -> str:
    return (f"SELECT '{column}' AS score_name, count(*) AS total_rows, min({column}) AS min_score, "
            f"{rdiv_sql(f'sum(CAST({column} * 100 AS HUGEINT))', f'count({column}) * 100')} AS avg_score, "
            f"max({column}) AS max_score, count(DISTINCT {column}) AS distinct_values FROM scores")


CHECK_SCORE_RANGES_SQL = query(" UNION ALL ".join(map(_range, ["ticket_volume_score", "payment_failure_score", "composite_risk_score"])))
