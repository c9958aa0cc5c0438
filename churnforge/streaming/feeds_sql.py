"""Reference SQL of the streamed tables: what the stream must equal once the whole feed is read."""

from churnforge.plans.warehouse_sql import query

STREAM_USAGE_DAILY_UPSERT_SQL = query("SELECT * FROM usage_current")

STREAM_USAGE_MONTHLY_ROLLUP_SQL = query(
    "SELECT customer_id, usage_month, monthly_logins, weekly_active_days, avg_session_time, features_used "
    "FROM usage_month_base"
)

STREAM_TICKET_COUNTS_MONTHLY_SQL = query("""
SELECT customer_id, CAST(date_trunc('month', ticket_date) AS DATE) AS ticket_month, count(DISTINCT ticket_id) AS ticket_count,
       count(DISTINCT ticket_id) FILTER (WHERE escalated) AS escalated_count,
       count(DISTINCT ticket_id) FILTER (WHERE resolution_time_hours IS NULL) AS unresolved_count
FROM support_ticket GROUP BY 1, 2""")

STREAM_FAILED_PAYMENTS_MONTHLY_SQL = query("""
, p AS (SELECT DISTINCT ON (payment_id) * FROM payment_attempt)
SELECT customer_id, CAST(date_trunc('month', payment_date) AS DATE) AS payment_month, count(*) AS attempts,
       count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed,
       coalesce(sum(amount) FILTER (WHERE lower(trim(status)) = 'failed'), 0) AS failed_amount
FROM p GROUP BY 1, 2""")
