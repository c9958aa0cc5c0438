"""Reference SQL of the diagnostic questions (see ``diagnostic``)."""

from churnforge.plans.warehouse_sql import mean_sql, pct_sql, query, rdiv_sql

ENGAGEMENT_BY_STATUS_SQL = query(f"""
SELECT customer_status, {mean_sql('engagement_score', 2)} AS avg_engagement_score, count(*) AS customers
FROM clean_engaged GROUP BY 1""")

EARLIEST_BAND_PROFILE_SQL = query(f"""
, bands AS (SELECT tenure_band FROM clean_engaged WHERE customer_status = 'Churned' AND tenure_at_churn IS NOT NULL
            GROUP BY 1 ORDER BY min(tenure_at_churn), tenure_band NULLS LAST LIMIT 2)
SELECT tenure_band, count(*) AS churned,
       {mean_sql('engagement_score', 2)} AS avg_engagement_score_churned,
       {mean_sql('monthly_logins')} AS avg_monthly_logins_churned,
       {mean_sql('features_used')} AS avg_features_used_churned,
       {mean_sql('support_tickets')} AS avg_tickets_churned,
       {mean_sql('csat_score', 1)} AS avg_csat_churned
FROM clean_engaged WHERE customer_status = 'Churned' AND tenure_band IN (SELECT tenure_band FROM bands)
GROUP BY 1""")

BASE_PROFILE_BY_CHURN_SQL = query(f"""
SELECT 'all' AS population, {mean_sql('engagement_score', 2)} AS avg_engagement_score,
       round(CAST(quantile_cont(engagement_score, 0.5) AS DECIMAL(38,6)), 2) AS median_engagement_score,
       {mean_sql('support_tickets')} AS avg_support_tickets, {mean_sql('payment_failures')} AS avg_payment_failures,
       {pct_sql('count(*) FILTER (WHERE payment_failures > 0)', 'count(*)')} AS pct_customers_with_any_failure
FROM clean_engaged
UNION ALL
SELECT CASE WHEN churn = 1 THEN 'churned' ELSE 'retained' END, {mean_sql('engagement_score', 2)}, NULL,
       {mean_sql('support_tickets')}, {mean_sql('payment_failures')}, NULL
FROM clean_engaged GROUP BY churn""")

ENGAGEMENT_BEFORE_CHURN_SQL = query(f"""
SELECT e.usage_month, d.churn_date,
       (year(d.churn_date) - year(e.usage_month)) * 12 + month(d.churn_date) - month(e.usage_month) AS months_before_churn,
       {mean_sql('e.engagement_score', 2)} AS avg_engagement_score, count(DISTINCT e.customer_id) AS customers
FROM engagement_monthly e JOIN dim d ON d.customer_id = e.customer_id
WHERE d.churn = 1 AND d.churn_date IS NOT NULL GROUP BY 1, 2""")

ENGAGEMENT_DROP_CUSTOMERS_SQL = query("""
, fl AS (SELECT customer_id, arg_min(engagement_score, usage_month) AS first, arg_max(engagement_score, usage_month) AS latest
         FROM engagement_monthly GROUP BY 1)
SELECT c.customer_status, count(*) AS customers_with_engagement_drop
FROM fl JOIN clean c USING (customer_id)
WHERE first > 0 AND (latest - first) / first <= -0.30 GROUP BY 1""")

USAGE_LAST_3_MONTHS_SQL = query(f"""
, k AS (SELECT u.*, d.churn, row_number() OVER (PARTITION BY u.customer_id ORDER BY u.usage_month DESC) AS months_back
        FROM usage_monthly u JOIN dim d USING (customer_id)
        WHERE d.churn <> 1 OR u.usage_month <= d.churn_date)
SELECT churn, months_back, {mean_sql('monthly_logins')} AS avg_monthly_logins,
       {mean_sql('features_used')} AS avg_features_used, {mean_sql('last_login_days_ago')} AS avg_last_login_days_ago
FROM k WHERE months_back <= 3 GROUP BY 1, 2""")

LOGIN_DECLINE_BEFORE_CHURN_SQL = query(f"""
, k AS (SELECT u.monthly_logins,
               least(12, ((year(d.churn_date) - year(u.usage_month)) * 12 + month(d.churn_date) - month(u.usage_month)
                 - CASE WHEN day(d.churn_date) < day(u.usage_month) THEN 1 ELSE 0 END) % 12) AS months_before_churn
        FROM usage_monthly u JOIN dim d USING (customer_id)
        WHERE d.churn = 1 AND d.churn_date IS NOT NULL AND u.usage_month <= d.churn_date)
SELECT months_before_churn, {mean_sql('monthly_logins')} AS avg_logins, count(*) AS data_points FROM k GROUP BY 1""")

TICKET_STATS_BY_STATUS_SQL = query(f"""
SELECT c.customer_status, count(DISTINCT t.ticket_id) AS total_tickets, count(DISTINCT t.customer_id) AS customers_with_tickets,
       {rdiv_sql('count(DISTINCT t.ticket_id)', 'count(DISTINCT t.customer_id)', 2)} AS avg_tickets_per_customer,
       {pct_sql('count(*) FILTER (WHERE t.escalated)', 'count(DISTINCT t.ticket_id)')} AS escalation_rate_pct,
       {mean_sql('t.resolution_time_hours', 2)} AS avg_resolution_hours
FROM tickets t JOIN clean c USING (customer_id) GROUP BY 1""")

CHURNED_COMPLAINT_THEMES_SQL = query(f"""
, g AS (SELECT th.theme_name, count(*) AS n FROM tickets t JOIN themes th USING (theme_id)
        JOIN clean c ON c.customer_id = t.customer_id WHERE c.customer_status = 'Churned' GROUP BY 1)
SELECT theme_name, n AS ticket_count, {pct_sql('n', 'sum(n) OVER ()')} AS pct_of_churned_tickets FROM g""")

TICKETS_BEFORE_CHURN_SQL = query("""
SELECT count(DISTINCT t.customer_id) AS customers_with_pre_churn_tickets, count(*) AS tickets_in_last_90_days
FROM tickets t JOIN dim d USING (customer_id)
WHERE d.churn = 1 AND t.ticket_date BETWEEN CAST(d.churn_date - INTERVAL 90 DAY AS DATE) AND d.churn_date""")

THEME_CHURN_RANK_SQL = query(f"""
, g AS (SELECT t.theme_id, count(DISTINCT t.customer_id) AS n,
               count(DISTINCT t.customer_id) FILTER (WHERE c.customer_status = 'Churned') AS churned
        FROM tickets t JOIN clean c USING (customer_id) WHERE t.theme_id IS NOT NULL GROUP BY 1)
SELECT th.theme_group, th.theme_name, g.n AS customers_with_ticket_type, g.churned AS of_which_churned,
       {pct_sql('g.churned', 'g.n')} AS churn_rate_among_ticket_holders,
       rank() OVER (ORDER BY g.churned / g.n DESC) AS risk_rank
FROM g JOIN themes th USING (theme_id)""")

LOCATION_TICKET_PROFILE_SQL = query(f"""
, per AS (SELECT customer_id, count(*) AS n FROM tickets GROUP BY 1),
loc AS (SELECT c.country, c.city, count(*) AS customer_count, coalesce(sum(p.n), 0) AS total_tickets,
               count(*) FILTER (WHERE c.customer_status = 'Churned') AS churned
        FROM clean c LEFT JOIN per p USING (customer_id) GROUP BY 1, 2 HAVING count(*) >= 20),
types AS (SELECT c.country, c.city, t.complaint_type, count(*) AS n FROM tickets t JOIN clean c USING (customer_id)
          WHERE t.complaint_type IS NOT NULL GROUP BY 1, 2, 3),
modes AS (SELECT country, city, complaint_type FROM (
            SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY n DESC, complaint_type) AS r FROM types)
          WHERE r = 1)
SELECT l.country, l.city, l.customer_count, l.total_tickets,
       {rdiv_sql('l.total_tickets', 'l.customer_count', 2)} AS tickets_per_customer,
       {pct_sql('l.churned', 'l.customer_count')} AS churn_rate_pct, m.complaint_type AS most_common_complaint_type
FROM loc l LEFT JOIN modes m ON m.country IS NOT DISTINCT FROM l.country AND m.city IS NOT DISTINCT FROM l.city""")

PAYMENT_FAILURE_RATE_BY_STATUS_SQL = query(f"""
SELECT c.customer_status, count(*) AS total_attempts, count(*) FILTER (WHERE p.status = 'Failed') AS failed_attempts,
       {pct_sql("count(*) FILTER (WHERE p.status = 'Failed')", 'count(*)')} AS failure_rate_pct
FROM payments p JOIN clean c USING (customer_id) GROUP BY 1""")

FAILURE_TIMING_WINDOWS_SQL = query(f"""
, f AS (SELECT p.customer_id, d.churn_date - p.payment_date AS d FROM payments p JOIN dim d USING (customer_id)
        WHERE p.status = 'Failed' AND d.churn = 1 AND d.churn_date IS NOT NULL)
SELECT CASE WHEN d <= 30 THEN '1. Within last 30 days' WHEN d <= 90 THEN '2. 31-90 days before'
            WHEN d <= 180 THEN '3. 91-180 days before' ELSE '4. 180+ days before' END AS failure_window,
       count(*) AS failed_payment_count, count(DISTINCT customer_id) AS distinct_customers,
       {mean_sql('d', 0, 1)} AS avg_days_before_churn
FROM f WHERE d >= 0 GROUP BY 1""")

FAILURE_CONTRIBUTION_BY_STATUS_SQL = query(f"""
SELECT c.customer_status, count(*) AS total_payment_attempts, count(*) FILTER (WHERE p.status = 'Failed') AS failed_attempts,
       {pct_sql("count(*) FILTER (WHERE p.status = 'Failed')", 'count(*)')} AS failure_rate_pct,
       count(DISTINCT p.customer_id) AS distinct_customers,
       count(DISTINCT p.customer_id) FILTER (WHERE p.status = 'Failed') AS customers_with_at_least_one_failure,
       {pct_sql("count(DISTINCT p.customer_id) FILTER (WHERE p.status = 'Failed')", 'count(DISTINCT p.customer_id)')}
         AS pct_customers_with_failure
FROM payments p JOIN clean c USING (customer_id) GROUP BY 1""")

LAST_FAILURE_TO_CHURN_SQL = query("""
SELECT p.customer_id, max(p.payment_date) AS last_failed_payment_date, d.churn_date,
       d.churn_date - max(p.payment_date) AS days_between_failure_and_churn
FROM payments p JOIN dim d USING (customer_id) WHERE p.status = 'Failed' AND d.churn = 1 GROUP BY 1, 3""")

LATE_FAILURE_SHARE_SQL = query(f"""
, late AS (SELECT DISTINCT p.customer_id FROM payments p JOIN dim d USING (customer_id)
           WHERE d.churn = 1 AND p.status = 'Failed'
             AND p.payment_date BETWEEN CAST(d.churn_date - INTERVAL 30 DAY AS DATE) AND d.churn_date),
t AS (SELECT count(*) AS total_churned FROM dim WHERE churn = 1),
w AS (SELECT count(*) AS churned_with_late_failure FROM late)
SELECT total_churned, churned_with_late_failure,
       {pct_sql('churned_with_late_failure', 'total_churned')} AS pct_churned_with_late_payment_failure
FROM t, w""")

SURVEY_SCORES_BY_STATUS_SQL = query(f"""
SELECT c.customer_status, count(*) AS survey_responses, {mean_sql('s.csat_score', 1)} AS avg_csat_score,
       {mean_sql('s.nps_score')} AS avg_nps_score
FROM surveys s JOIN clean c USING (customer_id) GROUP BY 1""")

SURVEY_RESPONSE_MIX_CHURNED_SQL = query(f"""
, g AS (SELECT s.survey_response, count(*) AS n FROM surveys s JOIN clean c USING (customer_id)
        WHERE c.customer_status = 'Churned' GROUP BY 1)
SELECT survey_response, n AS responses, {pct_sql('n', 'sum(n) OVER ()')} AS pct_of_churned_responses FROM g""")

LAST_SURVEY_TO_CHURN_SQL = query("""
SELECT s.customer_id, max(s.survey_date) AS last_survey_date, d.churn_date,
       d.churn_date - max(s.survey_date) AS days_between_survey_and_churn
FROM surveys s JOIN dim d USING (customer_id) WHERE d.churn = 1 GROUP BY 1, 3""")


def _driver(label: str, col: str, scale: int) -> str:
    return f"""SELECT '{label}' AS driver,
       {mean_sql(f'CASE WHEN churn = 1 THEN {col} END', scale)} AS avg_value_churned,
       {mean_sql(f'CASE WHEN churn = 0 THEN {col} END', scale)} AS avg_value_retained,
       round(CAST(avg(CASE WHEN churn = 1 THEN CAST({col} AS DECIMAL(38,10)) END)
           - avg(CASE WHEN churn = 0 THEN CAST({col} AS DECIMAL(38,10)) END) AS DECIMAL(38,9)), 2) AS gap
FROM clean_engaged"""


CHURN_DRIVER_GAPS_SQL = query(f"""
, fc AS (
  SELECT c.customer_status,
         {pct_sql("count(DISTINCT p.customer_id) FILTER (WHERE p.status = 'Failed')", 'count(DISTINCT p.customer_id)')} AS pct
  FROM payments p JOIN clean c USING (customer_id) GROUP BY 1),
d AS (
  {_driver('ARPU (price)', 'arpu', 2)}
  UNION ALL {_driver('Engagement score', 'engagement_score', 2)}
  UNION ALL {_driver('Support tickets', 'support_tickets', 0)}
  UNION ALL {_driver('CSAT score', 'csat_score', 1)}
  UNION ALL SELECT '% customers with a failed payment',
         (SELECT pct FROM fc WHERE customer_status = 'Churned'), (SELECT pct FROM fc WHERE customer_status = 'Active'),
         (SELECT pct FROM fc WHERE customer_status = 'Churned') - (SELECT pct FROM fc WHERE customer_status = 'Active'))
SELECT *, rank() OVER (ORDER BY abs(gap) DESC NULLS LAST) AS gap_rank FROM d""")
