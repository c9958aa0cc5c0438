"""Reference SQL of the risk questions (see ``risk``)."""

from churnforge.plans.warehouse_sql import mean_sql, pct_sql, query, rdiv_sql

_TREND = f"""
, m AS (SELECT snapshot_month, count(*) AS total_customers,
               count(*) FILTER (WHERE customer_status = 'Churned') AS churned_customers,
               100.0 * count(*) FILTER (WHERE customer_status = 'Churned') / count(*) AS rate
        FROM snapshot GROUP BY 1),
trend_rows AS (
  SELECT snapshot_month, CAST(date_trunc('quarter', snapshot_month) AS DATE) AS quarter_start, total_customers,
         churned_customers, {pct_sql('churned_customers', 'total_customers')} AS monthly_churn_rate_pct,
         round(avg(rate) OVER (ORDER BY snapshot_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 2)
           AS churn_rate_3mo_moving_avg,
         round(rate - lag(rate) OVER (ORDER BY snapshot_month), 2) AS mom_change_pp
  FROM m)"""

MONTHLY_CHURN_TREND_SQL = query(_TREND + "\nSELECT * FROM trend_rows")

CHURN_TREND_PROJECTION_SQL = query(_TREND + """,
xy AS (SELECT CAST(monthly_churn_rate_pct AS DOUBLE) AS y,
              CAST(row_number() OVER (ORDER BY snapshot_month) AS DOUBLE) AS x FROM trend_rows),
fit AS (SELECT regr_slope(y, x) AS s, regr_intercept(y, x) AS i, max(x) AS mx FROM xy)
SELECT s AS monthly_trend_slope_pp, i AS trend_intercept, round(i + s * (mx + 3), 2) AS projected_churn_rate_next_quarter,
       round(i + s * (mx + 6), 2) AS projected_churn_rate_in_2_quarters FROM fit""")

ENGAGEMENT_CHANGE_3_ROWS_SQL = query(f"""
, l AS (SELECT *, lag(engagement_score_current, 3) OVER (PARTITION BY customer_id ORDER BY snapshot_month) AS earlier
        FROM snapshot)
SELECT customer_status, {mean_sql('engagement_score_current', 2)} AS avg_current_engagement,
       {mean_sql('earlier', 2)} AS avg_engagement_3mo_earlier,
       {mean_sql('engagement_score_current - earlier', 2)} AS avg_3mo_change,
       round(avg(engagement_score_trend), 2) AS avg_trend_field
FROM l WHERE earlier IS NOT NULL GROUP BY 1""")

SNAPSHOT_STATUS_SUMMARY_SQL = query(f"""
SELECT risk_tier, count(*) AS snapshot_rows, count(DISTINCT customer_id) AS distinct_customers,
       count(*) FILTER (WHERE customer_status = 'Churned') AS churned_rows,
       count(DISTINCT customer_id) FILTER (WHERE customer_status = 'Churned') AS churned_customers,
       {pct_sql("count(*) FILTER (WHERE customer_status = 'Churned')", 'count(*)')} AS churn_rate_pct,
       {mean_sql('composite_risk_score', 2)} AS avg_score
FROM snapshot GROUP BY 1""")

TOP_RISKY_ACTIVE_SQL = query("""
SELECT customer_id, snapshot_month, composite_risk_score, risk_tier, engagement_score_current, ticket_volume_score,
       payment_failure_score, rank() OVER (ORDER BY composite_risk_score DESC NULLS LAST) AS risk_rank
FROM latest_snapshot WHERE customer_status = 'Active'
ORDER BY composite_risk_score DESC NULLS LAST, customer_id LIMIT 100""")

MRR_BY_RISK_TIER_SQL = query(f"""
, g AS (SELECT l.risk_tier, count(*) AS active_customers, sum(c.monthly_fee) AS mrr_in_tier
        FROM latest_snapshot l JOIN clean c USING (customer_id) WHERE l.customer_status = 'Active' GROUP BY 1)
SELECT risk_tier, active_customers, mrr_in_tier, {pct_sql('mrr_in_tier', 'sum(mrr_in_tier) OVER ()')} AS pct_of_total_mrr
FROM g""")

RISK_CONCENTRATION_DECILES_SQL = query(f"""
, r AS (SELECT composite_risk_score AS s,
               ntile(10) OVER (ORDER BY composite_risk_score DESC NULLS LAST, customer_id) AS risk_decile
        FROM snapshot WHERE snapshot_month = (SELECT max(snapshot_month) FROM snapshot) AND customer_status = 'Active'),
d AS (SELECT risk_decile, count(*) AS n, sum(s) AS total FROM r GROUP BY 1)
SELECT risk_decile, n AS customers_in_decile, total AS total_risk_score_in_decile,
       {rdiv_sql('total * 10000', 'sum(total) OVER () * 100', 2)} AS pct_of_total_risk_score,
       {rdiv_sql('sum(total) OVER (ORDER BY risk_decile ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 10000',
                 'sum(total) OVER () * 100', 2)} AS cumulative_pct_of_risk
FROM d""")

ACTIVE_TENURE_WINDOWS_SQL = query(f"""
SELECT CASE WHEN tenure_months * 30 BETWEEN 0 AND 30 THEN '0-30 days' WHEN tenure_months * 30 BETWEEN 31 AND 60 THEN '31-60 days'
            WHEN tenure_months * 30 BETWEEN 61 AND 90 THEN '61-90 days' WHEN tenure_months * 30 BETWEEN 91 AND 180 THEN '91-180 days'
            ELSE '180+ days' END AS tenure_window,
       count(*) AS active_customers_in_window, count(*) FILTER (WHERE risk_tier = 'High') AS high_risk_count,
       {pct_sql("count(*) FILTER (WHERE risk_tier = 'High')", 'count(*)')} AS pct_high_risk
FROM clean WHERE customer_status = 'Active' GROUP BY 1""")

REVENUE_AT_RISK_SQL = query(f"""
, a AS (SELECT count(*) FILTER (WHERE risk_tier = 'High' AND customer_status = 'Active') AS high_risk_active_customers,
               coalesce(sum(monthly_fee) FILTER (WHERE risk_tier = 'High' AND customer_status = 'Active'), 0) AS current_mrr_at_risk,
               CAST({rdiv_sql("count(*) FILTER (WHERE risk_tier = 'High' AND customer_status = 'Churned')",
                               "count(*) FILTER (WHERE risk_tier = 'High')", 4)} AS DECIMAL(10,4))
                 AS high_risk_historical_churn_rate
        FROM clean)
SELECT *, round(current_mrr_at_risk * high_risk_historical_churn_rate, 2) AS expected_mrr_loss_next_period,
       round(current_mrr_at_risk * high_risk_historical_churn_rate * 12, 2) AS expected_annualized_revenue_loss FROM a""")

SEGMENT_OVERREPRESENTATION_SQL = query(f"""
, g AS (SELECT customer_segment, contract_type, country, count(*) AS a, count(*) FILTER (WHERE risk_tier = 'High') AS h
        FROM clean WHERE customer_status = 'Active' GROUP BY 1, 2, 3 HAVING count(*) >= 15)
SELECT customer_segment, contract_type, country, a AS active_customers, h AS high_risk_customers,
       {pct_sql('h', 'a')} AS pct_high_risk, {pct_sql('a', 'sum(a) OVER ()')} AS pct_of_active_base,
       {pct_sql('h', 'sum(h) OVER ()')} AS pct_of_all_high_risk
FROM g""")
