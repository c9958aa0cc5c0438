"""Reference SQL of the descriptive questions (see ``descriptive``)."""

from churnforge.plans.warehouse_sql import mean_sql, pct_sql, query, rdiv_sql

CHURN_RATE_SQL = query(f"""
SELECT count(*) AS total_customers, count(*) FILTER (WHERE customer_status = 'Churned') AS churned_customers,
       count(*) FILTER (WHERE customer_status <> 'Churned') AS active_customers,
       {pct_sql("count(*) FILTER (WHERE customer_status = 'Churned')", "count(*)")} AS churn_rate_pct
FROM clean""")

COHORT_CHURN_SQL = query(f"""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_cohort, count(*) AS cohort_size,
       count(*) FILTER (WHERE customer_status = 'Churned') AS churned,
       {pct_sql("count(*) FILTER (WHERE customer_status = 'Churned')", "count(*)")} AS cohort_churn_rate_pct
FROM clean GROUP BY 1""")

CHURN_BY_MONTH_SQL = query("""
SELECT CAST(date_trunc('month', churn_date) AS DATE) AS churn_month, count(*) AS customers_churned
FROM dim WHERE customer_status = 'Churned' AND churn_date IS NOT NULL GROUP BY 1""")


def _churn_by(cols: str, with_churned: bool = True) -> str:
    churned = "count(*) FILTER (WHERE customer_status = 'Churned')"
    extra = f"{churned} AS churned," if with_churned else ""
    return query(f"""
SELECT {cols}, count(*) AS total_customers, {extra} {pct_sql(churned, "count(*)")} AS churn_rate_pct
FROM clean GROUP BY {cols}""")


CHURN_BY_CONTRACT_TYPE_SQL = _churn_by("contract_type")
CHURN_BY_RISK_TIER_SQL = _churn_by("risk_tier")
CHURN_BY_CONTRACT_AND_TENURE_SQL = _churn_by("contract_type, tenure_bucket", with_churned=False)


def _stats(col: str, scale: int, prefix: str) -> str:
    return f"""{mean_sql(col, scale)} AS avg_{prefix},
       round(CAST(quantile_cont({col}, 0.5) AS DECIMAL(38,6)), 2) AS median_{prefix},
       min({col}) AS min_{prefix}, max({col}) AS max_{prefix}, round(stddev_samp({col}), 2) AS stddev_{prefix}"""


ARPU_STATS_BY_STATUS_SQL = query(f"""
SELECT customer_status, count(*) AS customers, {_stats('arpu', 2, 'arpu')} FROM clean GROUP BY 1""")

FEE_BY_STATUS_SQL = query(f"""
SELECT churn, count(*) AS customers, {_stats('monthly_fee', 0, 'fee')} FROM clean GROUP BY 1""")

ARPU_BAND_BY_STATUS_SQL = query("""
SELECT CASE WHEN arpu < 20 THEN 'Under $20' WHEN arpu < 40 THEN '$20–$39.99' WHEN arpu < 60 THEN '$40–$59.99'
            ELSE '$60+' END AS arpu_band, customer_status, count(*) AS customers
FROM clean GROUP BY 1, 2""")

LOST_MRR_BY_CONTRACT_SQL = query(f"""
SELECT contract_type, count(*) AS churned_customers, sum(arpu) AS total_lost_mrr, {mean_sql('arpu', 2)} AS avg_arpu_lost
FROM clean WHERE customer_status = 'Churned' GROUP BY 1""")

TENURE_AT_CHURN_DISTRIBUTION_SQL = query(f"""
, b AS (SELECT tenure_bucket, count(*) AS n, min(tenure_months) AS lo FROM clean
        WHERE customer_status = 'Churned' GROUP BY 1)
SELECT tenure_bucket, n AS churned_customers, {pct_sql('n', 'sum(n) OVER ()')} AS pct_of_all_churn,
       {pct_sql('sum(n) OVER (ORDER BY lo RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'sum(n) OVER ()')}
         AS cumulative_pct
FROM b""")

TENURE_AT_CHURN_SUMMARY_SQL = query(f"""
SELECT {mean_sql('tenure_months', 0, 1)} AS avg_tenure_at_churn,
       round(CAST(quantile_cont(tenure_months, 0.5) AS DECIMAL(38,6)), 1) AS median_tenure_at_churn
FROM clean WHERE customer_status = 'Churned'""")

EARLY_CHURN_SHARE_SQL = query(f"""
SELECT count(*) FILTER (WHERE tenure_months <= 6) AS churned_within_6mo, count(*) AS total_churned,
       {pct_sql('count(*) FILTER (WHERE tenure_months <= 6)', 'count(*)')} AS pct_early_churn
FROM clean WHERE customer_status = 'Churned'""")

ARPU_CHURNED_VS_RETAINED_SQL = query(f"""
SELECT churn, count(*) AS customer_count, {mean_sql('arpu', 2)} AS avg_arpu,
       round(CAST(quantile_cont(arpu, 0.5) AS DECIMAL(38,6)), 2) AS median_arpu,
       round(stddev_samp(arpu), 2) AS arpu_stddev,
       {rdiv_sql('(CAST(quantile_cont(arpu * 100, 0.5) * 10 AS HUGEINT) * count(arpu) - sum(arpu) * 1000)',
                 'count(arpu) * 1000', 2)} AS median_minus_mean_skew_check
FROM clean GROUP BY 1""")

ARPU_QUINTILE_CHURN_SQL = query(f"""
, q AS (SELECT ntile(5) OVER (ORDER BY arpu ASC NULLS LAST, customer_id) AS arpu_quintile, arpu, churn FROM clean)
SELECT arpu_quintile, min(arpu) AS min_arpu, max(arpu) AS max_arpu, count(*) AS total_customers,
       count(*) FILTER (WHERE churn = 1) AS churned_customers,
       {pct_sql('count(*) FILTER (WHERE churn = 1)', 'count(*)')} AS churn_rate_pct
FROM q GROUP BY 1""")

CHURN_BY_FEE_BUCKET_SQL = query(f"""
SELECT CASE WHEN monthly_fee < 20 THEN '1. Low ($0-19.99)' WHEN monthly_fee < 40 THEN '2. Mid-Low ($20-39.99)'
            WHEN monthly_fee < 60 THEN '3. Mid ($40-59.99)' WHEN monthly_fee < 80 THEN '4. Mid-High ($60-79.99)'
            ELSE '5. High ($80+)' END AS arpu_bucket,
       count(*) AS total_customers, count(*) FILTER (WHERE churn = 1) AS churned_customers,
       {pct_sql('count(*) FILTER (WHERE churn = 1)', 'count(*)')} AS churn_rate_pct,
       {mean_sql('monthly_fee')} AS avg_arpu_in_bucket
FROM clean GROUP BY 1""")

EARLY_CHURN_BY_MONTH_SQL = query(f"""
, m AS (SELECT tenure_months AS tenure_month, count(*) AS n FROM clean
        WHERE customer_status = 'Churned' AND tenure_months <= 6 GROUP BY 1)
SELECT tenure_month, n AS churned_customers, {pct_sql('n', 'sum(n) OVER ()')} AS pct_of_total_churn FROM m""")

BASE_DISTRIBUTION_SETS_SQL = query(f"""
, g AS (
  SELECT 'segment' AS grouping_set, customer_segment, NULL AS gender, NULL AS country, NULL AS city, count(*) AS n
    FROM clean GROUP BY customer_segment
  UNION ALL SELECT 'gender', NULL, gender, NULL, NULL, count(*) FROM clean GROUP BY gender
  UNION ALL SELECT 'country', NULL, NULL, country, NULL, count(*) FROM clean GROUP BY country
  UNION ALL SELECT 'country_city', NULL, NULL, country, city, count(*) FROM clean GROUP BY country, city
)
SELECT grouping_set, customer_segment, gender, country, city, n AS customer_count,
       {pct_sql('n', 'sum(n) OVER ()')} AS pct_of_total_base
FROM g""")

ARPU_BY_SEGMENT_RANK_SQL = query(f"""
SELECT customer_segment, count(*) AS customer_count, {mean_sql('arpu', 2)} AS avg_arpu,
       round(CAST(quantile_cont(arpu, 0.5) AS DECIMAL(38,6)), 2) AS median_arpu,
       round(stddev_samp(arpu), 2) AS arpu_stddev, min(arpu) AS min_arpu, max(arpu) AS max_arpu,
       rank() OVER (ORDER BY avg(arpu) DESC NULLS LAST) AS segment_arpu_rank
FROM clean GROUP BY 1""")

REVENUE_CONCENTRATION_SQL = query(f"""
, s AS (SELECT customer_segment, sum(total_revenue) AS segment_revenue FROM clean GROUP BY 1)
SELECT customer_segment, segment_revenue, {pct_sql('segment_revenue', 'sum(segment_revenue) OVER ()')} AS pct_of_total_revenue,
       {pct_sql('sum(segment_revenue) OVER (ORDER BY segment_revenue DESC NULLS LAST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)',
                'sum(segment_revenue) OVER ()')} AS cumulative_pct_of_revenue,
       rank() OVER (ORDER BY segment_revenue DESC NULLS LAST) AS revenue_rank
FROM s""")

CITIES_PER_COUNTRY_SQL = query("""
, c AS (SELECT country, count(DISTINCT city) AS distinct_cities, count(*) AS customers FROM clean GROUP BY 1)
SELECT country, distinct_cities, customers,
       (min(distinct_cities) OVER () = max(distinct_cities) OVER ()) AS all_equal
FROM c""")
