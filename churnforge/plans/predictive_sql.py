"""Reference SQL of the model-score questions (see ``predictive``)."""

from churnforge.plans.warehouse_sql import mean_sql, query

TOP_PREDICTED_CHURNERS_SQL = query("""
SELECT p.customer_id, p.churn_probability_30d, p.churn_probability_60d, p.churn_probability_90d, p.predicted_risk_tier,
       c.monthly_fee, rank() OVER (ORDER BY p.churn_probability_90d DESC NULLS FIRST) AS urgency_rank
FROM latest_pred p JOIN clean c USING (customer_id) WHERE c.customer_status = 'Active'
ORDER BY p.churn_probability_90d DESC NULLS FIRST, p.customer_id LIMIT 200""")

LEADING_MODEL_FEATURES_SQL = query(f"""
, parsed AS (SELECT try(CAST(top_features AS JSON)) AS j FROM churn_prediction),
objects AS (SELECT j FROM parsed WHERE json_type(j) = 'OBJECT'),
keyed AS (SELECT j, unnest(json_keys(j)) AS k FROM objects),
pairs AS (SELECT k AS feature_name, TRY_CAST(json_extract_string(j, '$."' || k || '"') AS DECIMAL(30,10)) AS importance
          FROM keyed)
SELECT feature_name, count(*) AS times_appeared_as_top_feature, {mean_sql('importance', 10, 4)} AS avg_feature_importance
FROM pairs GROUP BY 1""")

MODEL_VS_COMPOSITE_RANK_SQL = query("""
, s AS (SELECT l.customer_id, l.composite_risk_score, p.churn_probability_90d
        FROM latest_snapshot l JOIN latest_pred p USING (customer_id) WHERE l.customer_status = 'Active'),
r AS (SELECT *, rank() OVER (ORDER BY churn_probability_90d DESC NULLS FIRST) AS ml_probability_rank,
             rank() OVER (ORDER BY composite_risk_score DESC NULLS FIRST) AS composite_score_rank FROM s)
SELECT customer_id, churn_probability_90d, ml_probability_rank, composite_risk_score, composite_score_rank,
       ml_probability_rank - composite_score_rank AS rank_gap
FROM r ORDER BY churn_probability_90d DESC NULLS FIRST, customer_id LIMIT 100""")

PREDICTED_RISK_BY_SEGMENT_CONTRACT_SQL = query(f"""
SELECT c.customer_segment, c.contract_type, count(*) AS customer_count,
       {mean_sql('p.churn_probability_90d', 4, 4)} AS avg_predicted_churn_prob_90d,
       {mean_sql('c.engagement_score', 2)} AS avg_actual_engagement_score,
       rank() OVER (ORDER BY avg(p.churn_probability_90d) DESC NULLS FIRST) AS predicted_risk_rank
FROM clean_engaged c JOIN latest_pred p USING (customer_id) WHERE c.customer_status = 'Active' GROUP BY 1, 2""")

PREDICTION_COVERAGE_SQL = query("""
, per AS (SELECT customer_id, count(*) AS n FROM churn_prediction GROUP BY 1),
a AS (SELECT c.risk_tier, p.n FROM clean c LEFT JOIN per p USING (customer_id) WHERE c.customer_status = 'Active')
SELECT risk_tier, count(*) AS active_customers, count(n) AS scored_customers, coalesce(sum(n), 0) AS prediction_rows
FROM a GROUP BY 1
UNION ALL SELECT 'ALL', count(*), count(n), coalesce(sum(n), 0) FROM a""")
