"""Reference SQL of the training set and of the checks on logged scores (see ``training`` and ``scoring``)."""

from churnforge.plans.warehouse_sql import query

BUILD_CHURN_TRAINING_SET_SQL = query("""
, days AS (SELECT customer_id, usage_date, sum(login_count) AS logins FROM usage_current GROUP BY 1, 2),
k AS (
  SELECT s.customer_id, s.snapshot_month AS c, s.tenure_months_at_snapshot AS tenure_months, d.churn_date
  FROM spine s JOIN dim d USING (customer_id)
  WHERE d.signup_date <= s.snapshot_month AND (d.churn_date IS NULL OR d.churn_date > s.snapshot_month)
    AND s.snapshot_month + 90 <= DATE '2026-06-01'),
u AS (SELECT k.customer_id, k.c, sum(logins) FILTER (WHERE usage_date >= c - 90) AS logins, count(*) FILTER (WHERE usage_date >= c - 90) AS n,
             date_diff('day', max(usage_date), any_value(c)) AS since
      FROM k JOIN days USING (customer_id) WHERE usage_date < c GROUP BY 1, 2),
t AS (SELECT k.customer_id, k.c, count(*) AS n FROM k JOIN tickets USING (customer_id) WHERE ticket_date < c AND ticket_date >= c - 90 GROUP BY 1, 2),
f AS (SELECT k.customer_id, k.c, count(*) AS n FROM k JOIN payments USING (customer_id)
      WHERE status = 'Failed' AND payment_date < c AND payment_date >= c - 90 GROUP BY 1, 2),
a AS (SELECT k.customer_id, k.c, arg_max(csat_score, (survey_date, survey_id)) AS csat FROM k JOIN surveys USING (customer_id)
      WHERE csat_score IS NOT NULL AND survey_date < c GROUP BY 1, 2)
SELECT k.customer_id, k.c AS cutoff_date, k.tenure_months, coalesce(u.logins, 0) AS logins_90d, coalesce(u.n, 0) AS active_days_90d,
       u.since AS days_since_usage, coalesce(t.n, 0) AS tickets_90d, coalesce(f.n, 0) AS failed_payments_90d, a.csat AS last_csat_score,
       coalesce(k.churn_date <= k.c + 90, false) AS churned_90d
FROM k LEFT JOIN u USING (customer_id, c) LEFT JOIN t USING (customer_id, c) LEFT JOIN f USING (customer_id, c) LEFT JOIN a USING (customer_id, c)""")

PREDICTION_ACCURACY_SQL = query("""
, s AS (SELECT model_version, CAST(churn_probability_90d AS DOUBLE) AS p, CAST(CAST(scored_at AS TIMESTAMP) AS DATE) AS d, signup_date, churn_date
        FROM churn_prediction JOIN dim USING (customer_id) WHERE churn_probability_90d IS NOT NULL),
o AS (SELECT model_version, p, CAST(coalesce(churn_date <= d + 90, false) AS INT) AS y FROM s
      WHERE d + 90 <= DATE '2026-06-01' AND signup_date <= d AND (churn_date IS NULL OR churn_date > d)),
pairs AS (SELECT l.model_version, avg(CASE WHEN l.p > r.p THEN 1.0 WHEN l.p = r.p THEN 0.5 ELSE 0.0 END) AS auc
          FROM o l JOIN o r ON l.model_version = r.model_version AND l.y = 1 AND r.y = 0 GROUP BY 1)
SELECT model_version, count(*) AS scored, sum(y) AS churned, avg(p) AS avg_probability, avg(y) AS churn_rate, avg((p - y) * (p - y)) AS brier_score,
       any_value(auc) AS auc
FROM o LEFT JOIN pairs USING (model_version) GROUP BY 1""")

MODEL_SCORE_DRIFT_SQL = """
WITH s AS (SELECT * FROM churn_prediction WHERE churn_probability_90d IS NOT NULL),
v AS (SELECT model_version, quantile_disc(epoch_us(scored_at), 0.5) AS middle, count(*) AS n FROM s GROUP BY 1),
o AS (SELECT model_version, n, lag(model_version) OVER w AS previous_version, lag(n) OVER w AS previous_n FROM v WINDOW w AS (ORDER BY middle, model_version)),
t AS (SELECT model_version, predicted_risk_tier, count(*) AS scores, avg(churn_probability_90d) AS mean FROM s GROUP BY 1, 2),
k AS (SELECT DISTINCT o.*, t.predicted_risk_tier FROM o JOIN t ON t.model_version IN (o.model_version, o.previous_version) WHERE previous_version IS NOT NULL),
r AS (SELECT k.model_version, k.previous_version, k.predicted_risk_tier, coalesce(p.scores, 0) AS previous_scores, coalesce(c.scores, 0) AS scores,
             coalesce(p.scores, 0) / k.previous_n AS previous_share, coalesce(c.scores, 0) / k.n AS share,
             p.mean AS previous_avg_probability, c.mean AS avg_probability
      FROM k LEFT JOIN t c ON c.model_version = k.model_version AND c.predicted_risk_tier = k.predicted_risk_tier
             LEFT JOIN t p ON p.model_version = k.previous_version AND p.predicted_risk_tier = k.predicted_risk_tier),
i AS (SELECT *, (greatest(share, 0.0001) - greatest(previous_share, 0.0001)) * ln(greatest(share, 0.0001) / greatest(previous_share, 0.0001)) AS stability_index FROM r)
SELECT *, sum(stability_index) OVER (PARTITION BY model_version) AS version_stability_index FROM i"""
