"""Early-warning actions and stand-in usage on hand-made customers."""

import datetime as dt
from decimal import Decimal

from churnforge.plans import prescriptive
from churnforge.plans.snapshot import with_decile_tier

AS_OF = dt.date(2026, 6, 1)


MEASURES = ["last_login_days_ago", "features_used", "escalations", "payment_failures", "csat_score", "avg_resolution_time", "monthly_fee"]


def test_every_need_gets_its_action(spark):
    # Made-up accounts: 20 lost ones with low engagement set the cut-off; each of the eight listed stands out in one measure.
    plain = (5, 10, 1, 1, 4, 10, 50)
    worst = {"last_login_days_ago": 500, "features_used": 0, "escalations": 90, "payment_failures": 90, "csat_score": 1, "avg_resolution_time": 900, "monthly_fee": 5000}
    # With 100 calm accounts, all 20 features used but for one, and the best rating but for one, single exceptions stand out.
    calm = (5, 20, 1, 1, 5, 10, 50)
    rows = [(f"L{k}", "Churned", 1, Decimal(5), 100, *plain) for k in range(20)]
    rows += [(f"C{k}", "Active", 0, Decimal(90), 100, *calm) for k in range(100)]
    for name, value in worst.items():
        rows.append((name, "Active", 0, Decimal(5), 100, *(value if m == name else v for m, v in zip(MEASURES, calm))))
    rows.append(("tickets_90d", "Active", 0, Decimal(5), 900, *calm))
    schema = "customer_id string, customer_status string, churn int, engagement_score decimal(10,2), arpu int, " + ", ".join(f"{m} int" for m in MEASURES)
    clean = spark.createDataFrame(rows, schema)
    tickets = spark.createDataFrame([("tickets_90d", AS_OF)] * 3, "customer_id string, ticket_date date")
    latest = spark.createDataFrame([("C7", Decimal("0.9")), ("features_used", Decimal("0.1"))], "customer_id string, churn_probability_90d decimal(5,4)")
    listed = prescriptive.early_warning_actions(clean, tickets, latest, AS_OF).collect()
    got = {r["customer_id"]: r for r in listed}
    assert set(got) == {*worst, "tickets_90d", "C7"}
    for need, (measure, action) in prescriptive.NEEDS.items():
        account = got[next(name for name in (*worst, "tickets_90d") if name in measure)]
        assert (account["need"], account["prescribed_action"], account["trigger_reason"]) == (need, action, "engagement")
    assert got["C7"]["trigger_reason"] == "churn model"
    losses = [r["expected_loss"] for r in listed]
    assert losses == sorted(losses, reverse=True) and listed[0]["customer_id"] == "tickets_90d" and got["features_used"]["expected_loss"] == 10


def test_deciles_leave_rows_without_a_score_out(spark):
    rows = spark.createDataFrame([(f"c{k}", AS_OF, None if k % 3 == 0 else k) for k in range(30)], "customer_id string, snapshot_month date, composite_risk_score int")
    got = sorted((r["composite_risk_score"] or -1, r["risk_decile"], r["risk_tier"]) for r in with_decile_tier(rows).filter("risk_decile IS NOT NULL").collect())
    assert [d for _, d, _ in got] == [k // 2 + 1 for k in range(20)]
    assert with_decile_tier(rows).filter("risk_decile IS NULL AND risk_tier IS NULL").count() == 10
