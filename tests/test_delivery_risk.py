"""Late-delivery risk: its error on later orders, and that it knows nothing of them."""

from __future__ import annotations

from pyspark.sql import functions as F

from bazaar.operators.delivery_risk import late_delivery_risk
from bazaar.plans import reporting as jobs


def test_risk_is_closer_than_the_overall_share(spark, small_dir):
    rows = jobs.late_delivery_risk(spark, small_dir.replace("sf0.001", "sf0.1")).collect()
    known = [(r.late_risk, r.was_late) for r in rows if r.was_late is not None]
    share = sum(late for _, late in known) / len(known)
    error = sum((risk - late) ** 2 for risk, late in known) / len(known)
    assert len(known) > 5000 and all(0 <= r.late_risk <= 1 for r in rows)
    assert error < 0.65 * share * (1 - share)


def test_risk_knows_only_what_was_known_at_the_purchase(spark, odd_dir):
    inputs = jobs.SourceTables(spark, odd_dir)
    orders, cut_off = inputs.orders(), jobs.RISK_CUT_OFF
    later = lambda c: F.col(c) >= F.timestamp_seconds(F.lit(int(cut_off.timestamp())))
    hidden = orders.withColumns(
        {
            "order_status": F.lit("created"),
            "order_delivered_customer_date": F.when(~later("order_delivered_customer_date"), F.col("order_delivered_customer_date")),
        }
    ).withColumn("order_delivered_customer_date", F.when(~later("order_purchase_timestamp"), F.col("order_delivered_customer_date")))
    risks = [
        sorted((r.order_id, r.late_risk) for r in late_delivery_risk(o, inputs.items(), inputs.customers(), inputs.raw("merchants"), cut_off).collect())
        for o in (orders, hidden)
    ]
    assert risks[0] == risks[1] and risks[0]
    assert late_delivery_risk(orders.where(later("order_purchase_timestamp")), inputs.items(), inputs.customers(), inputs.raw("merchants"), cut_off).where("late_risk is null").count() == 0
