"""Laws the jobs promise, checked on the small tables."""

from pyspark.sql import functions as F

from parcelcast.catalog import JOBS
from parcelcast.plans.inputs import event_lines, raw_events


def test_clean_events_keeps_rows_and_fills(spark, sf_small):
    out = JOBS["clean_events"](spark, sf_small)
    assert out.count() == raw_events(spark, sf_small).count()
    assert out.where(F.col("warehouse").isNull() | F.col("carrier").isNull() | F.col("customer_zip").isNull()).count() == 0


def test_label_within_noise_of_base(spark, sf_small):
    terms = JOBS["label_terms"](spark, sf_small)
    bad = terms.where(F.col("base").isNotNull() & ((F.col("noise") < -1e-9) | (F.col("noise") >= 0.7 + 1e-9)))
    assert bad.count() == 0
    per_event = terms.groupBy("event_id").agg(F.countDistinct("noise", "base").alias("k"))
    assert per_event.where("k > 1").count() == 0


def test_line_quality_adds_up(spark, sf_small):
    q = JOBS["event_line_quality_by_file"](spark, sf_small)
    assert q.where("n_blank + n_invalid + n_valid != n_lines").count() == 0
    total = q.agg(F.sum("n_lines")).first()[0]
    assert total == event_lines(spark, sf_small).count()
    lines = JOBS["parse_event_lines"](spark, sf_small)
    assert lines.where(F.col("is_valid").isNull()).count() == 0
    assert q.agg(F.sum("n_valid")).first()[0] == lines.where("is_valid").count()


def test_duplicate_report_accounts_for_copies(spark, sf_small):
    raw = raw_events(spark, sf_small)
    rep = JOBS["duplicate_event_report"](spark, sf_small)
    extra = rep.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert extra == raw.count() - raw.select("event_id").distinct().count()
    assert JOBS["dedupe_shipment_events"](spark, sf_small).count() == raw.select("event_id").distinct().count()


def test_approximations_within_their_bounds(spark, sf_medium):
    approx = JOBS["approx_distinct_orders"](spark, sf_medium)
    assert approx.where("approx_orders > n_rows").count() == 0
    quant = JOBS["approx_label_quantiles"](spark, sf_medium).collect()
    for r in quant:
        assert r.p01 <= r.p25 <= r.p50 <= r.p75 <= r.p99
    lab = JOBS["build_labeled_dataset"](spark, sf_medium).where(F.col("delivery_days").isNotNull())
    for r in quant:
        vals = sorted(x[0] for x in lab.where(F.col("carrier") == r.carrier).select("delivery_days").collect())
        n = len(vals)
        assert n == r.n
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 1 <= (q + 0.01) * n and hi + 1 >= (q - 0.01) * n


def test_approx_distinct_orders_close_to_exact(spark, sf_medium):
    from parcelcast.plans.inputs import analytics_events

    approx = {(r.warehouse, r.event_date): r.approx_orders for r in JOBS["approx_distinct_orders"](spark, sf_medium).collect()}
    exact = {
        (r.warehouse, r.event_date): r.n
        for r in analytics_events(spark, sf_medium).groupBy("warehouse", "event_date").agg(F.countDistinct("order_id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(approx[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
