"""Plan shape: the zone and scoring plans are narrow and stay in the JVM,
and scans read only the columns a job needs."""

from parcelcast.operators.cleaning import clean_events
from parcelcast.operators.features import build_training_features
from parcelcast.operators.labels import build_labeled_dataset
from parcelcast.plans import reports
from parcelcast.plans.inputs import labeled_events


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_zone_chain_has_no_shuffle_or_python(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/shipment_events.parquet")
    plan = _plan(build_labeled_dataset(build_training_features(clean_events(raw))))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_entry_report_prunes_columns(spark, sf_small):
    plan = _plan(reports.delivery_days_by_carrier_bucket(spark, sf_small))
    assert "ReadSchema: struct<event_id:bigint,customer_zip:string,weight_kg:double,carrier:string,event_time:string>" in plan
    assert plan.count("Exchange") == 1  # the aggregate's own


def test_filter_pushes_to_scan(spark, sf_small):
    # Columns the jobs pass through unchanged keep their filters at the scan.
    df = labeled_events(spark, sf_small).where("weight_kg > 5 AND event_id > 0")
    plan = _plan(df)
    assert "GreaterThan(weight_kg,5.0)" in plan and "GreaterThan(event_id,0)" in plan
