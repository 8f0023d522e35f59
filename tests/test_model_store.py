"""The model store follows its input: changed data never gets an old model."""

import os

from parcelcast.plans.models import store_folder
from parcelcast.config import ModelParams
from parcelcast.sources import filesystem as fs


def test_changed_table_has_another_store_folder(spark, scratch):
    table = os.path.join(scratch, "shipment_events.parquet")
    spark.range(100).write.parquet(table)
    first = store_folder(spark, scratch, ModelParams())
    assert store_folder(spark, scratch, ModelParams()) == first
    spark.range(10).write.mode("overwrite").parquet(table)
    assert store_folder(spark, scratch, ModelParams()) != first


def test_second_publisher_is_refused(spark, scratch):
    one, two, final = (os.path.join(scratch, name) for name in ("one", "two", "store/current"))
    for folder in (one, two):
        os.makedirs(os.path.join(folder, "model"))
    assert fs.rename(spark, one, final)
    assert not fs.rename(spark, two, final)
    assert os.listdir(final) == ["model"] and os.path.isdir(two)
