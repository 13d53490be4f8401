"""The CSV exports read with their declared schema give the same rows as the stored tables."""

import os
import tempfile

from pyspark.sql import functions as F

from campuspulse.plans import modeling
from tests.oracle import assert_same_rows, data_root


def test_energy_csv_round_trip(spark):
    base = os.path.join(data_root(), "odd")
    folder = tempfile.mkdtemp(prefix="energy-csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    stored = modeling.read_energy(spark, base)
    (stored.withColumn("timestamp", F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss"))
     .write.option("header", True).option("nullValue", "NA").mode("overwrite").csv(folder))
    back = modeling.read_energy_csv(spark, folder)
    assert back.schema == stored.schema
    assert_same_rows(back.collect(), stored.collect(), back.columns)


def test_space_csv_round_trip(spark):
    base = os.path.join(data_root(), "sf0.001")
    folder = tempfile.mkdtemp(prefix="canteen-csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    stored = modeling.read_space(spark, base).filter("dataset = 'canteen'")
    stored.drop("dataset").write.option("header", True).mode("overwrite").csv(folder)
    back = modeling.read_space_csv(spark, folder, "canteen")
    assert_same_rows(back.select(*stored.columns).collect(), stored.collect(), stored.columns)
