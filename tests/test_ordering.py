"""Positions within groups: the sliced numbering equals a plain row_number window."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from coursemill.operators.ordering import number_within


def test_number_within_matches_row_number(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{rnd.randint(0, 40)}"  # one group holds two thirds of the rows
        position = None if rnd.random() < 0.1 else rnd.randint(0, 50)  # repeated and null positions
        rows.append((group, position, i))
    df = spark.createDataFrame(rows, "g string, position int, id int")
    order = [F.col("position").asc_nulls_last(), F.col("id")]
    got = number_within(df, ["g"], order, "pos", slices=7)
    want = df.withColumn("pos", (F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1).cast("int"))
    assert got.count() == len(rows)
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())
    slices_of_hot = (df.filter("g = 'hot'").repartitionByRange(7, "g", *order)
                     .select(F.spark_partition_id().alias("s")).distinct().count())
    assert slices_of_hot > 1
