"""Each set is stored in a single partition, so only one signature per set is shuffled."""

from __future__ import annotations

from pyspark.sql import functions as F

from tastelink.operators.jaccard import similarity_graph


def test_each_rater_set_is_read_in_one_partition(spark):
    interactions = spark.range(0, 400, 1, 8).selectExpr(
        "id DIV 20 AS user_id", "id % 20 AS item_id"
    )
    sets = similarity_graph(interactions).sets
    assert sets.count() == 400
    assert sets.select("owner", F.spark_partition_id()).distinct().count() == 20
