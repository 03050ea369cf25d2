"""Groups of linked ids."""

from pyspark.sql import functions as F

from meshlake.operators import components


def test_components_of_a_long_chain(spark, tmp_path):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    links = links.union(spark.createDataFrame([(7, 7), (None, 3), (100, 101)], "a long, b long"))
    found = {r.node: r.root for r in components.connected_components(links, str(tmp_path / "work")).collect()}
    assert found == {**{k: 0 for k in range(1, 60)}, 101: 100}
