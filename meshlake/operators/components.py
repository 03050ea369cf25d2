"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stored(frame: DataFrame, path: str) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, work_dir: str) -> DataFrame:
    """The smallest id reachable from every linked id.

    ``links`` has the long columns ``a`` and ``b``. Returns ``node`` and ``root`` for every
    id that is linked to another and isn't itself the smallest of its component. Rows with a
    null end and links of an id to itself have no effect. Each round hangs every neighbour
    on the smallest id around it, so the number of rounds grows with the logarithm of a
    component's diameter; no component is gathered in one place. Rounds are written below
    ``work_dir``, which all executors must share.
    """
    edges = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = _stored(edges.distinct(), f"{work_dir}/round-0")
    before, turn = None, 0
    while (now := _fingerprint(edges)) != before:
        before, turn = now, turn + 1
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        larger = both.where("near > node").join(lowest, "node").select("near", "root").distinct()
        larger = larger.toDF("node", "near")
        lowest = larger.groupBy("node").agg(F.min("near").alias("root"))
        hung = larger.join(lowest, "node").where("near <> root").select("near", "root")
        edges = _stored(hung.union(lowest).toDF("node", "root").distinct(), f"{work_dir}/round-{turn}")
    return edges
