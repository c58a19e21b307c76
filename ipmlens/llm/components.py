"""Connected components of a link table, by repeated star contraction.

Each step re-hangs every node under the smallest neighbour it can see, first
for larger neighbours, then for smaller ones, so long chains shrink by a
large factor each time. Links never leave the cluster, and each step is cut from its
history by a checkpoint in the shared folder. Most nodes of a large component end up
linked to one hub; joins on such a node deal its rows over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ipmlens.session import checkpoint_root

#: Parts that the rows of one key are dealt into when values of that key are joined to them.
HUB_PARTS = 8


def join_split(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` inner-joined with ``values`` (one row per ``key``), no task getting all rows of a frequent key.

    Each key's rows are dealt into ``HUB_PARTS`` parts by their content, and its value goes to every part.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(HUB_PARTS)).cast("int")
    parts = F.explode(F.array(*(F.lit(i) for i in range(HUB_PARTS))))
    return rows.withColumn("_part", part).join(values.withColumn("_part", parts), [key, "_part"]).drop("_part")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, max_steps: int = 100) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, over any number of links).

    ``links`` has two long columns; self-links, repeats and rows with a null
    are ignored. Nodes without a link to another node are not returned, and no
    links give no rows.
    """
    checkpoint_root(links.sparkSession)
    x, y = (F.col(c) for c in links.columns[:2])
    links = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    state = _state(links)
    for _ in range(max_steps):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        up = join_split(both, low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = up.groupBy("a").agg(F.min("b").alias("low"))
        down = join_split(up, low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = down.union(low.select("a", F.col("low").alias("b"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    raise RuntimeError(f"components did not settle in {max_steps} steps")
