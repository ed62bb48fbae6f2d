"""Items that the same users bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.operators.joins import join_small
from keelson.sources.tables import read_table

BASKET = 1000  # items of one user that a task pairs up at a time


def pair_counts(bought: DataFrame, basket: int = BASKET) -> DataFrame:
    """``a`` < ``b`` and ``buyers``: how many users bought both items, for every pair someone bought.

    ``bought`` has distinct ``user_id`` and ``item_id``. Pairs are formed per user and counted
    before they are shuffled. A user with more than ``basket`` items is dealt out: the items
    fall into blocks, and each pair of blocks is a task's work of its own.
    """
    large = bought.groupBy("user_id").count().where(F.col("count") > basket)
    sized = join_small(bought, large, "user_id", "left")
    blocks = F.coalesce(F.ceil(F.col("count") / basket), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("item_id"), blocks).cast("int")
    placed = sized.withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), blocks - 1))}).select(
        "user_id", "item_id", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    a, b = (placed.withColumnsRenamed({"item_id": side, "own": f"own_{side}"}) for side in "ab")
    # Two items of one block meet in the cell of that block alone.
    pairs = a.join(b, ["user_id", "low", "high"]).where("a < b AND (low = high OR own_a <> own_b)")
    return pairs.groupBy("a", "b").agg(F.count("*").alias("buyers"))


def also_bought(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """For every item, the ``top`` other items most often bought by the same users; equal counts by smaller item."""
    bought = read_table(spark, base, "behavior_log").where("behavior = 'buy'").select("user_id", "item_id").distinct()
    pairs = pair_counts(bought)
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("item_id"), F.col("b").alias("other_item_id")),
                                          F.struct(F.col("b").alias("item_id"), F.col("a").alias("other_item_id")))).alias("pair"),
                        "buyers").select("pair.*", "buyers")
    order = Window.partitionBy("item_id").orderBy(F.desc("buyers"), "other_item_id")
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "other_item_id", "buyers")


ALSO_BOUGHT_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM behavior_log WHERE behavior = 'buy'),
pairs AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS buyers
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL)
SELECT item_id, rank::INT AS rank, other_item_id, buyers FROM (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY buyers DESC, other_item_id) AS rank FROM pairs)
WHERE rank <= 10
"""
