"""The assortment as customers see it: names that mean one product, and products bought together."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNNAMED = "nan"


# --------------------------------------------------------------------------- names

def similar_texts(texts: DataFrame) -> DataFrame:
    """Pairs ``text``, ``other`` of distinct texts with equal digits that few edits turn into each other.

    One edit is allowed for every ten characters of the longer text. A text that may differ in n
    edits is cut into n + 1 pieces, of which one at least must stand in the other text, moved by n
    places at most. Only pairs that share such a piece and all digits are compared, instead of all
    pairs. ``texts`` has the columns ``text`` and is without repetitions; both orders are returned.
    """
    own, size, edits, piece = F.length("text"), F.col("size"), F.col("edits"), F.col("piece")
    digits = F.regexp_replace("text", r"\P{Nd}", "").alias("digits")

    def with_pieces(rows: DataFrame) -> DataFrame:
        """Where each piece of a text of that ``size`` starts, and its ``width``; shorter texts allow no edit."""
        rows = rows.where(size >= 10).withColumn("edits", F.floor(size / 10).cast("int")).withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
        start, end = (F.floor(i * size / (edits + 1)).cast("int") for i in (piece, piece + 1))
        return rows.withColumns({"start": start, "width": end - start})

    key = ["digits", "size", "piece", "part"]
    longer = with_pieces(texts.select("text", digits, own.alias("size"))).select("text", *key[:3], F.substring("text", F.col("start") + 1, F.col("width")).alias("part"))
    sizes = F.explode(F.sequence(own, own + F.floor(own / 9).cast("int")))
    shorter = (with_pieces(texts.select("text", digits, sizes.alias("size"))).where(size - own <= edits)
               .withColumn("moved", F.explode(F.sequence(-edits, edits))).withColumn("at", F.col("start") + F.col("moved"))
               .where((F.col("at") >= 0) & (F.col("at") + F.col("width") <= own))
               .select(F.col("text").alias("other"), *key[:3], F.substring("text", F.col("at") + 1, F.col("width")).alias("part")))
    near = (F.col("text") != F.col("other")) & (F.levenshtein("text", "other") <= F.floor(size / 10))
    pairs = longer.join(shorter, key).where(near).select("text", "other")
    return pairs.union(pairs.select("other", "text")).distinct()


def merged_product_names(lines: DataFrame, saved: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each product name with its lines and revenue, and the better-selling name that it misspells.

    Names are compared by their letters and digits alone (see :func:`similar_texts`). ``best_match`` is
    the best-selling similar name if that sells better than the name itself, by lines and then by
    name; ``merged_product`` is where these matches lead to in the end. ``saved`` keeps a table under a name.
    """
    names = saved(lines.where(F.col("product") != UNNAMED).groupBy("product").agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue"))
                  .withColumn("text", F.regexp_replace("product", r"[^\p{L}\p{Nd}]", "")), "names")
    # The minimum by (-lines, name) is the best seller.
    best = F.min(F.struct((-F.col("lines")).alias("order"), F.col("product").alias("name"))).alias("best")
    spelled = saved(names.where("text <> ''").groupBy("text").agg(best), "texts")
    near = similar_texts(spelled.select("text")).join(spelled.withColumnRenamed("text", "other"), "other").select("text", "best")
    heads = spelled.unionByName(near).groupBy("text").agg(F.min("best").alias("best"))
    matched = names.join(heads, "text", "left").withColumn("best_match", F.when(F.col("best.name") != F.col("product"), F.col("best.name")))
    matched = saved(matched.select("product", "lines", "revenue", "best_match"), "matches")

    # Each round doubles the matches that are followed, so long chains need few rounds.
    ends, turn = matched.select("product", F.coalesce("best_match", "product").alias("end")), 0
    while True:
        further = ends.select(F.col("product").alias("end"), F.col("end").alias("next"))
        after = saved(ends.join(further, "end").select("product", F.col("next").alias("end"), (F.col("next") != F.col("end")).alias("moved")), f"ends_{turn}")
        ends, turn = after.select("product", "end"), turn + 1
        if after.where("moved").isEmpty():
            return matched.join(ends.withColumnRenamed("end", "merged_product"), "product")


# --------------------------------------------------------------------------- baskets

def baskets(lines: DataFrame) -> DataFrame:
    """The distinct named products (``items``) of each order with an id; ids of two channels are two orders."""
    bought = lines.where(F.col("order_id").isNotNull() & (F.col("product") != UNNAMED)).select("source", "order_id", "product").distinct()
    return bought.groupBy("source", "order_id").agg(F.collect_list("product").alias("items")).select("items")


def products_bought_together(orders: DataFrame, min_orders: int = 5, one_in: int = 10_000) -> DataFrame:
    """Sets of two or more products that are often in one order, and how much more often than by chance.

    ``orders`` are :func:`baskets`. A set counts if ``min_orders`` orders hold it, and one in ``one_in`` of
    all orders. FP-growth finds the sets: it shares out the orders by product and never builds
    candidates that aren't in any order. ``lift`` is the set's share of all orders over the product of
    its members' own shares.
    """
    total = orders.count()
    needed = max(min_orders, -(-total // one_in))
    # Half an order less, so that rounding can't raise the threshold.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(total, 1))).fit(orders)
    frequent = model.freqItemsets
    single = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    sets = frequent.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(F.array_sort("items").alias("products"), F.col("freq").alias("orders"))
    chance = (sets.select("products", "orders", F.explode("products").alias("item")).join(single, "item")
              .groupBy("products", "orders").agg(F.product("share").alias("chance")))
    support = F.col("orders") / total
    return chance.select("products", "orders", support.alias("support"), (support / F.col("chance")).alias("lift"))
