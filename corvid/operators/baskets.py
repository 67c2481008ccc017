"""Market-basket mining: baskets, frequent item sets, rules, basket completion.

Baskets are the distinct items per key.  Item sets are mined with MLlib's
parallel FP-growth.  Completion joins baskets with rules on one item of each
antecedent instead of shipping every rule into a per-row function.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.runtime import broadcast_if_small


def build_baskets(df: DataFrame, key: str, item: str, name: str = "basket") -> DataFrame:
    """Distinct non-null items per key, sorted by code point; a key whose
    items are all null gets an empty basket.  Sets are merged map-side, so a
    hot key ships at most one set per partition."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(item)).alias(name))


def fit_itemsets(baskets: DataFrame, items_col: str = "basket", min_support: float = 0.01,
                 min_confidence: float = 0.1) -> FPGrowthModel:
    """FP-growth over baskets; item sets need ``ceil(min_support * baskets)`` baskets."""
    return FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=min_confidence).fit(baskets)


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """Frequent item sets with items sorted by code point, and their basket counts."""
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """Single-consequent rules with confidence, lift and support."""
    return model.associationRules.select(
        F.sort_array("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
        "confidence", "lift", "support")


def basket_completion(baskets: DataFrame, rules: DataFrame, key: str, items_col: str = "basket",
                      name: str = "prediction") -> DataFrame:
    """For every basket, the distinct consequents of rules whose antecedent it
    contains, minus its own items, sorted; empty when no rule applies.

    A basket meets each distinct antecedent at most once, under the antecedent's item
    that the fewest baskets hold, and containment is then tested on the arrays.
    """
    from corvid.runtime import checkpointed

    antecedents = checkpointed(rules.groupBy("antecedent").agg(F.collect_set("consequent").alias("__next"))
                               .withColumn("__aid", F.monotonically_increasing_id()))
    held = baskets.select(key, F.col(items_col).alias("__basket"), F.explode(items_col).alias("__item"))
    rarest = (antecedents.select("__aid", F.explode("antecedent").alias("__item"))
              .join(held.groupBy("__item").agg(F.count(F.lit(1)).alias("__n")), "__item")
              .groupBy("__aid").agg(F.min(F.struct("__n", "__item"))["__item"].alias("__item")))
    tried = antecedents.join(rarest, "__aid").select("__item", "antecedent", "__next")
    contained = held.join(broadcast_if_small(tried), "__item").where(
        F.forall("antecedent", lambda item: F.array_contains("__basket", item)))
    suggested = (contained.select(key, F.explode(F.array_except("__next", "__basket")).alias("__item"))
                 .groupBy(key).agg(F.sort_array(F.collect_set("__item")).alias(name)))
    return baskets.select(key).join(suggested, key, "left").select(
        key, F.coalesce(F.col(name), F.array().cast("array<string>")).alias(name))
