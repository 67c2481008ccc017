"""Grocery jobs: purchase-line counts, item lists, baskets and basket mining.

One member number (walk-in shoppers) holds a large share of all lines.  Every
per-member job therefore aggregates map-side first: counts are partial sums,
baskets are partial sets, and repeat-keeping item lists are rebuilt from
(member, item, count) rows so the hot member never ships its raw lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.operators import baskets as B
from corvid.operators.keyed import count_by_key, lookup_key
from corvid.runtime import checkpointed, read_table


def grocery_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, base, "grocery_lines", columns or ["member_number", "purchase_date", "item_description"])


def member_line_counts(spark: SparkSession, base: str) -> DataFrame:
    """Purchase lines per member, every line counted."""
    return count_by_key(grocery_lines(spark, base, ["member_number"]), "member_number", "n_lines")


MEMBER_LINE_COUNTS_SQL = "SELECT member_number, count(*) AS n_lines FROM grocery_lines GROUP BY member_number"


def member_item_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines per (member, item); a null item is its own value."""
    return count_by_key(grocery_lines(spark, base, ["member_number", "item_description"]),
                        ["member_number", "item_description"], "n")


MEMBER_ITEM_COUNTS_SQL = """
SELECT member_number, item_description, count(*) AS n FROM grocery_lines GROUP BY member_number, item_description
"""


def member_item_lists(spark: SparkSession, base: str) -> DataFrame:
    """Every member's non-null items as one sorted list with repeats, and its
    line count (null items included)."""
    lines = grocery_lines(spark, base, ["member_number", "item_description"])
    counted = lines.groupBy("member_number", "item_description").agg(F.count(F.lit(1)).alias("n"))
    pair = F.when(F.col("item_description").isNotNull(), F.struct(F.col("item_description").alias("v"), "n"))
    per_member = counted.groupBy("member_number").agg(
        F.sort_array(F.collect_list(pair)).alias("vc"), F.sum("n").alias("n_lines"))
    items = F.flatten(F.transform("vc", lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    return per_member.select("member_number", items.alias("items"), F.col("n_lines").cast("bigint"))


MEMBER_ITEM_LISTS_SQL = """
SELECT member_number, coalesce(list_sort(list(item_description) FILTER (WHERE item_description IS NOT NULL)),
                               CAST([] AS VARCHAR[])) AS items,
       count(*) AS n_lines
FROM grocery_lines GROUP BY member_number
"""


def walk_in_member_lookup(spark: SparkSession, base: str, member: int = 1000) -> DataFrame:
    """All purchase lines of one member, as stored."""
    return lookup_key(grocery_lines(spark, base), "member_number", member, "purchase_date", "item_description")


WALK_IN_MEMBER_LOOKUP_SQL = "SELECT purchase_date, item_description FROM grocery_lines WHERE member_number = 1000"


def member_baskets(spark: SparkSession, base: str) -> DataFrame:
    return B.build_baskets(grocery_lines(spark, base, ["member_number", "item_description"]),
                           "member_number", "item_description")


def grocery_baskets(spark: SparkSession, base: str) -> DataFrame:
    """One basket per member: the distinct items of its whole history."""
    return member_baskets(spark, base)


GROCERY_BASKETS_SQL = """
SELECT member_number, coalesce(list_sort(list(DISTINCT item_description) FILTER (WHERE item_description IS NOT NULL)),
                               CAST([] AS VARCHAR[])) AS basket
FROM grocery_lines GROUP BY member_number
"""


def grocery_frequent_itemsets(spark: SparkSession, base: str, min_support: float = 0.01) -> DataFrame:
    """Item sets contained in at least ``ceil(min_support * baskets)`` baskets."""
    return B.frequent_itemsets(B.fit_itemsets(member_baskets(spark, base), "basket", min_support))


def grocery_association_rules(spark: SparkSession, base: str, min_support: float = 0.01,
                              min_confidence: float = 0.1) -> DataFrame:
    """Single-consequent rules among the frequent item sets."""
    return B.association_rules(B.fit_itemsets(member_baskets(spark, base), "basket", min_support, min_confidence))


def grocery_basket_completion(spark: SparkSession, base: str, min_support: float = 0.01,
                              min_confidence: float = 0.1) -> DataFrame:
    """Suggested items for every member basket from the rules, minus its own items."""
    baskets = member_baskets(spark, base)
    rules = B.association_rules(B.fit_itemsets(baskets, "basket", min_support, min_confidence))
    return B.basket_completion(baskets, rules, "member_number")


def grocery_new_member_suggestions(spark: SparkSession, base: str, first_year: int = 2024, walk_in: int = 1000,
                                   min_support: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Suggested items for members who first bought in ``first_year`` or later, from
    rules mined on all other members.  Walk-in purchases, shared under one number, are
    left out; a member without a readable date counts as known."""
    lines = grocery_lines(spark, base).where(~F.col("member_number").eqNullSafe(walk_in))
    date = F.when(F.col("purchase_date").rlike(r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"), F.col("purchase_date"))
    year = F.year(F.try_to_timestamp(date, F.lit("dd-MM-yyyy")))
    members = checkpointed(lines.groupBy("member_number").agg(
        F.sort_array(F.collect_set("item_description")).alias("basket"),
        F.coalesce(F.min(year) >= first_year, F.lit(False)).alias("is_new")))
    rules = B.association_rules(B.fit_itemsets(members.where("not is_new"), "basket", min_support, min_confidence))
    new = members.where("is_new").select("member_number", "basket")
    return new.join(B.basket_completion(new, rules, "member_number"), "member_number")


# Expected-result SQL for the mining jobs: level-wise Apriori.  Candidates of size
# k join two frequent (k-1)-sets sharing their first k-2 items; a candidate's
# count is the number of baskets containing all of its items.
_MAX_SET_SIZE = 10


def _itemset_cte(max_size: int = _MAX_SET_SIZE) -> str:
    parts = ["""
WITH b AS (SELECT DISTINCT member_number AS m, item_description AS i FROM grocery_lines
           WHERE item_description IS NOT NULL),
n AS (SELECT count(DISTINCT member_number) AS n FROM grocery_lines),
minc AS (SELECT CAST(ceil(0.01 * n) AS BIGINT) AS c FROM n),
s1 AS (SELECT [i] AS items, count(*) AS freq FROM b GROUP BY i HAVING count(*) >= (SELECT c FROM minc))"""]
    for k in range(2, max_size + 1):
        prefix = f"a.items[1:{k - 2}] = b.items[1:{k - 2}] AND " if k > 2 else ""
        parts.append(f"""c{k} AS (SELECT list_concat(a.items, [b.items[{k - 1}]]) AS items FROM s{k - 1} a JOIN s{k - 1} b
       ON {prefix}a.items[{k - 1}] < b.items[{k - 1}]),
s{k} AS (SELECT items, count(*) AS freq FROM (
         SELECT c.items, b.m FROM (SELECT items, unnest(items) AS i FROM c{k}) c JOIN b ON b.i = c.i
         GROUP BY c.items, b.m HAVING count(*) = {k}) hit
       GROUP BY items HAVING count(*) >= (SELECT c FROM minc))""")
    union = " UNION ALL ".join(f"SELECT * FROM s{k}" for k in range(1, max_size + 1))
    parts.append(f"sets AS ({union})")
    return ",\n".join(parts) + "\n"


_ITEMSET_CTE = _itemset_cte()

GROCERY_FREQUENT_ITEMSETS_SQL = _ITEMSET_CTE + "SELECT items, freq FROM sets"

_RULES_CTE = _ITEMSET_CTE + """,
rules AS (
  SELECT list_filter(s.items, lambda x: x <> c.c) AS antecedent, c.c AS consequent,
         s.freq / a.freq AS confidence,
         (s.freq / a.freq) / (one.freq / (SELECT n FROM n)) AS lift,
         s.freq / (SELECT n FROM n) AS support
  FROM sets s, LATERAL (SELECT unnest(s.items) AS c) c
  JOIN sets a ON a.items = list_filter(s.items, lambda x: x <> c.c)
  JOIN sets one ON one.items = [c.c]
  WHERE len(s.items) >= 2 AND s.freq / a.freq >= 0.1)
"""

GROCERY_ASSOCIATION_RULES_SQL = _RULES_CTE + "SELECT antecedent, consequent, confidence, lift, support FROM rules"

GROCERY_BASKET_COMPLETION_SQL = _RULES_CTE + """,
mb AS (SELECT member_number, coalesce(list(DISTINCT item_description) FILTER (WHERE item_description IS NOT NULL),
                                      CAST([] AS VARCHAR[])) AS basket
       FROM grocery_lines GROUP BY member_number),
hits AS (SELECT mb.member_number, r.consequent FROM mb JOIN rules r ON list_has_all(mb.basket, r.antecedent)
         WHERE NOT list_contains(mb.basket, r.consequent))
SELECT mb.member_number,
       coalesce((SELECT list_sort(list(DISTINCT h.consequent)) FROM hits h WHERE h.member_number = mb.member_number),
                CAST([] AS VARCHAR[])) AS prediction
FROM mb
"""
