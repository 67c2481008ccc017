"""Suggestions for new members against a brute-force miner.  The purchases are made up."""

import random
from itertools import combinations

from corvid.plans.grocery import grocery_new_member_suggestions


def test_suggestions_equal_brute_force(spark, tmp_path):
    rng = random.Random(3)
    lines = []
    for member in range(1, 41):
        year = 2023 if member <= 28 else 2024
        lines += [(member, f"{rng.randint(1, 28):02d}-0{rng.randint(1, 9)}-{year}", rng.choice("abcdef")) for _ in range(rng.randint(1, 5))]
    lines += [(1000, "01-01-2023", x) for x in "abcdefgh"] + [(50, "31-02-2023", "a"), (50, "05-03-2024", None), (51, None, "b"), (52, "x", None)]
    spark.createDataFrame(lines + lines[:9], "member_number long, purchase_date string, item_description string").write.parquet(str(tmp_path / "grocery_lines.parquet"))

    baskets = {m: {i for n, _, i in lines if n == m and i} for m, _, _ in lines if m != 1000}
    new = {*range(29, 41), 50}
    known = [b for m, b in baskets.items() if m not in new]
    holding = lambda items: sum(items <= b for b in known)
    sets = [set(x) for size in range(1, 6) for x in combinations("abcdef", size)]
    rules = [(a, c) for a in sets for c in "abcdef" if c not in a and (n := holding(a | {c})) >= 0.1 * len(known) and n >= 0.3 * holding(a)]
    expected = {m: (sorted(baskets[m]), sorted({c for a, c in rules if a <= baskets[m]} - baskets[m])) for m in new}

    got = grocery_new_member_suggestions(spark, str(tmp_path), min_support=0.1, min_confidence=0.3).collect()
    assert {r.member_number: (r.basket, r.prediction) for r in got} == expected
    assert any(prediction for _, prediction in expected.values())
