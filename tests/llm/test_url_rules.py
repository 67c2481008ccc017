"""The wildcard automaton against regular expressions, and page verdicts against SQL."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from corvid.llm import jobs, url_rules
from corvid.llm.url_rules import Automaton, Rule
from tests.oracle import assert_matches_sql


def as_regex(pattern: str) -> re.Pattern:
    parts = re.split(r"(\*\*+|\*)", pattern)
    return re.compile("".join("[^/]*" if x == "*" else r"[\s\S]*" if x.startswith("**") else re.escape(x) for x in parts))


def test_automaton_equals_regular_expressions():
    rng = random.Random(1)
    for size in (1, 40):
        patterns = ["".join(rng.choices(["a", "b", "/", "*", "**", "é"], k=rng.randint(0, size))) for _ in range(60)]
        texts = ["".join(rng.choices("ab/é", k=rng.randint(0, 14))) for _ in range(400)] + ["a" * 5000, ""]
        texts += [x.replace("*", "") for x in patterns]
        data = [x.encode() for x in texts]
        got = Automaton(patterns).first(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        want = [next((i for i, p in enumerate(patterns) if as_regex(p).fullmatch(x)), -1) for x in texts]
        assert got.tolist() == want


def test_longest_rule_and_odd_urls(spark):
    rules = [Rule("org/", "allow"), Rule("a.org/x", "block"), Rule("a.org/x/*/y", "allow")]
    cases = [
        ("http://A.org/x", "a.org", "/x", "a.org/x", "block"),
        ("http://b.a.org/x/1/y2?q#f", "b.a.org", "/x/1/y2", "a.org/x/*/y", "allow"),
        ("ba.org/://ba.org/x", "ba.org", "/x", "org/", "allow"),
        ("http://b.com/c.org/", "b.com", "/c.org/", None, "allow"),
        ("http://c.org?x=/", "c.org", "", None, "allow"),
        ("http://ads.b.com#/", "ads.b.com", "", None, "block"),
        ("c.org/x", "", "", None, "allow"),
        ("http://É.org/É\n", "É.org", "/É\n", "org/", "allow"),
        ("http://c.org/" + "x" * 20_000, "c.org", "/" + "x" * 20_000, "org/", "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    rows = spark.createDataFrame([(i, x[0]) for i, x in enumerate(cases)], "id int, url string")
    found = rows.select("id", url_rules.judge(F.col("url"), rules, ["*.ads.**"]).alias("x")).select("id", "x.*").collect()
    assert {r.id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: x[1:] for i, x in enumerate(cases)}
    assert [r.pattern for r in found if r.id == 5] == ["*.ads.**"]
    assert {r.x.verdict for r in rows.select(url_rules.judge(F.col("url"), [], otherwise="ask").alias("x")).collect()} == {"ask"}
    assert rows.where("false").select(url_rules.judge(F.col("url"), rules).alias("x")).count() == 0


def test_pages_match_sql(spark, medium, odd):
    assert_matches_sql(jobs.judge_pages(spark, medium), jobs.PAGE_VERDICTS_SQL, medium)
    assert_matches_sql(jobs.judge_pages(spark, odd), jobs.PAGE_VERDICTS_SQL, odd)
