import random
from datetime import datetime

from pyspark.sql import functions as F

from fiscalspark.operators import quality
from fiscalspark.operators.ranking import rank_by


def test_rank_matches_brute_force(spark):
    rng = random.Random(3)
    values = [rng.choice([None, rng.randint(-5, 40)]) for _ in range(500)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["rk"] for r in rank_by(df, "v", "rk", ranges=8).collect()}
    non_null = [v for v in values if v is not None]
    for i, v in enumerate(values):
        expected = 1 + (sum(1 for w in non_null if w > v) if v is not None else len(non_null))
        assert got[i] == expected


def test_freshness_boundaries(spark):
    as_of = datetime(2025, 11, 15, 2, 0)

    def status(ts):
        df = spark.createDataFrame([(ts,)], "loaded_at timestamp_ntz")
        return quality.check_freshness(df, "loaded_at", as_of).collect()[0]["status"]

    assert status(datetime(2025, 11, 14, 1, 0, 0)) == "pass"
    assert status(datetime(2025, 11, 14, 0, 59, 59)) == "warn"
    assert status(datetime(2025, 11, 13, 1, 0, 0)) == "warn"
    assert status(datetime(2025, 11, 13, 0, 59, 59)) == "error"
    assert status(datetime(2025, 11, 16)) == "pass"
    empty = spark.createDataFrame([], "loaded_at timestamp_ntz")
    assert quality.check_freshness(empty, "loaded_at", as_of).collect()[0]["status"] == "error"


def test_rule_suite_counts_seeded_violations(spark):
    rel = spark.createDataFrame([("a", 1, "X"), (None, -1, "Y"), ("c", None, "Z"), ("c", -3, None)],
                                "name string, n int, label string")
    parent = spark.createDataFrame([("a",), (None,)], "name string")
    rules = spark.createDataFrame([
        (1, "r", "name", "not_null", None), (2, "r", "n", "expression", ">= 0"),
        (3, "r", "label", "accepted_values", "X,Y"), (4, "r", "name", "relationship", "p.name")],
        "rule_id long, relation string, column_name string, rule_kind string, argument string")
    got = {r["rule_id"]: (r["failures"], r["passed"])
           for r in quality.run_checks(rules, {"r": rel, "p": parent}).collect()}
    assert got == {1: (1, False), 2: (2, False), 3: (1, False), 4: (2, False)}
