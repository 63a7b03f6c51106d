import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

from tests.support import collect_sorted_rows, table
from tillhouse.operators import sketches


def test_quantile_estimates_are_within_rank_error_bound(spark):
    rng = random.Random(3)
    values = sorted(
        rng.choice([0.0, rng.lognormvariate(0, 3), -rng.random()])
        for _ in range(60_000)
    )
    df = table(spark, zip([*values, math.nan, math.inf, None]), "x double, blank int")
    for column, percentile, count, estimate in collect_sorted_rows(
        sketches.estimate_quantiles(df.repartition(5))
    ):
        if column == "blank":
            assert (count, estimate) == (0, None)
            continue
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * count
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * count


def test_cardinality_estimates_are_within_tolerance_and_count_empty_strings(spark):
    df = spark.range(200_000).selectExpr(
        "string(id % 90000) many", "'' one", "string(null) none"
    )
    estimates = {
        name: rest
        for name, *rest in collect_sorted_rows(sketches.estimate_cardinalities(df))
    }
    assert (estimates["one"], estimates["none"]) == ([200_000, 1], [0, 0])
    assert math.isclose(estimates["many"][1], 90_000, rel_tol=0.03)


def test_finds_all_frequent_values_in_high_cardinality_column(spark):
    true_counts = Counter({"": 30_000, "just enough": 1_000, "too few": 799})
    values = [*true_counts.elements(), *map(str, range(200_000 - true_counts.total()))]
    df = table(spark, zip(values + [None] * 50_000), "x string").coalesce(2)
    results = collect_sorted_rows(sketches.estimate_frequent_values(df, ["x"]))
    assert {value for _, value, _, _ in results} == {"", "just enough"}
    assert all(
        n == 200_000 and abs(estimate - true_counts[v]) <= 200
        for _, v, estimate, n in results
    )
