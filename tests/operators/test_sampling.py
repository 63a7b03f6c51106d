from collections import Counter

import pytest

from tests.support import collect_sorted_rows, table
from tillhouse.operators.sampling import sample_rows

SCHEMA = "a string, b string"
POPULATION = (
    [("hot", None)] * 2_000
    + [(None, "hot"), (None, None)] * 500
    + [(str(n), "rare") for n in range(3_000)]
)


@pytest.fixture(scope="module")
def sample(spark):
    return collect_sorted_rows(sample_rows(table(spark, POPULATION, SCHEMA), 1_200))


def test_samples_exact_size_without_replacement(sample):
    assert len(sample) == 1_200
    assert not Counter(sample) - Counter(POPULATION)


@pytest.mark.parametrize("row", [("hot", None), (None, "hot"), (None, None)])
def test_duplicate_rows_are_sampled_proportionally(sample, row):
    expected = POPULATION.count(row) / 5
    assert abs(sample.count(row) - expected) < 4 * expected**0.5


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, sample):
    shuffled_df = table(spark, POPULATION[::-1], SCHEMA).repartition(7)
    assert collect_sorted_rows(sample_rows(shuffled_df, 1_200)) == sample
    assert collect_sorted_rows(sample_rows(shuffled_df, 1_200, seed=1)) != sample


def test_returns_all_rows_when_sample_size_exceeds_row_count(spark):
    assert sample_rows(table(spark, POPULATION[:3], SCHEMA), 5).count() == 3
