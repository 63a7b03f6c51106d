import numpy as np

from tests.support import collect_sorted_rows, settings, table
from tillhouse.operators.nearest_vectors import find_nearest_neighbours
from tillhouse.plans.recommendations.product_vectors import choose_num_blocks


def test_meets_recall_target_with_bounded_checkpoint_size(spark, tmp_path):
    points = np.random.default_rng(7).normal(size=(3_000, 32))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    ground_truth = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)[:, 1:6]
    vectors_df = table(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )

    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            results = collect_sorted_rows(
                find_nearest_neighbours(vectors_df, 5, chunk_rows=32)
            )

    assert len(results) == ground_truth.size
    assert (
        np.mean(
            [match_id in ground_truth[query_id] for query_id, _, match_id, _ in results]
        )
        > 0.93
    )
    assert (
        0
        < sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        < 5 * points.nbytes
    )


def test_num_blocks_scales_with_rating_count_despite_many_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert [
            choose_num_blocks(spark, num_ratings) for num_ratings in (10**6, 8 * 10**8)
        ] == [8, 100]
