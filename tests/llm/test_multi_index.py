import math

import numpy as np
import pytest

from rowtide.llm import queries
from rowtide.llm.multi_index import codebook_size, nearest_cells, nearest_neighbours
from tests.llm.corpus import records, read_sample_table


def embeddings(spark, rows):
    df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    return df.selectExpr("*", "'mine' AS id", "'mine' AS vector", "'mine' AS score")


def brute_force_neighbors(rows, query_ids, k=10):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows])
    neighbors = {}
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[ids == query_id][0], axis=1)
        top_k = [i for i in np.lexsort((ids, distances)) if ids[i] != query_id][:k]
        neighbors |= {
            (query_id, ids[i]): (rank, distances[i]) for rank, i in enumerate(top_k, 1)
        }
    return neighbors


def collect_by_pair(df):
    return {
        (row["query_id"], row["vec_id"]): (row["rank"], row["score"])
        for row in records(df)
    }


def test_nearest_cells_yields_each_cell_once_ordered_by_summed_distance():
    first = np.random.default_rng(0).random(7)
    second = np.random.default_rng(1).random(5)
    assert [cell for _, cell in nearest_cells(first, second)] == np.argsort(
        first[:, None] + second, None
    ).tolist()


def test_codebook_size_scales_with_row_count_within_bounds():
    assert [
        codebook_size(num_rows) for num_rows in (1, 2**20, 2**24, 2**26, 2**40)
    ] == [64, 64, 256, 512, 512]


def test_full_recall_is_exact_when_a_cell_spans_shards(spark):
    rng = np.random.default_rng(2)
    vectors = np.vstack([rng.normal(size=(900, 7)), np.ones((600, 7))])
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    df = embeddings(spark, rows)
    result_df = nearest_neighbours(
        df, df.where("vec_id % 50 = 0"), recall=1, centroids=8, sample_rows=400
    )
    assert collect_by_pair(result_df) == brute_force_neighbors(rows, range(0, 1500, 50))


def test_recall_on_sample_tables(spark, data_root):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_table(data_root / "sf0.1", "embeddings")
    ]
    expected = brute_force_neighbors(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0]
    )
    actual = collect_by_pair(
        queries.embedding_neighbours(spark, str(data_root / "sf0.1"))
    )
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.95 * len(expected)
    assert [actual[pair][1] for pair in hits] == pytest.approx(
        [expected[pair][1] for pair in hits], abs=1e-12
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (4, [4.0, 4.0]),
        (4, [9.0, 9.0]),
    ]
    df = embeddings(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    result_df = nearest_neighbours(df, df.where("vec_id = 1 OR vec_id >= 10"))
    assert [tuple(row.values()) for row in records(result_df)] == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_no_neighbors_returns_empty_result_with_schema(spark, rows):
    result_df = nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert result_df.count() == 0
