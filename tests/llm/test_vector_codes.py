"""Test tree-based product quantization against a brute-force nearest-centroid search."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farflung.llm import vector_codes
from farflung.llm.anchors import AnchorTree
from farflung.llm.vector_codes import CompressedVectors, compress, encode
from farflung.plans.limits import BLOCK_BYTES_KEY
from tests.support import assert_same_rows, create_df, get_physical_plan, record_calls


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_reference_pq_codes(vectors, n_subspaces, n_centroids, n_iterations):
    """Return the PQ codes, squared errors and codebooks for vectors given in id order."""
    scaled_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors]
    )
    codes, errors, codebooks = [], 0, []
    for subvectors in np.hsplit(scaled_vectors, n_subspaces):
        centroids = subvectors[:n_centroids].copy()
        for _ in range(n_iterations):
            assignments = squared_distances(subvectors, centroids).argmin(axis=1)
            for cluster in set(assignments):
                centroids[cluster] = (
                    subvectors[assignments == cluster].sum(axis=0)
                    // (assignments == cluster).sum()
                )
        distances = squared_distances(subvectors, centroids)
        codes.append(distances.argmin(axis=1).tolist())
        errors += distances.min(axis=1)
        codebooks.append(centroids)
    return [bytes(code) for code in zip(*codes)], errors.tolist(), np.array(codebooks)


@settings(deadline=None, max_examples=40)
@given(
    st.integers(1, 2500),
    st.integers(1, 4),
    st.sampled_from([1, 3, 50]),
    st.sampled_from([1, 1 << 26]),
)
def test_tree_matches_brute_force_with_ties_and_large_values(n_points, dim, span, step):
    rng = np.random.default_rng(n_points)
    points = step * rng.integers(-span, span, (n_points, dim)) + rng.integers(
        0, 2, (n_points, dim)
    )
    centroids = points[rng.integers(0, n_points, 12)]
    assignments = squared_distances(
        points.astype(object), centroids.astype(object)
    ).argmin(axis=1)
    tree = AnchorTree.of(points)
    counts, sums = tree.totals(centroids)
    assert (tree.nearest(centroids) == assignments).all()
    assert (counts == np.bincount(assignments, minlength=12)).all()
    assert (
        sums == [points[assignments == cluster].sum(axis=0) for cluster in range(12)]
    ).all()


def test_tight_clusters_are_assigned_as_whole_nodes():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-10_000, 10_000, (20, 16))
    tree = AnchorTree.of(
        centroids[rng.integers(0, 20, 8000)] + rng.integers(-9, 9, (8000, 16))
    )
    assignment = tree.assign(centroids)
    assert sorted(assignment.ball_owners) == list(range(20)) and not len(
        assignment.places
    )


def test_distant_node_is_assigned_whole_despite_nearly_equidistant_centroids():
    points = np.random.default_rng(3).integers(-20, 20, (1000, 2)) + [100, 100_000]
    assignment = AnchorTree.of(points).assign(np.array([[-50, 0], [50, 0]]))
    assert (
        assignment.balls.tolist(),
        assignment.ball_owners.tolist(),
        len(assignment.places),
    ) == ([0], [1], 0)


def test_point_on_bisector_is_assigned_to_lower_centroid_index():
    tree = AnchorTree.of(np.array([[0, 7], [3, 7], [6, 7]]))
    assert tree.nearest(np.array([[-50, 0], [50, 0]])).tolist() == [0, 1, 1]


def test_compresses_edge_case_rows_across_blocks(spark, configure):
    configure({BLOCK_BYTES_KEY: 10_000})
    vectors = (
        np.random.default_rng(2).normal(size=(600, 6)).round(1).tolist()
        + [[0.0, -0.0] * 3] * 300
    )
    rows = [(i, vector) for i, vector in enumerate(vectors)]
    rows = [rows[0], *rows, (None, vectors[3])]
    invalid_rows = [
        (-1, None),
        (-2, [None] * 6),
        (-3, [math.nan] * 6),
        (-4, [1.0] * 5 + [-math.inf]),
    ]
    schema = "id long, vec array<double>, code string, row string, trees string"
    df = create_df(
        spark, [(*row, "old", "a", None) for row in rows + invalid_rows], schema
    )
    compressed = compress(df, n_parts=3, n_entries=16, n_rounds=3)

    codes, errors, codebooks = compute_reference_pq_codes(
        [vector for _, vector in rows], 3, 16, 3
    )
    assert compressed.rows.columns == ["id", "row", "trees", "code", "error"]
    assert (compressed.codebooks == codebooks).all()
    expected = [
        (row[0], "a", None, code, error)
        for row, code, error in zip(rows, codes, errors)
    ]
    assert_same_rows(compressed.rows.collect(), expected)
    reconstructed = (
        compressed.rows.where("id = 7").select(compressed.restored()).first()[0]
    )
    assert (
        (np.floor(np.array(vectors[7]) * 1024) - np.array(reconstructed) * 1024) ** 2
    ).sum() == errors[8]


def test_errors_account_for_mismatched_dimensions_and_extreme_values(spark):
    vectors = [
        [1.0, 2.0, 3.0],
        [1.0, 2.0, 3.0],
        [1.0],
        [],
        [1.0, 2.0, 3.0, 0.0] + [2.0] * 5000,
        [1e300] * 3,
    ]
    df = create_df(spark, enumerate(vectors), "id long, vec array<double>")
    compressed = compress(df, n_parts=2, n_entries=1, n_rounds=0, scale=1)
    assert compressed.codebooks.tolist() == [[[1, 2]], [[3, 0]]]
    assert [row.error for row in sorted(compressed.rows.collect())] == [
        0,
        0,
        13,
        14,
        20_000,
        2**63 - 1,
    ]


def test_rejects_codebook_too_large_for_one_byte_codes(spark):
    with pytest.raises(ValueError, match="n_entries <= 256"):
        compress(spark.range(1), n_parts=2, n_entries=257)


def test_training_stops_when_codebooks_converge(spark, monkeypatch):
    update_calls = record_calls(monkeypatch, vector_codes, "_recentered")
    vectors = [[0.0], [1.0], [2.0], [10.0], [11.0]]
    df = create_df(spark, enumerate(vectors), "id long, vec array<double>")
    compressed = compress(df, n_parts=1, n_entries=2, n_rounds=50)
    assert (
        len(update_calls) == 3
        and (
            compressed.codebooks == compute_reference_pq_codes(vectors, 1, 2, 50)[2]
        ).all()
    )


def test_batch_and_streaming_encoding_match_with_pretrained_codebooks(spark, tmp_path):
    vectors = np.random.default_rng(4).normal(size=(300, 6)).round(1).tolist()
    codes, errors, codebooks = compute_reference_pq_codes(vectors, 3, 16, 2)
    rows = [(i, vector, "extra") for i, vector in enumerate(vectors)]
    rows += [
        rows[0],
        (None, vectors[1], None),
        (-1, None, ""),
        (-2, [math.nan] * 6, ""),
    ]
    expected = [(i, "extra", codes[i], errors[i]) for i in [0, *range(300)]]
    expected.append((None, None, codes[1], errors[1]))

    df = create_df(spark, rows, "id long, vec array<double>, row string")
    encoded_df = encode(df, codebooks, 1024).rows
    assert_same_rows(encoded_df.collect(), expected)
    assert encode(df.limit(0), codebooks, 1024).rows.isEmpty()

    source, sink, checkpoint_dir = (
        str(tmp_path / name) for name in ("source", "sink", "progress")
    )
    df.write.parquet(source)
    assert "Exchange" not in get_physical_plan(
        encode(spark.read.parquet(source), codebooks, 1024).rows
    )
    stream_df = encode(
        spark.readStream.schema(df.schema).parquet(source), codebooks, 1024
    ).rows
    writer = stream_df.writeStream.trigger(availableNow=True)
    assert writer.start(sink, checkpointLocation=checkpoint_dir).awaitTermination(120)
    assert_same_rows(spark.read.parquet(sink).collect(), expected)


@pytest.mark.parametrize(
    "shape, kind",
    [((2, 0, 3), int), ((2, 257, 3), int), ((2, 3), int), ((2, 4, 3), float)],
)
def test_rejects_invalid_codebooks(spark, shape, kind):
    with pytest.raises(ValueError):
        encode(spark.range(1), np.zeros(shape, kind), 1024)


@pytest.mark.parametrize("n_entries", [0, 2, 256])
def test_invalid_codes_decode_to_null(spark, n_entries):
    codes = [None, b"\0\1", b"", b"\1", b"\0\0\0", b"\xff\0", b"\1\0"]
    df = create_df(spark, enumerate(codes), "id long, code binary").coalesce(1)
    codebooks = np.arange(2 * n_entries).reshape(2, n_entries, 1)
    expected = [
        (
            [code[0] / 2, (n_entries + code[1]) / 2]
            if len(code or b"") == 2 and max(code) < n_entries
            else None
        )
        for code in codes
    ]
    reconstructed_df = df.select("id", CompressedVectors(df, codebooks, 2).restored())
    assert [vector for _, vector in sorted(reconstructed_df.collect())] == expected
