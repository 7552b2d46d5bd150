"""Brute-force invariant checks for file and streaming jobs with non-unique results."""

from tests import brute_force as bf
from tests.expected import group_by_label
from tests.expected_of_files import parse_valid_points
from tests.guarantees import chosen
from tests.support import assert_same_rows


def diameter_report(rows, tables):
    (row,), points = rows, parse_valid_points(tables, 5)
    assert row[:3] == (len(points), 10, bf.diameter(points))
    assert row.exact_diameter / 2 <= row.sampled_diameter <= row.exact_diameter
    assert row.kcenter_diameter == bf.diameter(bf.traverse(points, 10))


def stream_kcenter(rows, tables):
    points = tables.points("plane_points")
    if centers := chosen(rows, points, 64):
        assert bf.radius(points, centers) <= 2.5 * bf.radius(
            points, bf.traverse(points, 64)
        )


def stream_diameter(rows, tables):
    classes = group_by_label(tables.points())
    assert_same_rows(
        [row[:2] for row in rows], [(label, len(classes[label])) for label in classes]
    )
    for label, n_points, id_a, id_b, diameter in rows:
        pair = [point for point in classes[label] if point.id in (id_a, id_b)]
        assert [id_a, id_b] == (
            [point.id for point in pair] if n_points > 1 else [None, None]
        )
        assert bf.diameter(pair) == diameter >= bf.diameter(classes[label]) / 2
