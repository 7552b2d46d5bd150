"""Expected results of the file and streaming jobs, computed by brute force from the same input."""

from collections import Counter
from datetime import timedelta
from itertools import chain

import numpy as np

from tests import brute_force as bf
from tests.brute_force import Point
from tests.expected import (
    compute_average_distances,
    sort_by_frequency,
    group_lines_by_file,
    nearest_center,
)


def parse_valid_points(tables, dim=None):
    lines = chain.from_iterable(group_lines_by_file(tables, "point_lines").values())
    points = (
        Point(point_id, bf.parse_point(line)) for point_id, line in enumerate(lines)
    )
    return [point for point in points if point.vec and dim in (None, len(point.vec))]


def get_date(point, column):
    return point.row[column] and point.row[column].date()


def read_records(tables):
    for file_name, lines in group_lines_by_file(tables, "record_lines").items():
        for line_no, line in enumerate(lines):
            yield file_name, line_no, *bf.parse_record(line)


def read_points(tables):
    return [
        (p.id, pos, x)
        for p in parse_valid_points(tables)
        for pos, x in enumerate(p.vec)
    ]


def class_report(tables):
    counts = dict(stream_class_counts(tables))
    bucket_sizes = Counter(
        row[3] % 16 for row in read_records(tables) if row[2] == "ok"
    )
    top_labels = [label for label, _ in sort_by_frequency(counts)[:1]]
    for pos, label in enumerate(sorted(counts, key=bf.label_order)):
        yield label, counts[label], pos, label in top_labels, max(bucket_sizes.values())


def diversity_report(tables):
    points = parse_valid_points(tables, 5)
    return [
        (
            len(points),
            10,
            16,
            *compute_average_distances(bf.match(bf.coreset(points, 10, 16), 10)),
        )
    ]


def stream_class_counts(tables):
    return Counter(row[4] for row in read_records(tables) if row[2] == "ok").items()


def stream_unique_class_counts(tables):
    for label, rows in bf.group_by(
        tables.rows("class_records"), lambda row: row["label"]
    ).items():
        n_records = len({(row["record_id"], row["made_at"]) for row in rows})
        yield label, n_records, len(rows) - n_records


def stream_hourly_top_class(tables):
    rows = [row for row in tables.rows("class_records") if row["made_at"]]
    rows = [
        row for row in rows if row["arrived_at"] - row["made_at"] <= timedelta(hours=24)
    ]
    rows_by_hour = bf.group_by(
        rows, lambda row: row["made_at"].replace(minute=0, second=0, microsecond=0)
    )
    for hour, records in rows_by_hour.items():
        yield hour, len(records), *sort_by_frequency(
            Counter(row["label"] for row in records)
        )[0]


def stream_point_ingest(tables):
    for file_name, lines in group_lines_by_file(tables, "point_lines").items():
        for line_no, vec in enumerate(map(bf.parse_point, lines)):
            if vec and len(vec) == 5:
                yield file_name, line_no, *vec


def stream_center_coverage(tables):
    distances_by_key = {}
    for point, (_, center_id, dist) in zip(tables.points(), nearest_center(tables)):
        if center_id is not None:
            distances_by_key.setdefault(
                (get_date(point, "made_at"), center_id), []
            ).append(dist)
    return [
        (*key, len(dist), max(dist), np.mean(dist))
        for key, dist in distances_by_key.items()
    ]


def stream_diverse_subset(tables):
    points_by_day, coreset = (
        bf.group_by(tables.points(), lambda point: get_date(point, "arrived_at")),
        [],
    )
    for day in sorted(points_by_day):
        coreset = bf.traverse(coreset + points_by_day[day], 40)
    return [(pos, point.id) for pos, point in enumerate(bf.match(coreset, 10))]


def stream_window_diversity(tables):
    points_by_day = bf.group_by(
        tables.points(), lambda point: get_date(point, "made_at")
    )
    centers_by_day = {
        day: bf.traverse(points, 6) for day, points in points_by_day.items() if day
    }
    for last_day in centers_by_day:
        week = [last_day - timedelta(days=offset) for offset in reversed(range(7))]
        selected = bf.match(
            [center for day in week for center in centers_by_day.get(day, [])], 6
        )
        yield from ((last_day, pos, point.id) for pos, point in enumerate(selected))
