"""Small edge-case tables with ties, duplicates, invalid records and skew. All data is synthetic."""

import math
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from farflung.sources.dataset import SCHEMAS
from tests.support import Tables, create_arrow_table

# The last two labels sort in opposite orders in UTF-8 and UTF-16.
LABELS = [*["hot"] * 5, None, "", "null", "Hot", "hot\t", "é", "é", "ｚ", "\U0001f539"]
FILE_NAMES = ["b.txt", "B 1+1%20.txt", "a[0]*{x,y}\\.txt", "a#b=c", "ü.txt"]
# Names that make Spark skip or decompress a file regardless of its contents.
MISLEADING_FILE_NAMES = ["a._COPYING_", "a.gz"]

# Synthetic input lines that are deliberately malformed or unusual.
RECORD_LINES = [
    *(
        "",
        "   ",
        "7",
        "7 ",
        "7  a",
        " 7 a",
        "+07 a b",
        "-7 a  ",
        "7\ta",
        "7.0 a",
        "id class",
    ),
    *(
        "9223372036854775807 a",
        "9223372036854775808 a",
        "-9223372036854775808 a",
        "٧ a",
    ),
    *("7  a", "\t7 a", "- a", f"{'0' * 30}7 a", "\ufeff7 a"),
]
POINT_LINES = [
    *(
        "",
        ",",
        "1",
        "1,2,,",
        "1, 2",
        ",1,2,3,4,5",
        "1,,3,4,5",
        "x0,x1,x2,x3,x4",
        "1;2;3;4;5",
    ),
    *(" -1 ,+.5,2.,3E-2,-0,,", "1,2,3,4,5, ", "1,2,3,4,5,6", ",".join(["1"] * 1000)),
    *(
        f"1,2,3,4,{value}"
        for value in ("NaN", "-Infinity", "inf", "1e999", "1e-999", "5d", "0x5")
    ),
    *(f"1,2,3,4,{value}" for value in ("\t5", "5 5", ".", "e5", "5e", "--5", "5_0")),
    "\ufeff1,2,3,4,5",
]

# The generated dates span the start of daylight saving time in the test time zone.
FIRST_DELIVERY = datetime(2025, 3, 6)


def write_edge_case_tables(output_dir, n_rows, span=2, file_names=FILE_NAMES):
    """Write all tables with about ``n_rows`` rows, on a grid from ``-span`` to ``span``.

    A third of the vectors are duplicates of one grid corner, and a third of the ids are multiples
    of 256 so that they collide when bucketed.
    """
    rng = random.Random(n_rows)

    def generate_ids(n):
        base_ids = rng.sample(range(-4 * n - 1, 4 * n, 2), n)
        skewed_ids = [
            value * 256 if rng.random() < 1 / 3 else value for value in base_ids
        ]
        return [*skewed_ids[:-2], 2**63 - 1, -(2**63)] if n > 2 else skewed_ids

    def generate_vector(dim):
        if n_rows > 10 and rng.random() < 0.05:
            invalid_vectors = [
                [x] + [0.0] * (dim - 1) for x in (None, math.nan, math.inf, -math.inf)
            ]
            return rng.choice([None, [], [1.0] * (dim + 1), *invalid_vectors])
        if rng.random() < 1 / 3:
            return [float(span)] * dim
        max_coord = span * (8 if dim == 2 else 1)
        return [rng.choice([-1.0, 1.0]) * rng.randint(0, max_coord) for _ in range(dim)]

    def generate_timestamps():
        arrival_time = FIRST_DELIVERY + timedelta(
            hours=6 * rng.choice([*range(20), 60, 61])
        )
        delay = timedelta(minutes=rng.choice([-90, 0, 210, 1440, 1441, 5000]))
        return None if rng.random() < 0.05 else arrival_time - delay, arrival_time

    def make_line_rows(texts):
        return [
            (i, rng.choice(file_names), text)
            for i, text in zip(generate_ids(len(texts)), texts)
        ]

    n_capped = min(n_rows, 90)
    points = [
        (i, generate_vector(8), rng.choice(LABELS), *generate_timestamps())
        for i in generate_ids(n_rows)
    ]
    records = [
        (i, rng.choice(LABELS), *generate_timestamps()) for i in generate_ids(n_rows)
    ]
    record_lines = [f"{i} {label}" for i, label, *_ in records]
    point_lines = [
        ",".join(str(rng.randint(0, span)) for _ in range(5)) for _ in range(n_rows)
    ]
    candidate_ids = [None, 2, *(row[0] for row in points)]
    list_sizes = enumerate([1, 1, 2, 5, 6, 9, n_capped][:n_rows])
    shortlist_rows = [
        (i, slot, rng.choice(candidate_ids))
        for i, size in list_sizes
        for slot in range(size)
    ]
    settings = [
        (1, 1),
        (3, 2),
        (6, 2),
        (6, 2),
        (5, 1),
        (0, 2),
        (-1, -1),
        (None, 3),
        (2 * 10**9, 7),
    ]
    tables = {
        "record_lines": make_line_rows(record_lines + RECORD_LINES[:n_rows]),
        "point_lines": make_line_rows(point_lines + POINT_LINES[:n_rows]),
        "class_records": records
        + [(*row[:3], generate_timestamps()[1]) for row in records[::4]],
        "points": points
        + [(4, generate_vector(8), "alone", *generate_timestamps())][: n_rows // 10],
        "plane_points": [(i, generate_vector(2)) for i in generate_ids(n_rows)],
        "wide_points": [(i, generate_vector(50)) for i in generate_ids(n_capped)],
        "embeddings": [
            (i, generate_vector(64), rng.choice([None, 0, 0, 1, i % 50]))
            for i in generate_ids(n_capped)
        ],
        "centers": [
            (i, rng.choice(["a", "A", "a "]), generate_vector(8))
            for i in generate_ids(min(n_rows, 12))
        ]
        + [(0, "lone", generate_vector(8)), (2, "draft", None)],
        "probes": [(i, generate_vector(8)) for i in generate_ids(min(n_rows, 4))],
        "shortlists": shortlist_rows + shortlist_rows[::5] + [(99, 0, None)][:n_rows],
        "run_settings": [(run_id, *setting) for run_id, setting in enumerate(settings)],
    }
    for name, rows in tables.items():
        path = output_dir / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(3):
            pq.write_table(
                create_arrow_table(rows[part::3], SCHEMAS[name]),
                path / f"{part}.parquet",
            )
    return Tables(output_dir)
