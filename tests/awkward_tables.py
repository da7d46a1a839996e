"""Copies of the sample tables with edge cases added. All added rows are synthetic."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "census",
    "survey",
    "athletes",
    "census_csv",
    "survey_csv",
    "athletes_csv",
    "flowers",
    "digits",
    "scored_rows",
    "late_labels",
    "coefficient_sets",
)

# Above 2**53, consecutive IDs can collide when cast to double.
_FIRST_EXTRA_ID = 2**60
_MONDAY = datetime(2025, 3, 3, tzinfo=UTC)
_ONE_MICROSECOND = timedelta(microseconds=1)
_TWO_WEEKS = timedelta(hours=336)


def _make_csv_lines(*lines: str) -> list[dict]:
    return [
        {"file_name": "awkward.csv", "line_no": line_no, "raw_line": line}
        for line_no, line in enumerate(("", "", " ", '"', *lines), 1)
    ]


def _make_score_rows(
    model: str, *pairs: tuple, at: datetime = _MONDAY, case_id: int = -1
) -> list[dict]:
    base_row = {"model_name": model, "scored_at": at, "case_id": case_id}
    return [base_row | {"score": score, "label": label} for score, label in pairs]


_BASE_CENSUS_ROW = dict(
    age=30, education_years=9, capital_gain=0, capital_loss=0, hours_per_week=1
)
_EDGE_CASE_ROWS = {
    "census": [
        {},
        *(
            _BASE_CENSUS_ROW | {"workclass": text, "income": "upper"}
            for text in ("", "COMPANY", 'it\'s `a.b` \\ "c"', "\U0001f600", "～", "NA")
        ),
    ],
    "survey": [
        {},
        {"age": inf, "children": -0.0, "affair": 1},
        {"age": -inf, "children": nan, "marriage_rating": 1e9, "affair": -1},
    ],
    "athletes": [
        {},
        {"height": inf, "weight": -1.0, "sex": "male", "sport": ""},
        {"height": -0.0, "weight": 0.0, "sex": "", "gold": -1},
        {"height": 0.0, "weight": nan, "nationality": "\U0001f600"},
        {"height": nan, "weight": nan, "notes": "x" * 30_000},
    ],
    "census_csv": _make_csv_lines(
        " +41 ,New kind,9223372036854775807,,007,NA,x,y,male,0,0,40, NA,upper",
        "2147483648,Company,1,,9,a,b,c,male,0,0,40,d,lower",
        "41,Company,9223372036854775808,,9,a,b,c,male,0,0,40,d,lower",
        "41.0,Company,1,,9,a,b,c,male,0,0,40,d,lower",
        "٤١,Company,1,,9,a,b,c,male,0,0,40,d,lower",
        "41\t,Company,1,,9,a,b,c,male,0,0,40,d,lower",
        ",,,,,,,,,,,,,",
    ),
    "survey_csv": _make_csv_lines(
        *(
            f"{number},28,2,0,1,13,2,2,1"
            for number in (
                ".5",
                "5.",
                "-1E+1",
                " 3 ",
                "1e999",
                "1e-999",
                "Infinity",
                "1d",
                "0x1p1",
            )
        ),
        '"3"x,28,2,0,1,13,2,2,1',
        '3,2"8,2,0,1,13,2,2,1',
        ' "3",28,2,0,1,13,2,2,1',
        "3,28,2,0,1,13,2,2,1\n",
        "3,28,2,0,1,13,2,2,1,",
        " NA,28,2,0,1,13,2,2,1",
    ),
    "athletes_csv": _make_csv_lines(
        '"""",",",male,1.8,80,"a\\",0,0,0, TRUE ,"' + '"",x' * 20_000 + '"',
        "A,B,male,1.8,80,judo,0,0,0,yes,",
        'A,B,male,1.8,80,judo,0,0,0,"fAlSe"," "',
        "A,B,male,1.8,80,judo,0,0,0,true" + ",x" * 20_000,
    ),
    "flowers": [
        {},
        {"features": [1e6, 0.0, 0.0, 0.0], "target": 0},
        {"features": [0.0, 0.0, 1e6, 0.0], "target": 3},
        {"features": [inf, 3.0, 4.0, 1.0], "target": 1},
        {"features": [5.0, -inf, 4.0, 1.0], "target": 2},
    ],
    "digits": [
        {},
        {"pixels": [inf] + [1.0] * 63, "target": 3},
        {"pixels": [1.0] * 63 + [-inf], "target": 4},
        {"pixels": [0.0] * 64, "target": 12},
        {"pixels": [0.0] * 64, "target": -1},
    ],
    "scored_rows": [
        *_make_score_rows(
            "edges", (0.29, 1), (0.57, 0), (0.58, 1), (0.5, 0), (0.99, 1), (0.01, 2)
        ),
        *_make_score_rows(
            "edges",
            (np.nextafter(0.29, 0), 1),
            (-0.0, 1),
            (0.0, 0),
            (inf, 1),
            (-inf, 0),
        ),
        *_make_score_rows(
            "Edges", (1e9, 0), (-1e9, 1), at=_MONDAY - _ONE_MICROSECOND, case_id=-2
        ),
        *_make_score_rows(
            "only_low", (-1.0, 1), (0.001, 0), at=datetime(1969, 12, 28, 12, tzinfo=UTC)
        ),
        *_make_score_rows("unlabelled", (0.5, None), case_id=-3),
        *_make_score_rows(
            "bunched", *((0.5 + i * 1e-13, i % 3 % 2) for i in range(1200)), case_id=7
        ),
    ],
    "late_labels": [
        {"case_id": -1, "recorded_at": _MONDAY - _ONE_MICROSECOND, "label": 1},
        {"case_id": -1, "recorded_at": _MONDAY, "label": 0},
        {"case_id": -1, "recorded_at": _MONDAY + _TWO_WEEKS, "label": 1},
        {
            "case_id": -1,
            "recorded_at": _MONDAY + _TWO_WEEKS + _ONE_MICROSECOND,
            "label": 0,
        },
        {"case_id": -2, "recorded_at": _MONDAY, "label": 1},
        {"case_id": -2, "recorded_at": _MONDAY, "label": None},
        {"case_id": 7, "recorded_at": _MONDAY + _ONE_MICROSECOND, "label": 1},
    ],
    "coefficient_sets": [
        {"weights": [inf, 0.0, 0.0, 0.0, 0.0]},
        {"weights": [1e-17, 0, 0, 0, 0]},
    ],
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    """Copy every table with its edge cases added and its rows shuffled."""
    for name in TABLES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        id_col = table.column_names[0]
        rows = [
            row | {id_col: _FIRST_EXTRA_ID + i}
            for i, row in enumerate(_EDGE_CASE_ROWS[name])
        ]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        shuffled_indices = np.random.default_rng(0).permutation(len(table))
        pq.write_table(table.take(shuffled_indices), target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_tables(source_dir: Path, target_dir: Path) -> str:
    """Write an empty copy of every table, preserving its schema."""
    for name in TABLES:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet")[:0],
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
