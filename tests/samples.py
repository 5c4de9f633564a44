"""Small test datasets. All values, including the corrupted text, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripmill.schema import RECORD_COLUMNS

HEADER = ",".join(RECORD_COLUMNS)
MONDAY = datetime(2020, 3, 2)
LANDED_AT = datetime(2021, 1, 10, tzinfo=UTC)
DEGREES_PER_METRE = 1 / 111_195

_TEXT, _NUMBER = pa.string(), pa.float64()
_REPORT_FIELDS = [
    *((name, _TEXT) for name in (*RECORD_COLUMNS, "source_file")),
    ("landed_at", pa.timestamp("us", "UTC")),
]
_LINE_FIELDS = [("file_path", _TEXT), ("line_no", pa.int64()), ("line_text", _TEXT)]
_SCHEMAS = {
    "trips_raw": _REPORT_FIELDS,
    "trip_deliveries": [*_REPORT_FIELDS, ("withdrawn", pa.bool_())],
    "landing_lines": _LINE_FIELDS,
    "processing_lines": _LINE_FIELDS,
    "service_regions": [
        ("region", _TEXT),
        ("aliases", pa.list_(_TEXT)),
        *((name, _NUMBER) for name in ("centre_x", "centre_y", "radius_km")),
        ("time_zone", _TEXT),
    ],
    "report_boxes": [
        ("box_id", pa.int64()),
        *((name, _NUMBER) for name in ("west", "south", "east", "north")),
    ],
    "districts": [
        ("district_id", pa.int64()),
        ("boundary", pa.list_(pa.struct([("x", _NUMBER), ("y", _NUMBER)]))),
    ],
}


def make_wkt_point(x: float, y: float) -> str:
    return f"POINT ({(x + 180) % 360 - 180:.7f} {y:.7f})"


def make_report(
    origin="POINT (14.5 50.1)",
    destination="POINT (14.6 50.2)",
    time=MONDAY,
    region="North",
    feed="app",
    file="a.csv",
    landed=LANDED_AT,
) -> tuple:
    """Return a `trips_raw` row. Points are (x, y) or strings; `time` is a datetime or string."""
    endpoints = [
        make_wkt_point(*point) if isinstance(point, tuple) else point
        for point in (origin, destination)
    ]
    return region, *endpoints, None if time is None else str(time), feed, file, landed


def make_withdrawal(file: str, landed: datetime) -> tuple:
    return None, None, None, None, None, file, landed, True


def make_arrow_table(table_name: str, rows) -> pa.Table:
    schema = pa.schema(_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(
    spark: SparkSession, rows, table_name: str = "trips_raw"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **rows) -> str:
    """Write all input tables, empty unless rows are given, and return the folder."""
    folder.mkdir(exist_ok=True)
    for table_name in _SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def write_files(zone_dir: Path, files: dict[str, str]) -> str:
    for path, text in files.items():
        (zone_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (zone_dir / path).write_bytes(text.encode())
    return str(zone_dir)


def make_line_rows(files: dict[str, str]) -> list[tuple]:
    return [
        (path, line_no, line)
        for path, text in files.items()
        for line_no, line in enumerate(text.split("\n"), start=1)
    ]


def make_csv(*records: str, header: str = HEADER) -> str:
    return "\n".join([header, *records, ""])


def make_csv_record(feed: str, day: int = 2) -> str:
    return f"North,POINT (1 2),POINT (3 4),2020-03-{day:02} 08:00:00,{feed}"


LANDING_FILES = {
    "files/trips/plain.csv": make_csv(
        make_csv_record("a"),
        "",
        "   ",
        HEADER,
        "North,POINT (1 2)",
        make_csv_record("long", 3) + ",surplus,",
        ",,,,",
        '"East, Coast","POINT (5 6)","",2021-01-01,"say \\"hi\\""',
        " Süd ,POINT(1 2), POINT (3 4) ,soon,#1",
    ),
    "files/trips/windows (1)+%20.csv": f"\ufeff{HEADER}\r\n{make_csv_record('b')}\r\n \r\n{make_csv_record('c', 9)}",
    "files/trips/late_header.csv": f"\n  \n{HEADER}\n{make_csv_record('d', 10)}\n",
    "files/trips/quoted[1].csv": make_csv(
        HEADER, make_csv_record("e", 11), header=f'"region"{HEADER[6:]}'
    ),
    "files/trips/reordered.csv": make_csv(
        "f,North,POINT (1 2),POINT (3 4),2020",
        header=f"feed,{HEADER.removesuffix(',feed')}",
    ),
    "files/trips/same_size.csv": make_csv(make_csv_record("new", 12)),
    "files/trips/unchanged.csv": make_csv(make_csv_record("g", 13)),
    "files/trips/header_only.csv": make_csv(),
    "files/trips/empty.csv": "",
    "files/trips/_upload.csv": make_csv(make_csv_record("hidden", 14)),
    "files/trips/_day=1.csv": make_csv(make_csv_record("hidden", 15)),
    "files/trips/.partial.csv": make_csv(make_csv_record("hidden", 16)),
    "files/trips/UPPER.CSV": make_csv(make_csv_record("upper", 17)),
    "files/trips/day=1/nested.csv": make_csv(make_csv_record("nested", 18)),
    "files/trips/folder.csv/files/trips/deep.csv": make_csv(
        make_csv_record("deep", 19)
    ),
    "files/trips/notes.txt": "one\ntwo",
    "files/external/extra.csv": make_csv(
        "van,2020,POINT (3 4),POINT (1 2),North,3,surplus",
        ",2021,POINT (3 4)",
        header=" Kind ,DATETIME,destination_coord,origin_coord,region,seats",
    ),
    "files/external/old/_hidden.csv": make_csv(
        make_csv_record("external"), 'North,"a,b",,2020'
    ),
    "files/external/doubled.csv": make_csv(
        make_csv_record("x"), header=f"{HEADER},Region"
    ),
    "files/external/unnamed.csv": make_csv(make_csv_record("x"), header=f"{HEADER},"),
    "files/external/semicolons.csv": make_csv("a;b", header=HEADER.replace(",", ";")),
    "elsewhere/trips.csv": make_csv(make_csv_record("elsewhere", 20)),
}
PROCESSING_FILES = {
    "files/trips/same_size.csv": make_csv(make_csv_record("old", 12)),
    "files/trips/unchanged.csv": make_csv(make_csv_record("g", 13)),
    "files/trips/header_only.csv": make_csv(make_csv_record("recalled", 21)),
    "files/trips/empty.csv": make_csv(make_csv_record("emptied", 22)),
    "files/trips/stale.csv": make_csv(make_csv_record("stale", 23)),
    "files/trips/notes.txt": "two\none",
    "scratch/preview.csv": make_csv(make_csv_record("preview", 24)),
}

_TOWNS = {
    "North": (14.5, 50.1),
    "Date Line": (179.999, -16.6),
    "Équateur": (0.001, -0.001),
    "Pole": (30.0, 89.97),
}
_EDGE_CASE_POINTS = (
    None,
    "",
    "n/a",
    "POINT EMPTY",
    "POINT (0 0)",
    "POINT (-0.0 0.0)",
    "POINT(14.5 50.1)",
    " point\t( 1.45e1  +50.10 ) ",
    "POINT (50.1 14.5)",
    "POINT (200 95)",
    "POINT (1e999 1)",
    "POINT (180 -16.6)",
    "POINT (-180 -16.6)",
    "POINT (14.5 50.1",
    "POINT Z (1 2 3)",
    "LINESTRING (" + "1 2, " * 4000 + "3 4)",
)
_EDGE_CASE_TIMES = (
    None,
    "",
    "pending",
    "1970-01-01 00:00:00",
    "1969-12-31 23:59:59.5",
    "2040-01-01",
    "2020",
    "2020-3",
    "2020-02-30 10:00:00",
    "2020-03-02 24:00:00",
    " 2020-03-02T09:00:00+09:00 ",
    "2019-01-01 8:0",
    "2019-12-31 23:59:59.9999999",
    "2021-01-01T00:00:00Z",
)
_FEEDS = ("app", "APP", "web", None)
_EDGE_CASE_REGIONS = (
    None,
    None,
    "",
    "  ",
    "north",
    " DATE  LINE",
    "E\u0301quateur",
    "Harbour",
    "ミナセ",
)


def _generate_edge_case_reports(rng: random.Random, count: int) -> list[tuple]:
    """Generate records clustered in space and time, so many are exact or near duplicates."""

    def jitter_point(x: float, y: float) -> str:
        x_offset = rng.choice((0, 0.02))
        return make_wkt_point(
            x + x_offset + rng.uniform(-40, 40) * DEGREES_PER_METRE,
            y + rng.uniform(-40, 40) * DEGREES_PER_METRE,
        )

    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.15 else value

    records = []
    for _ in range(count):
        region, centre = rng.choice(list(_TOWNS.items()))
        weeks = rng.choice((-1, 0, 0, 0, 0, 1, 2, 12, 13, 42, 43, 44, 45, 53))
        hours = rng.randint(0, 1)
        seconds = rng.randint(-60, 60)
        time = MONDAY + timedelta(weeks=weeks, hours=hours, seconds=seconds)
        trip_key = (
            maybe_edge_case(jitter_point(*centre), _EDGE_CASE_POINTS),
            maybe_edge_case(jitter_point(*centre), _EDGE_CASE_POINTS),
            maybe_edge_case(str(time), _EDGE_CASE_TIMES),
        )
        if records and rng.random() < 0.3:
            trip_key = rng.choice([rng.choice(records)[1:4], (None, None, None)])
        records.append(
            (maybe_edge_case(region, _EDGE_CASE_REGIONS), *trip_key, rng.choice(_FEEDS))
        )
    return records


def generate_edge_case_tables() -> dict[str, list]:
    """Generate all input tables, including nulls, duplicates, ties and boundary coordinates."""
    rng = random.Random(7)
    records = _generate_edge_case_reports(rng, 900)

    def add_file_metadata(rows, file, day_offset, *extra_fields):
        return [
            (*row, file, LANDED_AT + timedelta(days=day_offset), *extra_fields)
            for row in rows
        ]

    def make_ring(*vertices):
        return [vertex and {"x": vertex[0], "y": vertex[1]} for vertex in vertices]

    return {
        "trips_raw": [
            *add_file_metadata(records[:200], "a.csv", -310),
            *add_file_metadata(records[200:400], "b.csv", -20),
            *add_file_metadata(records[400:700], "c.csv", 0),
            *add_file_metadata(records[:120], "a again.csv", -20),
            *add_file_metadata(records[380:420] * 2, "mixed.csv", 0),
        ],
        "trip_deliveries": [
            *add_file_metadata(records[700:800], "new.csv", 1, False),
            *add_file_metadata(records[100:150] + records[800:850], "a.csv", 2, False),
            *add_file_metadata(records[850:], "b.csv", 5, False),
            *add_file_metadata(records[:9], "c.csv", 0, False),
            *add_file_metadata(records[:5], "tie.csv", 4, False),
            make_withdrawal("tie.csv", LANDED_AT + timedelta(days=4)),
            make_withdrawal("b.csv", LANDED_AT + timedelta(days=1)),
            make_withdrawal("mixed.csv", LANDED_AT + timedelta(days=5)),
            make_withdrawal("unknown.csv", LANDED_AT + timedelta(days=3)),
        ],
        "landing_lines": make_line_rows(LANDING_FILES),
        "processing_lines": make_line_rows(PROCESSING_FILES),
        "service_regions": [
            ("North", ["Harbour", None], 14.5, 50.1, 20.0, "Europe/Prague"),
            ("North Twin", None, 14.5, 50.1, 30.0, None),
            (
                "Date Line",
                ["harbour", "NORTH"],
                -179.99,
                -16.6,
                15.0,
                "Pacific/Chatham",
            ),
            ("Équateur", [], 0.0, 0.0, 1.0, "Nowhere/Special"),
            ("Pole", [], -150.0, 89.99, 10.0, "Asia/Kathmandu"),
            ("Half the Earth", [], 100.0, 0.0, 10_000.0, None),
            ("Unfinished", [], None, 50.1, 100.0, None),
        ],
        "report_boxes": [
            (1, -180.0, -90.0, 180.0, 90.0),
            (2, 179.0, -17.0, -179.99, -16.0),
            (3, 14.5, 50.1, 14.5, 50.1),
            (4, 14.0, 51.0, 15.0, 50.0),
            (5, 14.0, 50.0, None, 51.0),
            (6, 14.51, -100.0, 14.505, 100.0),
            (7, -500.0, -0.001, 500.0, 0.0),
            (2**40, 14.5, 50.1, 14.5, 50.1),
        ],
        "districts": [
            (1, None),
            (2, make_ring((0, 0), (20, 60))),
            (3, make_ring((0, 0), (40, 0), None, (20, 80))),
            (4, make_ring((0, 0), (40, 0), (None, 1), (20, 80))),
            (
                5,
                make_ring(
                    (14.4, 50), (14.7, 50), (14.51, 50.09), (14.7, 50.3), (14.4, 50.3)
                ),
            ),
            (6, make_ring((14, 49), (14, 52), (16, 52), (16, 49), (14, 49))),
            (7, make_ring((-170, -80), (170, -80), (1, 85))),
        ],
    }
