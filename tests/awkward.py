"""Synthetic input tables with edge-case values, ties and key collisions.

Values are sampled from small pools so that keys repeat and every tie-breaker is exercised.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from tidystay.profiles import ALL_TABLES, CALENDAR, LISTINGS, REVIEWS, TableProfile

BLANK_VALUES = [None, "", " "]
IDS = [
    *BLANK_VALUES,
    *map(str, range(1, 40)),
    "12",
    "12",
    "12",
    "12",
    " 7",
    "7 ",
    "1.2E+5",
    "é",
    "12\n",
    "１２",
]
TITLES = [
    *BLANK_VALUES,
    *"Sunny Loft|sunny loft!|Sunny Lofts|Suny Lft|SUNNY  LOFT|Café 😀|\tTab\t|***|a|ab|abc|aaaa|aaaaaa".split(
        "|"
    ),
    *(
        "İstanbul \u212a",
        'He said "hi", twice',
        "two\nlines",
        "two\r\nlines\n",
        "a|b",
        "back\\slash\\",
        "100%",
    ),
    *("\uffee", "\U0001f3e1", "v\x0bt", "Long " * 300, "Long " * 300 + "er"),
]
NEIGHBOURHOODS = [
    *BLANK_VALUES,
    "Peña Alta",
    "pena alta",
    "PEÑA ALTA ",
    "Old Quay",
    "Olt Quey",
    "Od Qy",
    "Bay",
    "Ray",
    "*",
    "x",
]
ROOM_TYPES = [
    *BLANK_VALUES,
    "Whole home/flat",
    "WHOLE HOME-FLAT",
    "Private room",
    "Private room",
    "*",
]
NUMBERS = [
    *BLANK_VALUES,
    "0",
    "1",
    "1",
    "2",
    "2",
    "3",
    "007",
    "30",
    "365",
    "366",
    "-1",
    "2.0",
    "3\n",
    "9" * 9,
    "9" * 10,
]
PRICES = [
    *BLANK_VALUES,
    *"$100.00 $100.00 $100.00 $100.00 $120.00 $120.01 $80.00 $79.99 $500.00 $500.01 $20.00 $19.99 $0.00".split(),
    *"$1,250.00 $1250 140 $.50 $75. . $ -$3.99 $-0.5 +5 $1e2 $$90.00 $1.2.3 N/A €120,00 $１２.00 $1.234".split(),
    *"$2147483647.9 $2147483648 -2147483648.5 $999999999.99 $085.00 $,5 $99999999999999999999.00".split(),
    *(" $85.00 ", "\t$64.00\n", "$64.00\n", "$ 95.00", "1 5", "\x0015", "15\x7f"),
]
DATES = [
    *BLANK_VALUES,
    *(str(date(2025, 3, 1) + timedelta(days)) for days in range(14)),
    *(
        "2025-03-05",
        "2025-03-05",
        "2025-03-05",
        "2024-02-29",
        "1969-12-31",
        "1970-01-01",
        "1500-06-01",
    ),
    *(
        "2052-03-09",
        "2025-02-30",
        "0000-00-00",
        "2025-3-5",
        "2025-03-05\n",
        "22025-03-05",
        "03/05/2025",
    ),
]
LATITUDES = [
    *BLANK_VALUES,
    "31.1",
    "31.1005",
    "31.101",
    "31.1010001",
    "31.1019",
    "-0.0004",
    "0.0006",
    "90",
    "91",
    "3,1",
]
LONGITUDES = [
    *BLANK_VALUES,
    "-41.2",
    "-41.2005",
    "-41.201",
    "-41.1991",
    "-41.2019",
    "0",
    "180",
    "-179.999",
    "1e1",
]
COMMIT_TIMES = ["20250201000000000", "20250210000000000", "20250220000000000"]
FILE_NAMES = [
    f"{group}_1-{token}_{time}.parquet"
    for group in ("a-0", "b-0")
    for token in "12"
    for time in COMMIT_TIMES
]

VALUE_POOLS = {
    **dict.fromkeys(["id", "listing_id"], IDS),
    **dict.fromkeys(["name", "host_name", "reviewer_name", "comments"], TITLES),
    **dict.fromkeys(["neighbourhood", "neighbourhood_group"], NEIGHBOURHOODS),
    **dict.fromkeys(["price", "adjusted_price"], PRICES),
    **dict.fromkeys(["date", "last_review"], DATES),
    "host_id": [*BLANK_VALUES, "5", "5", "5", "5", "05", "10", "9" * 18, "9" * 19, "x"],
    "latitude": LATITUDES,
    "longitude": LONGITUDES,
    "room_type": ROOM_TYPES,
    "available": [*BLANK_VALUES, "t", "t", "t", "f", "f", "f", "f", "T"],
}


def _rows(rng: Random, profile: TableProfile, count: int, **pools: list) -> list[dict]:
    pools = (
        VALUE_POOLS
        | ({"price": PRICES + NUMBERS * 5} if profile is LISTINGS else {})
        | pools
    )
    rows = [
        {name: rng.choice(pools.get(name, NUMBERS)) for name in profile.columns}
        for _ in range(count)
    ]
    duplicates = rng.choices(rows, k=count // 10)
    return (
        rows
        + duplicates
        + [{name: value or None for name, value in row.items()} for row in duplicates]
    )


def _generate_stored_rows(rng: Random, profile: TableProfile, count: int) -> list[dict]:
    ids = [*IDS[:25], "100", "101", "102"]
    integer_prices = dict.fromkeys(
        profile.price_columns, [None, -3, 0, 1, 49, 50, 100, 100, 999, 1250, 2**31 - 1]
    )
    rows = []
    for seqno, row in enumerate(
        _rows(rng, profile, count, id=ids, listing_id=ids, **integer_prices)
    ):
        key = "".join(row[name] or "" for name in profile.identity)
        metadata = {
            "_hoodie_commit_time": rng.choice(COMMIT_TIMES),
            "_hoodie_commit_seqno": str(seqno),
            "_hoodie_record_key": key,
            "_hoodie_partition_path": "",
            "_hoodie_file_name": rng.choice([*FILE_NAMES[:-1], "loose.parquet"]),
        }
        rows.append(
            {**metadata, **row, "key": rng.choice([key] * 10 + [None, "", "stray"])}
        )
    return rows


def _generate_feed_rows(rng: Random, profile: TableProfile, count: int) -> list[dict]:
    """Generate feed rows with timestamps within a microsecond of a half-hour grid, to hit thresholds exactly."""
    ids = [
        *BLANK_VALUES,
        "1",
        "12",
        "12",
        "12",
        *map(str, range(200, 206 if profile is CALENDAR else 230)),
    ]
    # Even-numbered calendar batches use valid values so that some batches pass the quality gate.
    valid_pools = {
        "listing_id": ids[2:],
        "date": [*DATES[3:5], "2025-03-05"],
        "price": PRICES[3:16],
    }
    rows = []
    payloads = _rows(
        rng, profile, count, id=ids, listing_id=ids, date=DATES[:5] + DATES[-2:]
    )
    for arrival_id, row in zip(
        rng.sample(range(10**6), len(payloads)), payloads, strict=True
    ):
        half_hours = rng.randrange(5 * 48)
        received_at = datetime(2025, 3, 7) + timedelta(
            minutes=30 * half_hours, microseconds=rng.choice([0, 0, 1])
        )
        scraped_at = received_at.replace(microsecond=0) - timedelta(
            hours=rng.choice([-0.5, 0, 0.5, 1, 1, 24, 30])
        )
        batch_no = 1 + half_hours // 48
        if profile is CALENDAR and batch_no % 2 == 0:
            row = row | {
                name: rng.choice(values) for name, values in valid_pools.items()
            }
        arrival = {
            "arrival_id": arrival_id,
            "batch_no": batch_no,
            "scraped_at": scraped_at,
            "received_at": received_at,
        }
        rows.append(row | arrival)
    last_received_at = datetime(2025, 3, 12, 0, 0, 0, 500_000)
    last_scraped_at = datetime(2025, 3, 12, 0, 0, 2)
    return [
        *rows,
        {
            "arrival_id": -1,
            "batch_no": 9,
            "scraped_at": last_scraped_at,
            "received_at": last_received_at,
        },
    ]


def _generate_uploads(rng: Random, count: int) -> list[dict]:
    uploads = []
    for _ in range(count):
        profile = rng.choice(ALL_TABLES)
        header = rng.choice(
            [profile.columns] * 8 + [REVIEWS.columns, profile.columns[:-1], ("",)]
        )
        records = [
            list(row.values()) for row in _rows(rng, profile, rng.choice([0, 3, 30]))
        ]
        line_end = rng.choice(["\n", "\r\n"])
        lines = []
        for record in [
            header,
            *(rng.choice([r] * 8 + [r[:2], [*r, "x"], [""], []]) for r in records),
        ]:
            buffer = io.StringIO()
            csv.writer(
                buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
            ).writerow(record)
            lines.append(buffer.getvalue().removesuffix("\r\n"))
        text = (
            rng.choice(["", "", "\ufeff", line_end])
            + line_end.join(lines)
            + line_end * rng.randrange(3)
        )
        folder = rng.choice([profile.name] * 12 + ["payouts"])
        uploads.append((folder, rng.choice([text] * 12 + ["", "\ufeff\r\n"])))
    uploads += rng.choices(uploads, k=count // 4)
    upload_times = [datetime(2025, 3, 5), datetime(2025, 3, 6)]
    return [
        {
            "upload_id": -index,
            "folder": folder,
            "uploaded_at": rng.choice(upload_times),
            "csv_text": text,
        }
        for index, (folder, text) in enumerate(uploads)
    ]


def _generate_storage_objects(rng: Random) -> list[dict]:
    names = [
        *FILE_NAMES,
        "loose.parquet",
        f".{FILE_NAMES[0]}.crc",
        f"sub/{FILE_NAMES[0]}",
        f"{FILE_NAMES[0]}\n",
        "notes.txt",
    ]
    folders = [
        "listings_edit_transfo",
        "calendar_transfo",
        "calendar_transfo_backup",
        "logs/calendar_transfo",
    ]
    return [
        {
            "object_key": f"{folder}/{name}",
            "size_bytes": rng.choice([0, 9, 9]),
            "modified_at": datetime(2025, 2, 1),
        }
        for folder in folders
        for name in names
    ]


def _generate_rules(rng: Random, count: int) -> list[dict]:
    kinds = [
        "blank",
        "special",
        "upper",
        "contains",
        "not_digits",
        "not_in",
        "not_in",
        "Blank",
        None,
    ]
    return [
        {
            "rule_id": 10**10 * (index % 2) + index,
            "table_name": rng.choice(
                [LISTINGS.name, CALENDAR.name] * 4 + [REVIEWS.name, None]
            ),
            "column_name": rng.choice(
                ["price", "price", "minimum_nights", "name", "available", "key", None]
            ),
            "kind": rng.choice(kinds),
            "argument": rng.choice(
                [None, "", "$", "%", ".", "t|f", "1|", "100|-3", "\\"]
            ),
            "gate": rng.choice([True, False, None]),
        }
        for index in range(count)
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    centres = [
        ("Peña Alta", "North", 31.1, -41.2),
        ("Peña-Alta", "South", 31.1, -41.2),
        ("Old Quay", "North", 31.102, -41.201),
        ("Bay", "Date Line", 0.0, -179.5),
        ("Day", "Pole", 89.0, 10.0),
        ("ñ", "Far", -40.0, 100.0),
    ]
    calendar_ids = [*IDS, "100", " 3", "404"]
    return {
        "raw_listings": _rows(
            rng, LISTINGS, 900, id=[*IDS, *map(str, range(500, 1200))]
        ),
        "raw_calendar": _rows(rng, CALENDAR, 4000, listing_id=calendar_ids),
        "raw_reviews": _rows(rng, REVIEWS, 200, listing_id=calendar_ids),
        "stored_listings": _generate_stored_rows(rng, LISTINGS, 80),
        "stored_calendar": _generate_stored_rows(rng, CALENDAR, 1500),
        "listing_feed": _generate_feed_rows(rng, LISTINGS, 150),
        "calendar_feed": _generate_feed_rows(rng, CALENDAR, 1200),
        "csv_uploads": _generate_uploads(rng, 80),
        "bucket_objects": _generate_storage_objects(rng),
        "neighbourhoods": [
            dict(
                zip(
                    ["neighbourhood", "neighbourhood_group", "latitude", "longitude"],
                    centre,
                    strict=True,
                )
            )
            for centre in centres
        ],
        "quality_rules": _generate_rules(rng, 80),
    }
