"""Snapshot builders for tests. All IDs, names, addresses and corrupt files are synthetic."""

import io
import random
import warnings
import zipfile
from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from adlog.dataset import SCHEMAS
from adlog.feeds import CONVERSION, EVENT_FEEDS, RICH, STANDARD, Feed, Field, Text, Time

ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TINYINT": pa.int8(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DECIMAL(19,4)": pa.decimal128(19, 4),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_snapshot(folder: Path, **tables: list[dict]) -> str:
    """Write the given rows as a Parquet snapshot. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = (column.split() for column in ddl.split(", "))
        schema = pa.schema(
            [(column, ARROW_TYPES[sql_type]) for column, sql_type in fields]
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_snapshot(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in SCHEMAS
    }


def make_event(event_id: str, user_id: str, time: datetime, **overrides) -> dict:
    """Build a stored event row. The event is an impression unless ``overrides`` sets another type."""
    id_columns = dict.fromkeys(
        [
            "event_type_id",
            "campaign_id",
            "site_id",
            "entity_id",
            "placement_id",
            "advertiser_id",
        ],
        1,
    )
    string_columns = {
        "event_id": event_id,
        "user_id": user_id,
        "ip": "",
        "referrer": "",
        "adv_table": "Std_One",
    }
    return id_columns | string_columns | {"event_date": time} | overrides


def conversion(conversion_id: str, user_id: str, time: datetime, **overrides) -> dict:
    return {
        "conversion_id": conversion_id,
        "user_id": user_id,
        "conversion_date": time,
        "advertiser_id": 1,
    } | overrides


def log_time(time: datetime) -> str:
    return f"{time.month}/{time.day}/{time.year} {time.hour % 12 or 12}:{time:%M:%S} {'PM' if time.hour > 11 else 'AM'}"


def make_csv_text(feed: Feed, *records: dict) -> str:
    """Build valid CSV text for a feed from records keyed by header. Omitted fields are '1' or a fixed timestamp."""
    defaults = {
        field.header: "7/4/2024 1:00:00 PM" if field.kind == Time() else "1"
        for field in feed.fields
    }
    lines = [defaults.keys(), *((defaults | record).values() for record in records)]
    return "".join(",".join(line) + "\r\n" for line in lines)


def make_line_rows(file_name: str, text: str) -> list[dict]:
    lines = text.removesuffix("\n").split("\n") if text else []
    return [
        {"file_name": file_name, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_delivery(file_name: str, content: bytes) -> dict:
    return {
        "file_name": file_name,
        "posted_at": datetime(2024, 7, 14),
        "content": content,
    }


# Boundary timestamps: retention, month ends, a daylight-saving gap, reloads, and the far past and future.
ANCHOR_TIMESTAMPS = [
    datetime(2024, 1, 15),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 5, 2),
    datetime(2024, 5, 31, 23, 59, 30),
    datetime(2024, 6, 6),
]
EXTREME_TIMESTAMPS = [
    datetime(1500, 3, 1),
    datetime(1969, 12, 31, 23, 59, 30),
    datetime(2999, 1, 1),
]
# Offsets on and around the time window boundaries.
TIME_OFFSETS_SECONDS = [
    0,
    0,
    0,
    1,
    2,
    30,
    59,
    60,
    61,
    300,
    301,
    600,
    601,
    1800,
    1801,
    3600,
    3601,
    86399,
    86400,
    2592000,
    2592001,
]

USER_IDS = ["shared"] * 4 + [
    "SHARED",
    "ann",
    "Ann",
    "bob",
    "cy",
    "dee",
    "eve",
    "élan",
    "ÉLAN",
    "",
    " ",
]
TABLE_NAMES = [
    "Std_One",
    "Std_one",
    "Std_Two_Words",
    "Std_a/b=c%20:*?'é\\",
    "Std_" + "長" * 250,
    "Std_",
    "",
    "Other",
]
ERASURE_USER_IDS = [" ANN ", "ann", "Élan", "quiet7", None, "", " ", "%", "bo"]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "x",
    " 2",
    "2 ",
    "+3",
    "-0",
    "007",
    "1.5",
    "-1.5",
    ".5",
    "5.",
    "5.e3",
    "1e2",
    "1e",
    "1E-1",
    "12ab",
]
EDGE_CASE_NUMBERS += [
    "127.5",
    "-128.5",
    "8388608",
    "2147483647.5",
    "9" * 45,
    "-1e400",
    "1e-400",
    "0e999",
    "1.23455",
    "\t4",
    "４",
]
EDGE_CASE_NUMBERS += [
    "999999999999999.99995",
    "2.0",
    "25e-1",
    "--1",
    "1'2",
    "0.49999999999999999",
]
EDGE_CASE_TIMES = [
    "",
    "soon",
    "2/30/2024 1:00:00 AM",
    "2/29/1500 1:00:00 AM",
    "1/2/24 1:00:00 AM",
    "1/2/0999 1:00:00 AM",
]
EDGE_CASE_TIMES += [
    "1/2/2024 0:00:00 AM",
    "1/2/2024 13:00:00 PM",
    "1/2/2024 1:60:00 AM",
]
EDGE_CASE_TIMES += ["1/2/2024  1:00:00 AM", "0/2/2024 1:0:0 AM"]
EDGE_CASE_TIMES += [
    "6/1/2024 1:00:00 AM ",
    "06/01/2024 01:5:9 pm",
    "6/1/2024 12:00:00 aM",
    "6/1/2024 12:12:12 PM",
    "6/1/2024",
]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "o'k",
    '"q"',
    "back\\slash",
    "naïve😀",
    "x" * 300,
    "😀" * 40,
    "y" * 35 + "  z",
]
EDGE_CASE_TEXTS += ["a?b;c", "a;b?c", "in\rside"]
FILE_NAME_SUFFIXES = [
    "_240115",
    "_240116",
    "240114_03",
    "_690101",
    "_681231",
    "_241399",
    "_20240115",
    "_240229",
]
FILE_NAME_SUFFIXES += ["", "_240713"]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a small, low-cardinality snapshot of edge cases, with many ties, duplicates and skew toward one user."""
    generator = _SnapshotGenerator(random.Random(seed))
    line_tables = {
        feed.lines_table: generator.feed_lines(feed) for feed in EVENT_FEEDS
    } | {"match_lines": generator.match_lines()}
    deliveries = generator.deliveries()
    processed_files = [
        "MM_Standard_3_240602.csv",
        "MM_Rich_3_240602.csv",
        "mm_conversion_1_240601.csv",
        "seen_Rich.zip",
    ]
    processed_files += [
        "MM_CLD_Match_SitesMatchFile_0.csv",
        "handled_Standard.csv",
        "Rich_Match_240301.csv",
    ]
    processed_files += [
        f"MM_{feed}{suffix}.zip"
        for feed in ("Standard", "Rich")
        for suffix in FILE_NAME_SUFFIXES
    ]
    folders = ["", "/", "/landing/", "/landing/Rich/", "/old_240101/", "/a b/"]
    prefixes = [
        "MM_Standard",
        "MM_Rich",
        "Conversion",
        "MM_Match",
        "Match",
        "MM_CityMatchFile",
        "Rich_Standard",
        "x",
    ]
    extensions = [".csv", ".zip", ".csv.zip", ".CSV", "", ".z.csvip"]
    paths = {
        "".join(
            map(generator.pick, (folders, prefixes, FILE_NAME_SUFFIXES, extensions))
        )
        for _ in range(300)
    }
    return line_tables | {
        "deliveries": deliveries,
        "advertisers": generator.advertisers(),
        "handled_files": [
            {"file_name": name, "ts": generator.moment()} for name in processed_files
        ],
        "disk_listing": [
            {"path": path, "size_bytes": len(path), "modified_at": ANCHOR_TIMESTAMPS[0]}
            for path in sorted(paths)
        ],
        "standard_store": generator.standard_store(),
        "conversion_store": generator.conversion_store(),
        "rich_store": generator.rich_store(),
        "erasure_requests": [
            {"request_id": request_id, "user_id": user_id}
            for request_id, user_id in enumerate(ERASURE_USER_IDS)
        ],
    }


class _SnapshotGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.pick = rng.choice

    def moment(self) -> datetime:
        anchor = self.pick(
            EXTREME_TIMESTAMPS if self.rng.random() < 0.03 else ANCHOR_TIMESTAMPS
        )
        return anchor + timedelta(
            seconds=self.pick([1, 1, -1]) * self.pick(TIME_OFFSETS_SECONDS)
        )

    def user(self) -> str:
        """Pick a user ID, split evenly between a few hot keys and rare users whose results depend on a single row."""
        return (
            self.pick(USER_IDS)
            if self.rng.random() < 0.5
            else f"quiet{self.rng.randrange(60)}"
        )

    def record_id(self, num_ids: int) -> str:
        return (
            self.pick(["", "copy"])
            if self.rng.random() < 0.1
            else f"{self.pick('eeeE')}{self.rng.randrange(num_ids)}"
        )

    def standard_store(self) -> list[dict]:
        referrers = [
            "",
            "http://a.example/x",
            "HTTPS://A.example:80",
            "http://",
            "ftp://b.example",
        ]
        referrers += ["http://c.example#x"]
        rows = [
            make_event(
                self.record_id(40),
                self.user(),
                self.moment(),
                event_type_id=self.pick([1, 1, 1, 1, 2, 2, 0, 127]),
                campaign_id=self.pick([0, 1, 2, -8388608]),
                site_id=self.pick([0, 1, 1, 2, 10, -5, 2147483647]),
                entity_id=self.pick([1, 2]),
                placement_id=self.pick([1, 2]),
                ip=self.pick(
                    [
                        "",
                        "gateway",
                        "gateway",
                        *(f"192.0.2.{host}" for host in range(5)),
                    ]
                ),
                advertiser_id=self.pick([1, 1, 1, 2, 0, 99]),
                referrer=self.pick(
                    [*referrers, f"http://h{self.rng.randrange(40)}.example"]
                ),
                adv_table=(
                    self.pick(TABLE_NAMES)
                    if self.rng.random() < 0.1
                    else self.pick(TABLE_NAMES[:3])
                ),
            )
            for _ in range(1500)
        ]
        weekly_dates = [
            datetime(2024, 4, 26) + timedelta(weeks=week)
            for week in (0, 1, 2, 3, 3, 3, 5)
        ]
        rows += [
            make_event(f"w{n}-{i}", f"u{i}", day, advertiser_id=3)
            for n, day in enumerate(weekly_dates)
            for i in range(6)
        ]
        return _deduplicate_rows(rows, "adv_table", "event_id", "event_date")

    def conversion_store(self) -> list[dict]:
        amounts = [
            None,
            *map(Decimal, ["0", "1.5", "1.5", "-0.0001", "999999999999999.9999"]),
        ]
        rows = [
            conversion(
                self.record_id(400),
                self.user() if self.rng.random() < 0.95 else "stranger",
                self.moment(),
                advertiser_id=self.pick([1, 1, 1, 2, 0, 7, None]),
                conversion_tag_id=self.pick([None, "", "t", "t"]),
                revenue=self.pick(amounts),
                quantity=self.pick([None, 1, 2147483647]),
                order_id=self.pick([None, "", None]),
                campaign_id=self.pick(
                    [None, "", "1", "001", " 1", "1234567890", "x", "77", "1\n"]
                ),
                winner_entity_id=self.pick([None, "", "1", "02", "x"]),
            )
            for _ in range(400)
        ]
        for index, row in enumerate(rows[:80]):
            repeat_time = row["conversion_date"] + timedelta(
                seconds=self.pick([0, 1, 299, 300, 301])
            )
            rows.append(
                row | {"conversion_id": f"again{index}", "conversion_date": repeat_time}
            )
        return _deduplicate_rows(rows, "conversion_id")

    def rich_store(self) -> list[dict]:
        rows = [
            {
                "event_id": self.record_id(40),
                "user_id": self.user(),
                "interaction_date": self.moment(),
                "event_type_id": self.pick([None, 3, 4, 5, 6, 7, 8, 9]),
                "interaction_duration": self.pick(
                    [None, "", "0", "007", "12", "9999", "1.5", "-1", "x"]
                ),
                "video_asset_id": self.pick([None, "", "v", "V", "w"]),
                "entity_id": self.pick([None, 1, 2]),
                "campaign_id": self.pick([None, "", "1", "02", "x"]),
                "advertiser_id": self.pick([None, 1, 2, 5]),
            }
            for _ in range(400)
        ]
        return _deduplicate_rows(rows, "event_id", "user_id", "interaction_date")

    def advertisers(self) -> list[dict]:
        id_name_pairs = [
            ("1", "Old"),
            (" 1", "One"),
            ("01", "Old"),
            ("+1 ", "One"),
            ("1", "One"),
            ("1", None),
        ]
        id_name_pairs += [
            ("2", "Two Words"),
            ("3", "Two_Words"),
            ("4", ""),
            ("8388608", "Big"),
        ]
        id_name_pairs += [("9" * 25, "Huge"), ("x", "X"), (None, "N"), ("", "E")]
        id_name_pairs += self.pick([[], [("-0", "a/b=c%20:*?'é\\")]])
        return [
            {
                "row_no": 10 * index,
                "advertiser_id": advertiser_id,
                "advertiser_name": name,
                "source_file": "f",
            }
            for index, (advertiser_id, name) in enumerate(id_name_pairs)
        ]

    def value(self, field: Field) -> str:
        use_edge_case = self.rng.random() < 0.25
        if field.header == "AdvertiserID":
            return self.pick(
                ["x", "", "1.0", "9" * 25, "8388608", " 2 ", "'1'", "-0"]
                if use_edge_case
                else "1112340"
            )
        if field.header == "UserID":
            return self.pick([*USER_IDS, "ann  "])
        if field.header in ("EventID", "ConversionID"):
            return self.record_id(40 if field.header == "EventID" else 600) + self.pick(
                ["", "", "", " ", "'"]
            )
        if isinstance(field.kind, Time):
            return (
                self.pick(EDGE_CASE_TIMES) if use_edge_case else log_time(self.moment())
            )
        return (
            self.pick(
                EDGE_CASE_TEXTS if isinstance(field.kind, Text) else EDGE_CASE_NUMBERS
            )
            if use_edge_case
            else "1"
        )

    def file_text(self, feed: Feed, num_records: int) -> str:
        fields = self.rng.sample(feed.fields, len(feed.fields))
        extra_field = Field("Extra", "extra", Text(9))
        wider_schemas = [
            [*fields, extra_field],
            [extra_field, *fields],
            [*fields, fields[0]],
        ]
        fields = self.pick([fields, fields, *wider_schemas, fields, fields[1:]])
        header = ",".join(field.header for field in fields)
        lines = [self.pick(["", "\ufeff"]) + header]
        for _ in range(num_records):
            line = ",".join(map(self.value, fields))
            bad_lines = [
                "",
                header,
                line + ",",
                line.rpartition(",")[0],
                lines[-1].removeprefix("\ufeff"),
            ]
            lines.append(self.pick(bad_lines) if self.rng.random() < 0.15 else line)
        return "".join(line + self.pick(["\r\n", "\r\n", "\n"]) for line in lines)

    def feed_lines(self, feed: Feed) -> list[dict]:
        file_names = [
            f"MM_{feed.name}_{file_no}_24060{1 + file_no // 3}.csv"
            for file_no in range(1, 6)
        ]
        file_names += [
            f"_{feed.name} é+%41[*]:.csv",
            f"../{feed.name}_240614.csv",
            f"{feed.name}.txt",
            "Standard_Rich_690101.csv",
        ]
        rows = [
            row
            for name in file_names
            for row in make_line_rows(name, self.file_text(feed, 40))
        ]
        rows += make_line_rows(f"{feed.name}_header_only.csv", self.file_text(feed, 0))
        gap_file_rows = make_line_rows(
            f"{feed.name}_gaps.csv", self.file_text(feed, 10)
        )
        rows += [row | {"line_no": 7 * row["line_no"] - 20} for row in gap_file_rows]
        return self.rng.sample(rows, len(rows))

    def match_files(self) -> dict[str, str]:
        return {
            "MM_CLD_Match_AdvertisersMatchFile_1.csv": '\ufeff"AdvertiserID","Name"\r\n"1","One™"\r\n2,Two\r\n',
            "MM_CLD_Match_AdvertisersMatchfile_2.csv": "AdvertiserID,Name\n02,Two Words\n4,Four\n4,Vier\nx,X\n",
            "MM_CLD_Match_AdvertisersMatchFile_3.csv": 'AdvertiserID,AdvertiserName\n1,Lost\n2,"A, Inc"\n',
            "MM_CLD_Match_SitesMatchFile_0.csv": "Handled\n1\n",
            "MM_CLD_Match_SitesMatchFile_1.csv": "ID,SiteName,IDGenre\n1,Rejected,1\n\n",
            "MM_CLD_Match_SitesMatchFile_2.csv": "a,b,c\n"
            + "".join(
                f"{n},{self.pick(EDGE_CASE_TEXTS)},{n}\n" for n in EDGE_CASE_NUMBERS
            ),
            "MM_CLD_Match_SitesMatchFile_3.csv": "ID,SiteName\n1,Narrow,1\n",
            "MM_CLD_Match_CampaignsMatchFile_1.csv": "CampaignID\n1\n\n01\n1\n",
            "MM_CLD_Match_Odd `'é\\MatchFile.csv": ",a,A,batch,source_file,a.b `c`, ID\n1,2,3,4,5,6,7\n",
            "MM_CLD_Match_MatchFile.csv": "ID\n5\n",
            "MM_CLD_Match_AdsMatchFile.csv": "EntityID,AdName\n",
            "MM_CLD_Match_CityMatchFile.csv": "ID,CityName\n1,Skipped\n",
            "MM_CLD_Match_CityMatchfile.csv": "ID,CityName\n1,Loaded\n",
            "notes.txt": "no lookup\n",
        }

    def match_lines(self) -> list[dict]:
        return [
            row
            for name, text in self.match_files().items()
            for row in make_line_rows(name, text)
        ]

    def deliveries(self) -> list[dict]:
        def make_member(name: str, feed: Feed) -> tuple[str, str]:
            return name, self.file_text(feed, 25)

        valid_zip = make_zip([make_member("unreached_Standard.csv", STANDARD)])
        uncompressed_zip = make_zip(
            [make_member("before_damage.csv", RICH), ("damaged.csv", "checksummed")],
            zipfile.ZIP_STORED,
        )
        invalid_utf8 = (
            make_csv_text(RICH, {"PCP": "@"})
            .encode()
            .replace(b"@", b"\xff\xe2\x82")
            .removesuffix(b"\r\n")
        )
        files = {
            "A_Standard_240704.zip": make_zip(
                [
                    make_member("in/folder/a_Standard.csv", STANDARD),
                    ("in/", ""),
                    make_member("twice_Standard.csv", STANDARD),
                    make_member("other/twice_Standard.csv", STANDARD),
                    make_member("both_Standard.csv", STANDARD),
                    make_member("handled_Standard.csv", STANDARD),
                    make_member("unnamed.csv", STANDARD),
                    ("empty_Standard.csv", ""),
                ]
            ),
            "B_Standard é%20.csv.zip": make_zip(
                [
                    make_member("both_Standard.csv", STANDARD),
                    make_member("b_Standard", STANDARD),
                ]
            ),
            "_Conversion_230101.zip": make_zip(
                [
                    make_member("c1.csv", CONVERSION),
                    make_member("c2.csv", CONVERSION),
                    ("c.txt", "\n\n"),
                ]
            ),
            "Rich.zip": make_zip(
                [
                    make_member("r1.csv", RICH),
                    ("bytes.csv", invalid_utf8),
                    make_member("c2.csv", RICH),
                ],
                zipfile.ZIP_BZIP2,
            ),
            "MM_Match.zip": make_zip(self.match_files().items()),
            "nothing_Rich.zip": make_zip([]),
            "checksum_Rich.zip": uncompressed_zip.replace(
                b"checksummed", b"checksummeD"
            ),
            "cut_Standard.zip": valid_zip[:-30],
            "junk_Standard.zip": b"not an archive",
            "empty_Standard.zip": b"",
            **dict.fromkeys(["seen_Rich.zip", "latest_Standard.zip"], valid_zip),
            **dict.fromkeys(
                ["Rich_Standard.zip", "none.zip", "Standard.ZIP"], valid_zip
            ),
            "Test_Standard.zip": make_zip([make_member("t_Standard.csv", STANDARD)]),
            "A_Standard_240704.done": b"",
            "info": b"server notes",
        }
        return [make_delivery(name, content) for name, content in files.items()]


def _deduplicate_rows(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[column] for column in key_columns): row for row in rows}.values()
    )
