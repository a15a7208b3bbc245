"""Generate a small landing directory in which nearly every row is an edge case.

All data is synthetic, including the contact details and the deliberately malformed text.
Values are sampled from short lists so that ties, duplicates and nulls occur in every combination.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeload.functions.text import BYTE_ORDER_MARK
from lakeload.schemas import ATTRIBUTE_COLUMNS, CUSTOMER_COLUMNS, LANDING_TABLE_SCHEMAS

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " padded ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "\\N",
    "null",
    "#first",
    "two\nlines",
    "dos\r\nline",
    "lone\rreturn",
    "ends\n",
    "tab\there",
    "crème 棚 🙂",
    '{"a":1}',
    "[1]",
]
FOLDER_NAMES = [
    None,
    "",
    "Phones",
    "phones",
    "Phones ",
    "Audio/Video",
    "2025",
    "0042",
    "Home",
    "Home_Textiles",
    "100% = {a}*?[b]",
    "a%2Fb",
    "..",
    "__HIVE_DEFAULT_PARTITION__",
    "x._COPYING_",
    "Bücher 本",
    "long " * 80,
]
CATEGORIES = [*FOLDER_NAMES, *["Phones"] * 12, *["Home"] * 6]
IDS = [
    None,
    "",
    "p1",
    "P1",
    " p1",
    "p10",
    "p2",
    "p3",
    "p7",
    "é3",
    "￮",
    "🙂",
    *["hot"] * 6,
]
TIMES = [
    None,
    "",
    "soon",
    "2025-02-30 00:00:00",
    "2025-02-03T10:00:00",
    "2025-2-3 10:00:00",
    "2025-02-03 10:00:00\n",
    "2025-02-03 24:00:00",
    "1500-03-01 00:00:00",
    "2025-02-24 00:00:00",
    "2025-02-24 00:00:01",
    # This hour does not exist in time zones that start daylight saving time on this date.
    "2025-03-09 02:30:00",
    *[
        f"2025-02-{day:02d} {hour:02d}:00:00"
        for day in (3, 4, 23)
        for hour in (0, 9, 10, 23)
    ]
    * 2,
]
NUMBERS = [None, 0, -5, 1, 7, 7, 70, 71, 700, 2**53 + 1]
FLAGS = [None, False, True]
STAR_RATINGS = [
    None,
    "",
    "1",
    "4",
    "4.0",
    "4.5",
    " 3 ",
    "5.5",
    "0",
    "10",
    "3 stars",
    "4.",
    "4\n",
    "٤",
]
SPECS = [
    *TEXTS,
    "[]",
    " [ null ] ",
    '["a: b"," c :d: e ",null,"","bare",":","a: b"]',
    '["caf\\u00e9: \\"x\\""]',
    '["a",1]',
    '["a",["b"]]',
    '["a"] and more',
    '["a",]',
    "['a']",
    '["cut',
]
NAMES = [
    None,
    "",
    " ",
    "a",
    "ab",
    "Ann Lee",
    "ann lee ",
    "An Le",
    "Anne Lee",
    "Änn Lée",
    "Lee, Ann",
    "🙂nn Lee",
]
CUSTOMER_VALUES = {
    "customer_id": [
        None,
        "",
        "7",
        " 7",
        "007",
        "+8",
        "-9",
        "7.0",
        "N/A",
        str(2**31),
        str(2**63),
        *"123456",
        *"0" * 8,
    ],
    "customer_name": NAMES,
    "mobile_number": [
        *[None] * 30,
        "",
        "12345",
        "+999 100-0001",
        "9991000001",
        "+999 100-0002",
        "unknown",
    ],
    "email": [
        *[None] * 30,
        "",
        "none",
        "A@mail.example",
        " a@mail.example",
        "b@mail.example",
    ],
    "address": TEXTS,
    "zip_code": [None, "", "01234", "01234", "01234", "1234"],
    "age": [None, "", "40", "40", " 41 ", "-1", "4.5", "forty", "40\n", str(2**31)],
}
MALFORMED_LINES = [
    "",
    " \t\r",
    "null",
    "17",
    "upstream timed out",
    "{}",
    '{"products":null}',
    '{"products":[]}',
    '{"products":[null]}',
    '{"products":{}}',
    '{"products":""}',
    '{"products":"[]"}',
    '{"products":[1,{"id":"p2","Late":true}]}',
    '{"products":[[]]}',
    '{"products":["{\\"id\\":\\"p2\\"}"]}',
    '{"Products":[{"id":"p2"}]}',
    '[{"products":[{"id":"p2"}]}]',
    '{"products":[{"id":"p2"}]} trailing',
    '{"products":[{"id":"p2"}]}{"products":[]}',
    '{"products":[{"id":"p2"}]},{"products":[]}',
    '{"products":[{"id":"p2"}]}]}',
    '{"products":[{"id":"p2"},]}',
    '{"products":[{"id":"p2"',
    "{'products':[]}",
    '{"products":[{"id":"p2","rating":NaN}]}',
    '{"products":[{"id":"p2","price":01}]}',
    ' {"products":[{"id":"p2","category":"Home","rating":4,"price":-0}],"extra":[{}]}\r',
]
EDGE_CASE_FIELDS = [
    {"price": "7"},
    {"price": 7.0},
    {"price": 2**63},
    {"price": ""},
    {"rating": "NaN"},
    {"popular": "true"},
    {"isCategoryValid": 1},
    {"imgs": "one.jpg"},
    {"imgs": [1, {"a": None}]},
    {"reviews": {}},
    {"reviews": ["good"]},
    {"reviews": [{"rating": 4, "content": ["a", 1.5], "name": True}]},
    {"specs": ["a: b", None, {"c": "é"}]},
    {"id": 12, "title": False},
    {"PRICE": "high", "brand": 3},
    {"Finish": "matt", "finish": 1},
    {"Finish": 2.5, "WarrantyMonths": 24},
    {"WarrantyMonths": "two years"},
    {"Pack": {"kg": 2, "units": 3, "box": "s"}},
    {"Pack": {}},
    {"Pack": {"units": 1.5}},
    {"Returnable": True},
    {"a.b `c`": 1, "": 2, "pos": 3, "Colour": "red", "colour": [1]},
]
METADATA = [
    '{"Phones": {"filters": {"Brand": 1, "RAM": null}, "more": {"Brand": []}, "shelf": "{\\"Genre\\": 1}"},'
    ' "Home": {}, "2025": {"list": [{"Type": 1}], "deep": {"Screen": {"DisplaySize": 1}}}, "phones": 3}',
    "[1, 2]",
    '{"Phones": {"filters": {"Brand": 1, "Type": 1}}, "Garden": {"filters": {"For": 1}}} trailing',
    json.dumps({name: {"filters": {"Type": 1}} for name in FOLDER_NAMES[5:]}),
    '\n{"Phones": {"filters": {"brand": 1, "For": 1, "price": 1, "": 1}}, "": {"a": {"RAM": 1}},'
    ' "Home": {"f": {"Genre": {}, "imgs": 1, "id": 1}}, "Phones ": null, "Audio/Video": "{}"}\n',
]
BATCH_NUMBERS = [-1, 1, 3, 10]


class EdgeCaseRowGenerator:
    """Generate random edge-case rows for each landing table."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def some(self, element_factory, max_length: int) -> list | None:
        """Return None or a list of up to `max_length` elements, some of which may be None."""
        if self.random.random() < 0.1:
            return None
        return [
            None if self.random.random() < 0.05 else element_factory()
            for _ in range(self.random.randint(0, max_length))
        ]

    def ids(self, count: int) -> list[int]:
        """Return shuffled unique IDs, including negative values and one that exceeds 32 bits."""
        return self.random.sample([*range(-3, count - 4), 2**40], count)

    def arrival(self) -> datetime:
        start = self.pick(
            [datetime(2025, 2, 4), datetime(2025, 2, 23, 22), datetime(2025, 3, 9)]
        )
        return start + timedelta(
            minutes=30 * self.random.randrange(20), microseconds=self.pick([0, 0, 1])
        )

    def review(self) -> dict:
        short_texts = [None, "", "a"]
        choices = {
            "content": TEXTS,
            "name": short_texts,
            "rating": STAR_RATINGS,
            "title": short_texts,
        }
        return {name: self.pick(values) for name, values in choices.items()}

    def product(self) -> dict:
        return {
            "category": self.pick(CATEGORIES),
            "id": (
                self.pick(IDS)
                if self.random.random() < 0.7
                else f"n{self.random.randrange(400)}"
            ),
            "ProcessedTimestamp": self.pick(TIMES),
            "title": self.pick(TEXTS),
            "specs": self.pick(SPECS),
            "price": self.pick(NUMBERS),
            "inStock": self.pick(NUMBERS),
            "eta": self.pick([None, 3]),
            "rating": self.pick([None, 4.5, 0.1 + 0.2, 1e300]),
            "popular": self.pick(FLAGS),
            "isCategoryValid": self.pick([*FLAGS, *[True] * 8]),
            **{name: self.pick([None, "", "x"]) for name in ATTRIBUTE_COLUMNS},
            "imgs": self.some(
                lambda: self.pick(["", *(f"{n}.jpg" for n in range(900))]), 2
            ),
            "reviews": self.some(self.review, 3),
        }

    def customer(self) -> dict:
        return {name: self.pick(values) for name, values in CUSTOMER_VALUES.items()}

    def csv_body(self, records: list[list[str | None]]) -> str:
        """Serialize records as CSV with mixed line endings, optional quotes, blank lines and missing or extra fields."""

        def format_field(value: str | None) -> str:
            needs_quotes = (
                any(char in (value or "") for char in ',"\r\n')
                or self.random.random() < 0.2
            )
            return (
                '"' + (value or "").replace('"', '""') + '"'
                if needs_quotes
                else value or ""
            )

        body = self.pick(["", "", "\n"])
        for record in records:
            fields = self.pick(
                [*[record] * 8, record[:1], record[:3], [*record, "surplus"]]
            )
            body += ",".join(map(format_field, fields)) + self.pick(
                ["\n", "\r\n", "\r\n", "\r\n\r\n"]
            )
        return self.pick([body, body.rstrip("\r\n")])

    def json_line(self) -> str:
        def generate_sparse_product() -> dict:
            fields = {
                name: value
                for name, value in self.product().items()
                if value is not None or self.pick(FLAGS)
            }
            return fields | (
                self.pick(EDGE_CASE_FIELDS) if self.random.random() < 0.4 else {}
            )

        return json.dumps(
            {"products": self.some(generate_sparse_product, 3)},
            separators=(",", ":"),
            ensure_ascii=False,
        )

    def product_feed(self) -> list[dict]:
        product_arrays = [self.some(self.product, 8) for _ in range(220)]
        return [
            {
                "envelope_id": envelope_id,
                "batch_no": self.pick(BATCH_NUMBERS),
                "sender": self.pick([None, "", "a", "A", "b", "c"]),
                "arrived_at": self.arrival(),
                "products": products,
            }
            for envelope_id, products in zip(
                self.ids(240), [*product_arrays, *product_arrays[:20]]
            )
        ] + [
            {
                "envelope_id": 10**6,
                "batch_no": 5,
                "arrived_at": self.arrival(),
                "products": [],
            }
        ]

    def product_lines(self) -> list[dict]:
        bodies = [*MALFORMED_LINES, *(self.json_line() for _ in range(300))]
        return [
            {"line_id": line_id, "batch_no": self.pick(BATCH_NUMBERS), "body": body}
            for line_id, body in zip(self.ids(len(bodies)), bodies)
        ] + [
            {"line_id": 10**6, "batch_no": -7, "body": "nothing readable in this batch"}
        ]

    def product_docs(self) -> list[dict]:
        sources = [
            None,
            {},
            {"shop": "", "contact": None},
            {"shop": "a", "contact": {"email": "a@shop.example"}},
        ]
        exports = [None, {"created": "today", "page": {"number": 1, "total": None}}]
        bodies = [
            json.dumps(
                {
                    "source": self.pick(sources),
                    "export": self.pick(exports),
                    "products": self.some(self.product, 2),
                },
                indent=2,
            ).replace("\n", self.pick(["\n", "\r\n"]))
            for _ in range(12)
        ]
        bodies += ["", "{}", bodies[0][:-3]]
        return [
            {"doc_id": n, "file_path": f"a/b {n % 2}/{n}.json", "body": body}
            for n, body in enumerate(bodies)
        ]

    def category_metadata(self) -> list[dict]:
        return [
            {"file_name": f"categories_{n}.json", "body": body}
            for n, body in enumerate(METADATA)
        ]

    def stored_products(self) -> list[dict]:
        rows = [
            {name.lower(): value for name, value in self.product().items()}
            for _ in range(100)
        ]
        return [
            {
                **row,
                "row_id": row_id,
                "category": "Retired" if row["category"] is None else row["category"],
            }
            for row_id, row in zip(self.ids(110), [*rows, *rows[:10]])
        ]

    def customer_drops(self) -> list[dict]:
        rows = [self.customer() for _ in range(40)]
        return [
            {
                "row_id": row_id,
                "batch_no": self.pick(BATCH_NUMBERS),
                "arrived_at": self.arrival(),
                **self.pick(rows),
            }
            for row_id in self.ids(90)
        ]

    def customer_files(self) -> list[dict]:
        def generate_body() -> str:
            records = [
                list(self.customer().values()) for _ in range(self.random.randrange(6))
            ]
            return self.pick(["", "", BYTE_ORDER_MARK]) + self.csv_body(
                [list(CUSTOMER_COLUMNS), *records]
            )

        bodies = [generate_body() for _ in range(20)]
        bodies += [*bodies[:3], "", "", BYTE_ORDER_MARK, "\r\n", "id,name\n1,a\n \n"]
        file_names = [
            "same.csv",
            "",
            "../up.csv",
            "_hidden",
            ".hidden.csv",
            "sp ace%41*.CSV",
            "é" * 300,
        ]
        files = [
            {"file_id": file_id, "batch_no": self.pick(BATCH_NUMBERS[1:]), "body": text}
            for file_id, text in zip(self.ids(len(bodies)), bodies)
        ] + [
            {"file_id": 10**6 + n, "batch_no": n, "body": "header,only\n"}
            for n in (-1, 2)
        ]
        return [
            {**file, "file_name": self.pick(file_names), "arrived_at": self.arrival()}
            for file in files
        ]

    def stored_customers(self) -> list[dict]:
        dates = [datetime(2025, 3, 1), datetime(2025, 3, 7, 23, 59, 59, 999999)]
        return [
            {"row_id": row_id, "effective_date": self.pick(dates), **self.customer()}
            for row_id in self.ids(20)
        ]

    def headerless_files(self) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "batch_no": self.pick(BATCH_NUMBERS),
                "file_path": "same/path.csv",
                "body": self.csv_body(
                    [
                        self.random.choices(TEXTS, k=5)
                        for _ in range(self.random.randrange(6))
                    ]
                ),
            }
            for file_id in self.ids(25)
        ]

    def flights(self) -> list[dict]:
        dates = [
            None,
            date(1500, 1, 1),
            date(2024, 12, 31),
            date(2025, 1, 1),
            date(2025, 1, 31),
            date(2025, 2, 1),
        ]
        rows = [
            {
                "flight_date": self.pick(dates),
                "flight_no": self.pick(NUMBERS),
                "origin": self.pick([None, "", "AAA"]),
                "dep_delay": self.pick([None, 1.5, float("nan"), float("inf")]),
                "cancelled": self.pick(FLAGS),
                "remark": self.pick(TEXTS),
            }
            for _ in range(30)
        ]
        return [{}, {}, *self.random.choices(rows, k=80)]

    def reviewer_ratings(self) -> list[dict]:
        # Use a separate RNG so that the rows generated for the other tables are unaffected.
        pick = random.Random(0).choice
        return [
            {
                "rating_id": n,
                "reviewer_id": pick([None, *range(12)]),
                "product_id": pick(
                    [None, "", " p1 ", *(f"p{number}" for number in range(30))]
                ),
                "category": pick([None, "Phones", "phones", "Home"]),
                "brand": pick([None, "", "Acme"]),
                "stars": pick([None, -1, 0, 1, 3, 5, 10]),
            }
            for n in range(150)
        ]

    def music(self) -> list[dict]:
        audio = [
            None,
            {},
            {"length_s": 3, "coding": {}},
            {"coding": {"codec": "", "kbps": 2**53 + 1}},
        ]
        return [
            {
                "artist": self.pick(TEXTS[1:]),
                "songtitle": f"song {n}",
                "albumtitle": title,
                "genre": self.pick(TEXTS),
                "awards": self.pick(NUMBERS),
                "tags": self.some(lambda: self.pick(TEXTS), 3),
                "details": self.pick(
                    [
                        None,
                        {},
                        {"released": 1999, "imprint": "", "audio": self.pick(audio)},
                    ]
                ),
            }
            for n, title in enumerate(
                [*FOLDER_NAMES, *FOLDER_NAMES[:5], *TEXTS, "nul\0byte"]
            )
        ]


def write_table(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write `rows` to a Parquet file using the landing schema for `table_name`. Missing fields become null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(LANDING_TABLE_SCHEMAS[table_name])),
        path,
    )


def write_edge_case_landing(landing_dir: Path, seed: int = 1) -> str:
    generator = EdgeCaseRowGenerator(seed)
    for table_name in LANDING_TABLE_SCHEMAS:
        write_table(
            landing_dir / f"{table_name}.parquet",
            table_name,
            getattr(generator, table_name)(),
        )
    return str(landing_dir)


def write_empty_landing(landing_dir: Path) -> str:
    for table_name in LANDING_TABLE_SCHEMAS:
        write_table(landing_dir / f"{table_name}.parquet", table_name, [])
    return str(landing_dir)
