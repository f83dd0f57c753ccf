"""Generators for small edge-case test tables. All text, including the malformed input, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallymill.plans import meters, news
from tallymill.sources.tables import SCHEMAS, SLOT_COUNT

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

PLAIN_WORDS = (
    "the The of said year a to oil bank rate vote deal chip Space aerospace C++".split()
)
EDGE_CASE_WORDS = [
    *"U.S. x_1 42 café café É 日本 🚀 ￮ Kelvin it's #tag a,b <b> R&D 100%".split(),
    *['"', '""', '"quoted"', "\\", '\\"', "back\\\\", "mid\x03dle", "null", "NA"],
]
WORD_SEPARATORS = [
    *[" "] * 14,
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x0b",
    "\xa0",
    " ",
    "-",
    ", ",
]
EDGE_CASE_NUMBERS = [
    "?",
    "",
    " ? ",
    "ERR",
    "1,25",
    "1.2.3",
    "1d",
    "NaN",
    "Infinity",
    "0x1p3",
    "1e999",
]
EDGE_CASE_NUMBERS += [
    " 2.5 ",
    "+.5",
    "5.",
    "-0.25",
    "1e2",
    "\t1",
    "1 2",
    "e",
    "-",
    ".",
    "1e",
    "900",
]
EDGE_CASE_READING_DATES = [
    "31/2/2024",
    "29/2/2023",
    "29/2/2024",
    "01/02/2024",
    "2024-03-09",
    "1/1/24",
    " 9/3/2024",
]
EDGE_CASE_READING_TIMES = [
    "24:00:00",
    "23:59:60",
    "9:00:00",
    "12:61:00",
    "?",
    "",
    "02:30:00 ",
]
EDGE_CASE_DOCUMENT_DATES = [
    None,
    "",
    "MARCH 5, 2024",
    "Mar 5, 2024",
    "March 05, 2024",
    "February 30, 2024",
]
EDGE_CASE_DOCUMENT_DATES += [
    " March 5, 2024",
    "March 5, 2024\n",
    "2024-03-05",
    "May 1, 1969",
    "January 1, 1970",
]
TOPICS = [*["markets"] * 5, *["politics"] * 3, "Markets", "007", "a/b=c, é", None]

# Shortly before the spring DST transition in America/New_York, which skips an hour.
BEFORE_DST_TRANSITION = datetime(2024, 3, 9, 23, 30)


class RowGenerator(random.Random):
    """A seeded random generator of test rows."""

    def mostly(self, default, edge_cases: list, rate: float = 0.08):
        return self.choice(edge_cases) if self.random() < rate else default

    def word(self) -> str:
        rare_word = "".join(self.choices("bdklm", k=2)) + self.choice("aeiou")
        return self.mostly(
            self.mostly(rare_word, PLAIN_WORDS, 0.5), EDGE_CASE_WORDS, 0.15
        )

    def prose(self, max_words: int) -> str:
        tokens = (
            self.word() + self.choice(WORD_SEPARATORS)
            for _ in range(self.randint(1, max_words))
        )
        return (
            self.mostly("", WORD_SEPARATORS, 0.2)
            + "".join(tokens)[: self.choice([-1, None])]
        )

    def text(self, max_words: int) -> str | None:
        return self.mostly(
            self.prose(max_words), [None, "", " \x03\n", "12 34", "the the the"]
        )

    def bodies(self, count: int, max_words: int) -> list:
        bodies = [self.prose(max_words)]
        while len(bodies) < count:
            original = self.choice(bodies) or ""
            variants = [
                original,
                original.upper(),
                f"{original} {self.word()}",
                original[8:],
                bodies[0],
            ]
            bodies.append(self.mostly(self.text(max_words), variants, 0.5))
        return bodies

    def repeated(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 8)

    def readings(self, meter_id: int, count: int) -> list:
        rows, read_at = [], BEFORE_DST_TRANSITION
        for _ in range(count):
            read_at += timedelta(seconds=self.choice([0, 60, 60, 299, 300, 301]))
            date_str = self.mostly(
                f"{read_at.day}/{read_at.month}/{read_at.year}", EDGE_CASE_READING_DATES
            )
            measures = [
                self.mostly(f"{self.uniform(0, 9):.1f}", EDGE_CASE_NUMBERS, 0.05)
                for _ in range(7)
            ]
            measures[0] = self.mostly(measures[0], ["?", ""], 0.4)
            rows.append(
                (
                    meter_id,
                    date_str,
                    self.mostly(f"{read_at:%H:%M:%S}", EDGE_CASE_READING_TIMES),
                    *measures,
                )
            )
        return self.repeated(rows)

    def meter_readings(self) -> list:
        rows = self.readings(1, 400) + self.readings(-2, 100) + self.readings(2**40, 1)
        return [
            (meter_id, *(self.mostly(value, [None], 0.01) for value in values))
            for meter_id, *values in rows
        ]

    def files(self, header: str, generate_lines) -> list:
        line_endings = {"a.txt": "\n", "b c+d%20.txt": "\r\n", "é.txt": "\r\n"}
        files = [
            (
                name,
                eol.join([header, *generate_lines(), "", *generate_lines()])
                + self.choice(["", eol]),
            )
            for name, eol in line_endings.items()
        ]
        return [*files, ("header only.txt", header), ("header.txt", header + "\r\n")]

    def meter_files(self) -> list:
        header = ";".join(meters.FILE_COLUMNS)

        def generate_lines():
            for row in self.readings(7, 40):
                line = ";".join(map(str, row))
                malformed_lines = [
                    header,
                    "  ",
                    line[:20],
                    f"{line};",
                    f"{line};1",
                    f'"{line}',
                    f" {line}",
                ]
                yield self.mostly(
                    line, [*malformed_lines, f"#{line}", "9" * 19 + line], 0.2
                )

        return self.files(header, generate_lines)

    def articles(self) -> list:
        authors = ["Staff Desk", "staff desk", "Staff Desk ", 'A, "B"', "", None]
        rows = [
            (
                self.mostly(article_id, [1, 2]),
                self.text(12),
                body,
                self.text(20),
                self.choice(authors),
                self.mostly(
                    self.choice(["March 5, 2024", "April 30, 2023"]),
                    EDGE_CASE_DOCUMENT_DATES,
                    0.3,
                ),
            )
            for article_id, body in enumerate(self.bodies(86, 60))
        ]
        return self.repeated(rows)

    def topic_news(self) -> list:
        def generate_sentiment():
            return self.mostly(round(self.uniform(-1, 1), 3), [None, 0.0, 1e-05], 0.3)

        rows = []
        for headline in self.bodies(240, 16):
            published_at = BEFORE_DST_TRANSITION + timedelta(
                minutes=30 * self.randint(-300, 300)
            )
            edge_case_times = [
                None,
                datetime(2024, 3, 10, 2, 30),
                datetime(1969, 12, 31, 23, 59, 59, 5),
            ]
            rows.append(
                (
                    self.mostly(self.randint(-5, 120), [3], 0.3),
                    self.text(8),
                    headline,
                    self.choice(
                        ["Wire 1", "Wire 2", "Post", "post", " Post", "", "24", None]
                    ),
                    self.choice(TOPICS),
                    self.mostly(published_at, edge_case_times),
                    generate_sentiment(),
                    generate_sentiment(),
                    datetime(2024, self.choice([1, 2, 4]), 1)
                    - self.choice([0, 1]) * timedelta(0, 0, 1),
                )
            )
        return self.repeated(rows)

    def news_files(self) -> list:
        def format_csv_field(value) -> str:
            if isinstance(value, str):
                return '"' + value.replace('"', '""') + '"'
            return (
                ""
                if value is None
                else self.mostly(str(value), ["NA", '"7"', " 1", "1E-2"])
            )

        def generate_lines():
            for row in self.sample(self.topic_news(), 25):
                fields = [format_csv_field(value) for value in row]
                yield ",".join(fields[: self.mostly(8, [2, 7, 9], 0.15)])

        return self.files(",".join(news.FILE_COLUMNS), generate_lines)

    def popularity(self) -> list:
        rows = []
        for _ in range(160):
            start_slot, growth_rate = self.mostly(0, [2, 30, 200], 0.4), self.choice(
                [0, 0.1, 0.5, 1, 7.3]
            )
            slots = [
                float(int((n - start_slot) * growth_rate)) if n >= start_slot else -1.0
                for n in range(SLOT_COUNT)
            ]
            slots[self.choice([0, 16, 17, 80, -1])] = self.choice([None, 0.0, 100.0])
            platform = self.mostly(
                self.choice(["friends", "circles", "careers"]), ["Friends", "01"]
            )
            rows.append(
                (self.randint(-8, 25), platform, self.choice(TOPICS[:-1]), *slots)
            )
        return self.repeated(rows)

    def wire_documents(self) -> list:
        ids = self.sample([*range(-70, 200), 2**40], 120)
        return [
            (
                new_id,
                self.mostly(7, [None]),
                self.mostly("TRAIN", ["TEST", None]),
                self.text(5),
                body,
            )
            for new_id, body in zip(ids, RowGenerator(0).bodies(len(ids), 30))
        ]

    def record(self, body: str | None) -> bytes:
        def escape_markup(text: str | None) -> str:
            return (text or "").replace("&", "&amp;").replace("<", "&lt;")

        id_attribute = self.mostly(
            f'NEWID="{self.randint(150, 260)}"', ["", 'NEWID="n/a"', 'newid=""']
        )
        attributes = [
            'ALTSPLIT="X"',
            self.mostly('SPLIT="TEST"', ["", 'Split=""']),
            'OLDID="5"',
        ]
        self.shuffle(attributes := [*attributes, id_attribute])
        title = f"<TITLE>{escape_markup(self.text(5))}</TITLE>"
        edge_case_titles = [
            "",
            title * 2,
            "<title>&amp;lt; &#2;&quot;<EM>x</EM>�\x01b</title>",
        ]
        body_element = self.mostly(
            f"<BODY>{escape_markup(body)}&#3;</BODY>",
            ["", f"<body>{escape_markup(body)}"],
            0.2,
        )
        tag = self.mostly("REC", ["rec"], 0.3)
        content = f"<RECAP>r</RECAP><TEXT>{self.mostly(title, edge_case_titles, 0.3)}{body_element}</TEXT>"
        record = f"<{tag} {' '.join(attributes)}>\n{content}\n</{tag}>\n".encode()
        offset = self.randrange(len(record))
        return (
            record[:offset]
            + self.mostly(b"", [b"\xff", b"\xe2\x82", b"\xed\xa0\x80"], 0.3)
            + record[offset:]
        )

    def archive_files(self) -> list:
        records = [self.record(body) for body in RowGenerator(0).bodies(90, 30)]
        return [
            ("a.sgm", b"<!DOCTYPE wire>\n" + b"".join(records[:40])),
            ("b+c d.sgm", b"".join(records[40:80])),
            (
                "cut.sgm",
                b"".join(records[80:]) + b'<REC NEWID="1"><BODY>cut off in the mid',
            ),
            ("empty.sgm", b""),
        ]

    def saved_searches(self) -> list:
        edge_cases = [
            None,
            [],
            [None],
            ["the", None],
            ["of", "of"],
            ["THE"],
            [""],
            ["the of"],
        ]
        return list(
            enumerate(
                edge_cases + [self.sample(PLAIN_WORDS, n % 3 + 1) for n in range(9)]
            )
        )

    def hash_params(self) -> list:
        indices = self.sample(range(100), 100)
        return [
            (index, self.randint(1, 999_999), self.randint(0, 999_999))
            for index in indices
        ]


def write_table(folder: Path, table_name: str, rows: list) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, f"{folder}/{table_name}.parquet")


def write_edge_case_tables(folder: Path, seed: int = 1) -> None:
    """Write an edge-case version of every table."""
    for table_name in SCHEMAS:
        write_table(folder, table_name, getattr(RowGenerator(seed), table_name)())
