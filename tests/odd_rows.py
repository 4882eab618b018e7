"""Small input tables full of edge cases. All data is synthetic.

Values are drawn from small pools so that ties, zero divisors, decreasing counters, cycles and
unmatched keys are common. Any non-key field can be null, and rows can be duplicated.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)
from fleetscope.sources import schemas
from fleetscope.sources.schemas import (
    bigints,
    doubles,
    ints,
    build_schema,
    strings,
    timestamps,
)

BIGINT_MAX = 2**63 - 1

# The first two hostnames collide when truncated, as do the first two table names.
HOSTS = ["ledger-primary-1", "ledger-primary-2", "Ørsted 港"]
TABLES = [
    "A_VERY_LONG_TABLE_NAME_THAT_GOES_ON_1",
    "A_VERY_LONG_TABLE_NAME_THAT_GOES_ON_2",
    "RATE",
]
TIMES = [
    datetime(2025, 1, 10, 23, 59, 59, 999_999),
    datetime(2025, 1, 11),
    datetime(2025, 1, 31),
    datetime(2025, 1, 31, 0, 1),
    datetime(2025, 2, 1),
    datetime(2025, 2, 7, 23, 30),
    datetime(2025, 2, 8, 0, 30),
    datetime(2025, 3, 9, 1, 45),
    datetime(2025, 3, 9, 2, 30, 0, 5),
]
TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é" * 70,
    "🪁" * 310,
    "line\nPOLICY",
    "policy",
    "x | y",
]
COUNTS = [0, 0, 1, 2, 3, 5, 7, 60, 100, 300, 501, 4797, 10_000, 10**12]
STATUSES = ["B"] * 30 + ["S", "F", "N", "?"]


def _random_dump(rng: random.Random) -> str:
    def make_field() -> str:
        return rng.choice(
            [*map(str, range(12)), "0", "007", "x", "-1", "1" * 19, "9" * 18, "3\r"]
        )

    def make_data_line() -> str:
        separator = rng.choice([" ", "  ", "\t"])
        prefix = rng.choice(["0x1F"] * 9 + [" 0x1F", "0X1F", "0x"])
        return separator.join(
            [
                prefix,
                *(make_field() for _ in range(rng.choice([3, 4, 5, 6, 7, 7, 7, 8]))),
            ]
        )

    def make_worker_line() -> str:
        n_timings = rng.choice([4, 5])
        seconds = [
            rng.choice(["0.00", "1.25", "46.47"] * 9 + ["1.5", "***"])
            for _ in range(n_timings)
        ]
        sizes = [
            rng.choice(["0", "7", "473664"])
            for _ in range(rng.choice([2, 4, 2 * n_timings - 6]))
        ]
        return " ".join(
            [rng.choice(["000", "  012", "TOT", "1234"]), *seconds, *sizes, ""]
        )

    line_factories = [make_data_line, make_worker_line] * 5 + [
        lambda: rng.choice(["BM# x", "MC#", " BM#", ""])
    ]
    return "\n".join(rng.choice(line_factories)() for _ in range(rng.randrange(70)))


def _random_arguments_xml(rng: random.Random) -> str:
    values = {
        "index": ["1", "2", "-3", "x", "", "1.5", "99999999999"],
        "type": ["", "VARCHAR"],
        "data": ["", " padded ", "x&lt;y &amp; z", "null", "🪁\n"],
    }

    def make_argument() -> str:
        field_names = rng.sample(list(values), rng.randrange(4))
        inner_xml = "".join(
            f"<stmt_value_{n}>{rng.choice(values[n])}</stmt_value_{n}>"
            for n in field_names
        )
        return (
            f"<max_coord_stmt_exec_time_arg>{inner_xml}</max_coord_stmt_exec_time_arg>"
        )

    return _random_xml_document(rng, [make_argument() for _ in range(rng.randrange(4))])


def _random_details_xml(rng: random.Random) -> str:
    names = """stmt_exec_time total_act_wait_time total_section_proc_time pool_read_time other
        lock_wait_time lock_waits log_disk_wait_time log_disk_waits_total total_section_sorts
        total_section_sort_proc_time""".split()
    values = ["0", "0", "12", "96", str(BIGINT_MAX), "", "n/a", "1.5"]
    return _random_xml_document(
        rng, [f"<{n}>{rng.choice(values)}</{n}>" for n in rng.sample(names, 8)]
    )


def _random_xml_document(rng: random.Random, elements: Sequence[str]) -> str:
    """Return an XML document, occasionally truncated or given trailing content on purpose."""
    text = f'<root xmlns="urn:example">{"".join(elements)}</root>'
    return rng.choice(
        [text] * 6 + [text[: rng.randrange(len(text))], text + "x", text + text]
    )


def _random_audit_record(rng: random.Random) -> str:
    """Return a comma-delimited audit record, occasionally corrupted on purpose."""

    def make_quoted_field(*choices: str) -> str:
        value = rng.choice([None, "", *choices, *choices])
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    day = rng.choice(
        ["2025-03-09", "2024-02-29", "1999-12-31"] * 9 + ["2025-02-29", "2025-13-01"]
    )
    lob_spans = ("0.3", "2.0", "4.1", "5.0", "3.9", "1." + "9" * 18)
    fields = [
        f'"{day}-{rng.choice(["02"] * 30 + ["24"])}.30.{rng.choice(["59"] * 30 + ["60"])}.000123"',
        rng.choice(["1", "2", "3", "003", "9" * 18] * 9 + ["", "9" * 19, "-1"]),
        make_quoted_field("CONNECT", "COMMIT"),
        rng.choice(["", "0", "0", "100", "-204"] * 9 + ["+1", "1234567890"]),
        make_quoted_field("LEDGER", "SANDBOX"),
        make_quoted_field(" batch01 ", "MON7", "åsa"),
        make_quoted_field("APP.T", "f(x)"),
        make_quoted_field(
            'say "hi", then\r\nstop\n',
            "back\\",
            '"',
            ",",
            '\n"2',
            "SELECT\nFROM",
            "\0\uffff#",
        ),
        make_quoted_field(
            *(f"auditlobs.{span}/" for span in lob_spans), "auditlobs.0.3"
        ),
        *([make_quoted_field("cli", "probe")] if rng.random() < 0.7 else []),
    ]
    text = ",".join(fields)
    corrupted = [text[: rng.randrange(len(text))], text + ",,", text + "\n", ""]
    return rng.choice([text] * 25 + corrupted)


VALUE_POOLS_BY_TYPE = {
    LongType(): COUNTS,
    IntegerType(): [-1, 0, 1, 7],
    DoubleType(): [0.0, 0.49, 0.5, 2.5, 3.0, 1600.0, 1e9],
    StringType(): TEXTS,
    BinaryType(): [b"", b"\x00\x01"],
    TimestampNTZType(): TIMES,
}

CATEGORIES = [
    {
        "category_id": category_id,
        "category": name,
        "file_name": f"{name}.del",
        "contains_lobs": name != "audit",
        **{
            f"{layer}_table": f"{layer}_{name}"
            for layer in ("landing", "staged", "warehouse")
        },
        "text_filters": [{"description": None, "pattern": p} for p in patterns] or None,
        "sql_filters": [
            dict(zip(("sub_id", "active", "where_clause"), rule)) for rule in rules
        ],
        "staging": [
            {
                "suffix": "",
                "actor": "upper(trim(authid))",
                "outcome": None,
                "subject": "dbname",
            },
            {
                "suffix": "_111",
                "actor": "authid",
                "outcome": "'ok'",
                "subject": "appname || lob",
            },
        ],
    }
    for category_id, name, patterns, rules in [
        (
            7,
            "context",
            ['"probe"', None, "SELECT.*FROM", "f(x)"],
            [(1, True, "status = 100")],
        ),
        (
            2,
            "objmaint",
            ['^"[^"]*",[0-9]*,"COMMIT",0,', r"APP\.T.*cli"],
            [
                (10, True, "status >= 0 AND event_name = 'CONNECT'"),
                (2, True, "dbname = 'SANDBOX'"),
                (3, True, None),
                (4, False, "no such column"),
                (5, None, "true"),
            ],
        ),
        (4, "audit", [], []),
        (5, "unused", ["x"], []),
    ]
]

_ORDER_TABLES = {
    "nation": build_schema(ints("n_nationkey")),
    "customer": build_schema(
        bigints("c_custkey"), strings("c_name"), ints("c_nationkey")
    ),
    "orders": build_schema(bigints("o_orderkey o_custkey"), doubles("o_totalprice")),
    "part": build_schema(
        bigints("p_partkey"), strings("p_brand p_type"), ints("p_size")
    ),
    "supplier": build_schema(bigints("s_suppkey"), ints("s_nationkey")),
    "lineitem": build_schema(
        bigints("l_orderkey l_partkey l_suppkey"),
        ints("l_linenumber"),
        timestamps("l_shipdate"),
    ),
}

# Table name -> (key columns, number of rows to generate, whether to add duplicates).
_TABLE_SPECS = {
    "db_samples": (schemas.DB_SAMPLE_KEY, 90, True),
    "table_samples": (schemas.TABLE_SAMPLE_KEY, 1800, True),
    "stmt_samples": (schemas.STMT_SAMPLE_KEY, 2500, True),
    "monitor_events": (
        ["record_id", "hostname", "record_type", "event_timestamp"],
        900,
        True,
    ),
    "plan_operators": ([*schemas.PLAN_KEY, "operator_id"], 400, False),
    "catalog_tables": (schemas.CATALOG_TABLE_KEY, 90, False),
    "auth_grants": (schemas.AUTH_GRANTS.names[:5], 500, True),
    "diag_dumps": ([*schemas.POLL_KEY, "kind"], 350, False),
    "audit_policies": (schemas.AUDIT_POLICIES.names[:4], 110, False),
    "audit_records": (schemas.AUDIT_RECORD_KEY, 1500, True),
    "audit_runs": (schemas.RUN_KEY, 35, False),
    "lineitem": (["l_orderkey", "l_suppkey"], 600, True),
    "orders": (["o_orderkey"], 200, False),
    **{
        name: (_ORDER_TABLES[name].names[:1], 30, False)
        for name in ("nation", "customer", "part", "supplier")
    },
}
