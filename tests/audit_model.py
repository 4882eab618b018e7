"""A record-by-record, non-Spark reference implementation for verifying the audit load jobs."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime

import duckdb
import pyarrow as pa
from fleetscope.sources.schemas import AUDIT_RECORD_KEY, RUN_KEY


@dataclass
class ExpectedLoad:
    """Expected output of an uninterrupted load of all runs."""

    runs: dict[tuple, dict]
    categories: list[dict]
    landed: list[dict] = field(default_factory=list)
    published: list[dict] = field(default_factory=list)
    malformed: list[dict] = field(default_factory=list)
    counts: Counter = field(default_factory=Counter)
    rule_hits: Counter = field(default_factory=Counter)

    def ledger(self) -> Counter:
        steps = "input pruned rejected replaced loaded filtered published".split()
        file_keys = [
            (*run, c["category_id"]) for run in self.runs for c in self.categories
        ]
        return Counter(
            (*key, *(self.counts[key, step] for step in steps)) for key in file_keys
        )


def project_rows(rows: list[dict], columns: list[str]) -> Counter:
    """Return ``columns`` of ``rows`` as a multiset of tuples."""
    return Counter(tuple(row[name] for name in columns) for row in rows)


def split_records(content: bytes, start_pattern: bytes) -> Iterator[tuple[int, str]]:
    """Yield the byte offset and text of each record in a file.

    A line matching ``start_pattern`` always starts a new record, even after an unclosed quote.
    """
    start = 0
    for line_end in re.finditer(rb"\n|(?<=[^\n])\Z", content):
        record = content[start : line_end.start()]
        lookahead = content[line_end.end() :][:100]
        if (
            record.count(b'"') % 2 == 0
            or not lookahead
            or re.match(start_pattern, lookahead)
        ):
            yield start, record.decode()
            start = line_end.end()


def _parse_field(name: str, raw_value: str) -> object:
    if name in ("event_id", "status"):
        if not re.fullmatch(
            "[0-9]{1,18}" if name == "event_id" else "(-?[0-9]{1,9})?", raw_value
        ):
            raise ValueError(raw_value)
        return int(raw_value) if raw_value else None
    if name == "event_time":
        if len(raw_value) != 28:
            raise ValueError(raw_value)
        return datetime.strptime(raw_value, '"%Y-%m-%d-%H.%M.%S.%f"')
    value = raw_value[1:-1].replace('""', '"')
    if raw_value not in ("", '"' + value.replace('"', '""') + '"'):
        raise ValueError(raw_value)
    return value if raw_value else None


def _resolve_lob_locator(locator: str | None, lob_content: bytes | None) -> str | None:
    match = re.fullmatch(r"auditlobs\.([0-9]{1,18})\.([0-9]{1,18})/", locator or "")
    if match is None or lob_content is None:
        return None
    start, length = map(int, match.groups())
    return (
        lob_content[start:][:length].hex().upper()
        if start + length <= len(lob_content)
        else None
    )
