"""Per-worker metrics parsed from backup logs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
)

from fleetscope.diagnostics.dumps import FIELD_SEPARATOR, extract_line_matches
from fleetscope.functions.arithmetic import percent, decimal_sum
from fleetscope.sources.schemas import POLL_KEY


class _FieldFormat(NamedTuple):
    pattern: str
    data_type: str


_NUMBER = _FieldFormat(r"\d{3}", "int")
_SECONDS = _FieldFormat(r"\d{1,15}\.\d\d", "decimal(31,2)")
_COUNT = _FieldFormat(r"\d{1,15}", "bigint")

_METRIC_FORMATS = {
    "worker_no": _NUMBER,
    "total_s": _SECONDS,
    "io_s": _SECONDS,
    "compr_s": _SECONDS,
    "msgq_s": _SECONDS,
    "waitq_s": _SECONDS,
    "buffers": _COUNT,
    "kbytes": _COUNT,
    "compr_kbytes": _COUNT,
}


class _Section(NamedTuple):
    role: str
    heading: str
    figures: list[str]
    unlabelled_counts: int


_SECTIONS = (
    _Section("reader", "BM#", list(_METRIC_FORMATS), 1),
    _Section(
        "writer",
        "MC#",
        [name for name in _METRIC_FORMATS if not name.startswith("compr_")],
        0,
    ),
)


def worker_statistics(dumps: DataFrame) -> DataFrame:
    """Return one row per reader and writer of each backup, with idle time and data percentages.

    A reader handles a whole tablespace, so an oversized tablespace shows up as skew: one reader
    processes most of the data while the others idle. Each log is one row, so there is no shuffle.
    """
    heading_pattern = "|".join(section.heading for section in _SECTIONS)
    role_kbytes = aggregate(
        "workers", decimal_sum(lit(0)), lambda acc, worker: acc + worker.kbytes
    )
    return (
        dumps.filter(col("kind") == "backup")
        .select(*POLL_KEY, split("body", f"(?md)^(?={heading_pattern})").alias("parts"))
        .select(
            *POLL_KEY,
            inline(array(*(_parse_workers(col("parts"), s) for s in _SECTIONS))),
        )
        .withColumn("role_kbytes", role_kbytes)
        .select(*POLL_KEY, "worker_role", "role_kbytes", inline("workers"))
        .withColumn(
            "idle_pct", percent(col("waitq_s") * 100, decimal_sum(col("total_s") * 100))
        )
        .withColumn("kbytes_pct", percent("kbytes", "role_kbytes"))
        .drop("role_kbytes")
    )


def _parse_workers(log_sections: Column, section: _Section) -> Column:
    """Parse the worker lines from every log section that starts with ``section.heading``."""
    patterns = [_METRIC_FORMATS[name].pattern for name in section.figures]
    patterns += [_COUNT.pattern] * section.unlabelled_counts
    section_text = array_join(
        F.filter(log_sections, lambda text: text.startswith(section.heading)), "\n"
    )
    lines = extract_line_matches(
        section_text, rf"[ \t]*+{FIELD_SEPARATOR.join(patterns)}[ \t]*+$"
    )

    def to_worker_struct(values: Column) -> Column:
        metrics = {
            name: values[position] for position, name in enumerate(section.figures)
        }
        return struct(
            *(
                lit(metrics.get(name)).cast(field_format.data_type).alias(name)
                for name, field_format in _METRIC_FORMATS.items()
            )
        )

    worker_values = transform(
        lines, lambda line: regexp_extract_all(line, lit(r"[\d.]+"), 0)
    )
    return struct(
        lit(section.role).alias("worker_role"),
        transform(worker_values, to_worker_struct).alias("workers"),
    )
