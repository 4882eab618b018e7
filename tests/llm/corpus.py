"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """row row_key keeper key digest item ids start length offset shard part block n score
    statistics label kept host n_words position findings class_id held_out quality""".split()
_SYLLABLES = "an ble ed en er ha ing ly on ou re sh st th tion ü é ño".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` words in sentences and lines. Different seeds rarely share a 5-gram."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "".join(
        w + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0] for w in words
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "x",
    "four words and no",
    "four  words\nand no ",
    "it's  we'll   I'D\n\n  indented \n trailing   ",
    "no\u00a0break \u0085 next\u2003 em\u3000 wide \x1c\x1f sep \x00 nul\u2028 line",
    "é è ñ ß ΟΔΟΣ İı e\u0301 \u0301x 東京 は 晴れ 🙂 👩\u200d🔬 \ufdd0 \uffff ▁ a▁b",
    "a <|endoftext|> b  <|startoftext|><s> </s> <0x41> <unk>",
    "12345 67.89 1,000 ３ ½ ####### ...!!! a-b_c",
    "a" * 5000,
    "ab" * 3000 + " " * 700 + "the" * 999,
    "one two three four five six\n" * 40,
    generate_text(1, 300),
    generate_text(1, 300),
    generate_text(2, 60_000),
]
# Unsorted IDs and int64 boundary values. EDGE_CASE_ROWS adds null and duplicate IDs.
UNIQUE_ROWS = [
    *((1000 - 7 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    (-(2**63), generate_text(3, 30)),
    (2**63 - 1, generate_text(4, 30)),
]
EDGE_CASE_ROWS = [
    *UNIQUE_ROWS,
    (None, generate_text(5, 40)),
    (None, None),
    (5, generate_text(6, 40)),
    (5, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (6, generate_text(8, 40)),
]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` rows, adding ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        "lang": lit(None).cast("string"),
        "n_chars": length("text").cast("long"),
    }
    docs = spark.createDataFrame(table).repartition(partitions)
    return docs.withColumns(
        {**extra_columns, **{name: lit("other") for name in CONFLICTING_COLUMNS}}
    )
