"""Quality rules for documents and for the hosts they come from, in built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_parse_url,
    var_pop,
    when,
    xxhash64,
)

from fleetscope.functions.columns import is_true
from fleetscope.llm.blocks import sanitized_text
from fleetscope.operators.joins import broadcast_if_small, lookup_join
from fleetscope.session import checkpoint

# A character of a word, and the symbols that are rare in prose.
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# The fitted prior counts as at least and at most so many documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """The limits. The first two are the base rules; the next two only count against a host."""

    min_words: int = 10
    max_repeat_pct: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_line_pct: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta distribution of failure rates, as if ``weight`` documents had failed at ``mean``."""

    mean: float
    weight: float

    def shrink(self, failures: Column, documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (failures + self.mean * self.weight) / (documents + self.weight)


def evaluate_documents(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the measures and the verdict for every row of ``docs``.

    ``base_failed`` marks a text with too few words, or too many in repeated windows of five; a
    null or empty text has no words. ``host_failure_rate`` is the share of the host's documents
    that break any rule, shrunk toward that of all hosts, so a few bad pages do not condemn a
    small host. A document is ``kept`` if it passes the base rules and that rate is acceptable.

    The column ``host`` holds a name or a URL; case and a leading "www." do not matter. Rows
    without a host are judged by the base rules alone. Repeated rows all count.
    """
    return _evaluate_rules(docs, host, rules).drop("row_key")


def filter_by_rules(
    docs: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    rejected = checkpoint(
        _evaluate_rules(docs, host, rules).filter(~col("kept")).select("row_key")
    )
    keyed = docs.select(_row_key(host).alias("row_key"), struct("*").alias("row"))
    return keyed.join(broadcast_if_small(rejected), "row_key", "left_anti").select(
        "row.*"
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to the ``failures`` and ``documents`` of hosts, by its moments.

    The rates of hosts differ by chance and because the hosts do. The part of their variance
    that chance cannot explain sets the prior's weight: the more alike hosts are, the heavier.
    """
    rate = col("failures") / col("documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents"))).first()
    mean, variance, chance = (moment or 0.0 for moment in moments)
    spread, (lightest, heaviest) = mean * (1 - mean), _PRIOR_WEIGHTS
    excess = variance - spread * chance
    weight = spread * (1 - chance) / excess - 1 if excess > 1e-12 else heaviest
    return BetaPrior(mean, min(max(weight, lightest), heaviest))


def extract_domain(host: Column) -> Column:
    """Return the lower-case host name of a URL, or the value itself if it is no URL."""
    name = lower(coalesce(try_parse_url(host, lit("HOST")), host))
    return nullif(regexp_replace(name, r"^www\.", ""), lit(""))


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts on which the rules rest, over the whole text."""

    def measures(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    return _let(
        all_words,
        lambda words: _let(worded_lines, lambda lines: measures(words, lines)),
    )


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityThresholds) -> DataFrame:
    measured = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        extract_domain(col(host).cast("string")).alias("host"),
        _row_key(host).alias("row_key"),
        inline(array(compute_text_metrics(sanitized_text()))),
    )
    words = col("n_words")
    repeats_itself = 100 * col("n_repeat_words") > rules.max_repeat_pct * words
    measured = checkpoint(measured).withColumn(
        "base_failed", (words < rules.min_words) | repeats_itself
    )
    failed = (
        col("base_failed")
        | (100 * col("n_symbols") > rules.max_symbols_per_100_words * words)
        | (100 * col("n_dup_lines") > rules.max_dup_line_pct * col("n_lines"))
    )
    hosts = checkpoint(
        measured.filter(col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), count_if(failed).alias("failures"))
    )
    rate = fit_prior(hosts).shrink(col("failures"), col("documents"))
    rates = broadcast_if_small(hosts.select("host", rate.alias("host_failure_rate")))
    bad_host = is_true(col("host_failure_rate") > rules.max_host_failure_rate)
    kept = (~col("base_failed") & ~bad_host).alias("kept")
    return lookup_join(measured, rates, ["host"], "left").select(
        "doc_id",
        *_METRIC_COLUMNS,
        "base_failed",
        kept,
        "host",
        "host_failure_rate",
        "row_key",
    )


def _row_key(host: str) -> Column:
    """Return the id with a hash of all that the verdict depends on, for ids that repeat."""
    content = xxhash64(sanitized_text(), col(host).cast("string"))
    return struct(col("doc_id").cast("long").alias("doc_id"), content.alias("content"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, whose lambdas would otherwise do so per element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once, in O(n log n)."""

    def window_at(start: Column) -> Column:
        return concat_ws(" ", *(words[start + step] for step in range(WINDOW_WORDS)))

    def covered(windows: Column) -> Column:
        numbered = transform(
            windows, lambda text, at: struct(text.alias("w"), at.alias("at"))
        )
        starts = sort_array(_let(sort_array(numbered), _duplicate_window_starts))
        has_repeats = size(array_distinct(windows)) < size(windows)
        return when(has_repeats, _let(starts, _count_covered_words)).otherwise(0)

    all_windows = transform(sequence(lit(0), size(words) - WINDOW_WORDS), window_at)
    return when(size(words) > WINDOW_WORDS, _let(all_windows, covered)).otherwise(0)


def _duplicate_window_starts(in_order: Column) -> Column:
    def has_twin(window: Column, i: Column) -> Column:
        return window["w"].isin(get(in_order, i - 1)["w"], get(in_order, i + 1)["w"])

    return F.filter(in_order, has_twin)["at"]


def _count_covered_words(starts: Column) -> Column:
    # ``least`` skips the null that follows the last start.
    own = transform(
        starts, lambda at, i: least(get(starts, i + 1) - at, lit(WINDOW_WORDS))
    )
    return aggregate(own, lit(0), lambda total, words: total + words)
