"""Quality rules with thresholds fitted to the corpus for each language and source.

Thresholds are derived from DDSketch quantile sketches (Masson, Rim and Lee, 2019), which count values in
logarithmic buckets. Merging sketches by adding counts is exact and order-independent, so results are
reproducible, sketches from multiple crawls can be combined, and even a huge source is spread over many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.corpus import WORD_PATTERN, ScratchColumns, text_or_empty
from macropanel.scratch import staged

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GROUP_COLUMNS = ["lang", "source"]
# Ratio between consecutive bucket bounds, which limits a quantile's relative error to 1%.
BUCKET_GROWTH = 1.02


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two text metrics. ``margin`` is the minimum distance between a threshold and its quartile."""

    name: str
    part: str
    whole: str
    margin: float
    two_sided: bool = False

    def value(self) -> Column:
        return F.try_divide(self.part, self.whole)


QUALITY_SIGNALS = (
    QualitySignal("word_length", "word_chars", "n_words", margin=1.5, two_sided=True),
    QualitySignal("symbols", "n_symbols", "n_words", margin=0.1),
    QualitySignal("capitals", "n_capitals", "word_chars", margin=0.2),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", margin=0.3),
    QualitySignal("repeats", "n_repeat_words", "n_words", margin=0.3),
)


def evaluate_document_quality(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, text metrics and quality flags per row, reading each text only once."""
    metrics = staged(
        with_text_metrics(documents.select("doc_id", *GROUP_COLUMNS, "text")).drop(
            "text"
        )
    )
    return with_quality_flags(metrics, fit_thresholds(sketch_signals(metrics)))


def with_text_metrics(documents: DataFrame) -> DataFrame:
    """Add counts computed over each full text, all 0 for null or empty text. Words are split on ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and the code points in them;
    - ``n_symbols`` and ``n_capitals``: symbols and uppercase letters;
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line;
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    scratch = ScratchColumns(documents)
    text = text_or_empty()
    words = scratch.hold(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))
    lines = scratch.hold(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(scratch, words),
    }
    return scratch.finish(
        **{name: count.cast("long") for name, count in metrics.items()}
    )


def _count_repeated_words(scratch: ScratchColumns, words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Sorting makes equal trigrams adjacent, so the cost is O(n log n) however repetitive the text is.
    """
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))

    def build_trigram(word: Column, position: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", word, words[position + 1], words[position + 2]).alias(
                "words"
            ),
            position.alias("at"),
        )

    trigrams = scratch.hold(
        F.sort_array(F.transform(F.slice(words, 1, n_trigrams), build_trigram))
    )

    def has_duplicate(trigram: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(trigrams, index + step)["words"] for step in (-1, 1)
        )
        return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

    repeated_positions = F.transform(
        F.filter(trigrams, has_duplicate)["at"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.size(F.array_distinct(F.flatten(repeated_positions)))


def sketch_signals(
    metrics: DataFrame, signals: Sequence[QualitySignal] = QUALITY_SIGNALS
) -> DataFrame:
    """Return the ``count`` of texts per language, source, ``signal`` and ``bucket``. Zero values have a null bucket.

    A null language or source forms its own group. Every row with at least one word is counted, including duplicates.
    """
    signal_map = F.create_map(
        *[
            column
            for signal in signals
            for column in (F.lit(signal.name), signal.value())
        ]
    )
    signal_values = metrics.filter(F.col("n_words") > 0).select(
        *GROUP_COLUMNS, F.explode(signal_map).alias("signal", "value")
    )
    return signal_values.groupBy(
        *GROUP_COLUMNS, "signal", F.ceil(F.log(BUCKET_GROWTH, "value")).alias("bucket")
    ).count()


def fit_thresholds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    reach: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return a struct of ``low`` and ``high`` thresholds for each signal, per language and source.

    ``sketches`` may be a union of several sketch tables. Each threshold lies ``reach`` interquartile ranges
    beyond its quartile. Unlike a fixed percentile cutoff, this rejects nothing from a source without outliers.
    Groups with fewer than ``min_documents`` fall back to their language's quartiles, then to the corpus's.
    """
    quartiles = staged(_estimate_quartiles(sketches, signals, min_documents))
    group_quartiles, language_quartiles, corpus_quartiles = (
        quartiles.filter(F.col("level") == level) for level in range(3)
    )
    scratch = ScratchColumns(group_quartiles)
    language_fallback = scratch.look_up(
        [F.col("lang")], language_quartiles.select("lang", "quartiles")
    )
    resolved_quartiles = scratch.hold(
        F.coalesce(
            "quartiles",
            language_fallback["quartiles"],
            corpus_quartiles.select("quartiles").scalar(),
        )
    )

    thresholds = {}
    for index, signal in enumerate(signals):
        q1 = resolved_quartiles[index][0]
        q3 = resolved_quartiles[index][1]
        margin = F.greatest(reach * (q3 - q1), F.lit(signal.margin))
        low = q1 - margin if signal.two_sided else F.lit(0.0)
        thresholds[signal.name] = F.struct(
            low.alias("low"), (q3 + margin).alias("high")
        )
    return staged(scratch.finish(**thresholds).select(*GROUP_COLUMNS, *thresholds))


def _estimate_quartiles(
    sketches: DataFrame, signals: Sequence[QualitySignal], min_documents: int
) -> DataFrame:
    """Estimate each signal's lower and upper quartiles per group (``level`` 0), per language (1) and overall (2)."""
    level = (F.grouping("lang") + F.grouping("source")).alias("level")
    grouping_sets = [
        [*GROUP_COLUMNS[:n_keys], "signal", "bucket"] for n_keys in range(3)
    ]
    merged = sketches.groupingSets(
        grouping_sets, *GROUP_COLUMNS, "signal", "bucket"
    ).agg(level, F.sum("count").alias("texts"))
    sketch_window = Window.partitionBy("level", *GROUP_COLUMNS, "signal")
    ranked = merged.withColumns(
        {
            "rank": F.sum("texts").over(sketch_window.orderBy("bucket")),
            "total": F.sum("texts").over(sketch_window),
        }
    )
    bucket_midpoint = F.coalesce(
        F.pow(F.lit(BUCKET_GROWTH), F.col("bucket") - 0.5), F.lit(0.0)
    )

    def estimate_quantile(signal: QualitySignal, probability: float) -> Column:
        return F.min(
            F.when(
                (F.col("signal") == signal.name)
                & (F.col("rank") >= probability * F.col("total")),
                bucket_midpoint,
            )
        )

    quartiles = F.array(
        *[
            F.array(estimate_quantile(signal, 0.25), estimate_quantile(signal, 0.75))
            for signal in signals
        ]
    )
    has_enough_documents = (F.max("total") >= min_documents) | (F.col("level") == 2)
    return ranked.groupBy("level", *GROUP_COLUMNS).agg(
        F.when(has_enough_documents, quartiles).alias("quartiles")
    )


def with_quality_flags(
    metrics: DataFrame,
    thresholds: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
) -> DataFrame:
    """Add ``base_failed``, ``outlying`` (the names of out-of-range signals) and ``kept`` (true if all checks pass).

    The base rule applies to every group: a text needs at least 50 words, at most half of them in repeated trigrams.
    Groups missing from ``thresholds`` are checked against the base rule only.
    """
    scratch = ScratchColumns(metrics)
    group_thresholds = scratch.look_up(
        [F.col(name) for name in GROUP_COLUMNS], thresholds, usually_small=True
    )
    range_checks = {
        signal.name: F.coalesce(
            signal.value().between(
                group_thresholds[signal.name]["low"],
                group_thresholds[signal.name]["high"],
            ),
            F.lit(True),
        )
        for signal in signals
    }
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return scratch.finish(
        base_failed=base_failed,
        kept=reduce(and_, range_checks.values(), ~base_failed),
        outlying=F.array_compact(
            F.array(
                *[F.when(~in_range, name) for name, in_range in range_checks.items()]
            )
        ),
    )
