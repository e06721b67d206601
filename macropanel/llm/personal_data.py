"""Detect personal data (PII) using regular expressions and learned context patterns.

Email addresses, IP addresses, card numbers and phone numbers that pass format validation are the seeds.
Their surrounding words form lexical patterns. Patterns and identifiers are then scored from each other
iteratively (mutual bootstrapping; Riloff and Jones, 1999). For example, "call us on", learned from
international numbers, also matches local numbers, whose contexts in turn match further identifiers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.corpus import ROW_KEY, ScratchColumns, row_key, text_or_empty
from macropanel.scratch import staged

# Matches start only at the beginning of a run of matching characters and never backtrack into a group,
# which keeps matching time linear and stack depth constant on any input.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Candidate identifier: a token containing a digit or an @, plus any continuation groups.
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9_.-])[A-Za-z_.-]*+[0-9@][A-Za-z0-9]*+(?:[._@/-][A-Za-z0-9]++|(?<=[0-9])\x20[0-9]++)*+"
MIN_CANDIDATE_DIGITS = 6
CONTEXT_CHARS = 48
_UNKNOWN_KIND = "unknown"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern for a kind of identifier.

    A pattern's score is the total confidence of its known identifiers of that kind, divided by the sum of its
    distinct identifier count and the smoothing term ``doubt``. A trusted pattern needs a score of at least
    ``min_score`` and at least ``min_support`` known identifiers.
    """

    rounds: int = 3
    min_support: int = 5
    min_score: float = 0.6
    doubt: float = 2.0


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return one row per span: ``doc_id``, the row key, ``kind``, ``start``, ``end``, ``learned`` and ``confidence``.

    Offsets are zero-based code point positions and ``end`` is exclusive. Format-validated spans are the leftmost
    non-overlapping matches of each kind and have confidence 1. All other spans are marked ``learned`` and never
    overlap them. ``seeds`` may supply additional known identifiers as ``kind`` and ``value``, including new kinds;
    their spans also have confidence 1.

    Null and empty texts have no spans, and spans from duplicate rows are returned once. Each distinct
    identifier counts only once towards a pattern's support.
    """
    mentions = staged(_extract_mentions(documents))
    validated = mentions.filter(F.col("kind") != _UNKNOWN_KIND)
    all_seeds = validated.select("value", "kind")
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("value", "kind").dropna())
    known_identifiers = _bootstrap_identifiers(mentions, all_seeds, config)

    span_columns = ["doc_id", *ROW_KEY, "kind", "start", "end"]
    learned = (
        mentions.filter(F.col("kind") == _UNKNOWN_KIND)
        .drop("kind")
        .join(known_identifiers, "value")
    )
    return validated.select(
        *span_columns, F.lit(False).alias("learned"), F.lit(1.0).alias("confidence")
    ).union(learned.select(*span_columns, F.lit(True), "confidence"))


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace each span in ``text`` with ``[kind]``. Overlapping spans are merged and use the first span's kind."""
    span_window = Window.partitionBy(*ROW_KEY).orderBy("start", "kind")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    leading_span = F.when(
        F.col("start") >= F.col("resume"), F.struct("start", "resume", "kind")
    )
    redactions = (
        spans.withColumn("resume", F.coalesce(prev_max_end, F.lit(0)))
        .groupBy(*ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(leading_span)).alias("cuts"),
            F.max("end").alias("rest"),
        )
    )
    scratch = ScratchColumns(documents)
    row_redactions = scratch.look_up(row_key(), redactions)
    # An array of code points can be sliced without rescanning the text from the start.
    characters = scratch.hold(
        F.when(row_redactions.isNotNull(), F.split(text_or_empty(), ""))
    )

    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(characters, start + 1, end - start), "")

    redacted_segments = F.transform(
        row_redactions["cuts"],
        lambda span: F.concat(
            slice_text(span["resume"], span["start"]),
            F.lit("["),
            span["kind"],
            F.lit("]"),
        ),
    )
    redacted_text = F.concat(
        F.array_join(redacted_segments, ""),
        slice_text(row_redactions["rest"], F.length(text_or_empty())),
    )
    return scratch.finish(text=F.coalesce(redacted_text, text_or_empty()))


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Extract validated matches and the candidates that do not overlap them, with offsets and context patterns."""
    text = F.col("text")
    regex_scans = [
        F.struct(
            F.lit(kind),
            F.split(text, regex),
            F.regexp_extract_all(text, F.lit(regex), 0),
        )
        for kind, regex in {**PII_PATTERNS, _UNKNOWN_KIND: CANDIDATE_PATTERN}.items()
    ]

    def build_match(value: Column, index: Column) -> Column:
        before = F.col("gaps")[index]
        after = F.col("gaps")[index + 1]
        details = F.struct(
            value.alias("value"), _patterns(before, after).alias("patterns")
        )
        offset_delta = F.length(before) + F.length(value)
        return F.struct(
            offset_delta.alias("step"),
            F.when(_is_valid_identifier(F.col("kind"), value), details).alias(
                "details"
            ),
        )

    matches = (
        documents.select("doc_id", *row_key(), text_or_empty().alias("text"))
        .filter(text.rlike("[0-9@]"))
        .select(
            "doc_id",
            *ROW_KEY,
            F.inline(F.array(*regex_scans)).alias("kind", "gaps", "values")
        )
        .filter(
            F.exists("values", lambda value: _is_valid_identifier(F.col("kind"), value))
        )
        .select(
            "doc_id",
            *ROW_KEY,
            "kind",
            F.posexplode(F.transform("values", build_match)).alias("number", "match")
        )
        .distinct()
        .repartition(*ROW_KEY)
    )
    end = (
        F.sum("match.step")
        .over(Window.partitionBy(*ROW_KEY, "kind").orderBy("number"))
        .cast("int")
    )
    mentions = (
        matches.select("doc_id", *ROW_KEY, "kind", "match.details.*", end.alias("end"))
        .filter(F.col("value").isNotNull())
        .withColumn("start", F.col("end") - F.length("value"))
    )
    return _drop_covered_candidates(mentions)


def _is_valid_identifier(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    has_valid_octets = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    return (
        F.when(kind == "ip", has_valid_octets)
        .when(
            kind == "card",
            F.when(
                F.length(digits).between(12, 19), _luhn_sum(digits) % 10 == 0
            ).otherwise(False),
        )
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(
            kind == _UNKNOWN_KIND,
            (F.length(digits) >= MIN_CANDIDATE_DIGITS) | value.rlike("@[A-Za-z0-9]"),
        )
        .otherwise(True)
    )


def _luhn_sum(digits: Column) -> Column:
    """Compute the Luhn sum: double every second digit from the right, then add up all resulting digits."""
    reversed_digits = F.split(F.reverse(digits), "")
    products = F.transform(
        reversed_digits, lambda digit, index: digit.try_cast("int") * (1 + index % 2)
    )
    return F.aggregate(
        products,
        F.lit(0),
        lambda total, product: total + product - 9 * (product > 9).cast("int"),
    )


def _patterns(before: Column, after: Column) -> Column:
    """Build context patterns: one word before, two before, one on each side and two after. ``_`` marks the identifier."""
    left = F.lower(F.right(before, F.lit(CONTEXT_CHARS)))
    right = F.lower(F.left(after, F.lit(CONTEXT_CHARS)))
    context_words = F.array(
        *[F.regexp_extract_all(side, F.lit(r"\p{L}+"), 0) for side in (left, right)]
    )

    def build_patterns(context: Column) -> Column:
        last, second_last = (
            F.try_element_at(context[0], F.lit(index)) for index in (-1, -2)
        )
        first = F.get(context[1], 0)
        second = F.get(context[1], 1)
        return F.array(
            F.concat(last, F.lit(" _")),
            F.concat(second_last, F.lit(" "), last, F.lit(" _")),
            F.concat(last, F.lit(" _ "), first),
            F.concat(F.lit("_ "), first, F.lit(" "), second),
        )

    return F.array_compact(
        F.flatten(F.transform(F.array(context_words), build_patterns))
    )


def _drop_covered_candidates(mentions: DataFrame) -> DataFrame:
    is_validated = F.col("kind") != _UNKNOWN_KIND
    row_window = Window.partitionBy(*ROW_KEY)
    max_validated_end = F.max(F.when(is_validated, F.col("end"))).over(
        row_window.orderBy("start")
    )
    next_validated_start = F.min(F.when(is_validated, F.col("start"))).over(
        row_window.orderBy(F.desc("start"))
    )
    overlaps_validated = F.coalesce(
        (max_validated_end > F.col("start")) | (next_validated_start < F.col("end")),
        F.lit(False),
    )
    return (
        mentions.withColumn("covered", overlaps_validated)
        .filter(is_validated | ~F.col("covered"))
        .drop("covered")
    )


def _bootstrap_identifiers(
    mentions: DataFrame, seeds: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return ``value``, ``kind`` and ``confidence`` for the seeds and all identifiers matched by trusted patterns.

    An identifier's confidence is the score of its best pattern, so it decreases with distance from the seeds.
    Scores never decrease between rounds, and iteration stops early once none improves.
    """
    edges = staged(
        mentions.select(F.explode("patterns").alias("pattern"), "value").distinct()
    )
    degrees = staged(
        edges.groupBy("pattern").count().filter(F.col("count") > config.min_support)
    )
    graph = staged(edges.join(degrees, "pattern"))
    known_identifiers = staged(
        seeds.groupBy("value").agg(
            F.min("kind").alias("kind"), F.lit(1.0).alias("confidence")
        )
    )
    # Sum as decimals so that the result does not depend on row order.
    score = F.sum(F.col("confidence").cast("decimal(7,6)")).cast("double") / (
        F.col("count") + config.doubt
    )
    best_match = F.max(F.struct("confidence", "kind")).alias("best")
    for _ in range(config.rounds):
        trusted_patterns = staged(
            graph.join(known_identifiers, "value")
            .groupBy("pattern", "count", "kind")
            .agg(score.alias("confidence"), F.count("*").alias("support"))
            .filter(
                (F.col("confidence") >= config.min_score)
                & (F.col("support") >= config.min_support)
            )
        )
        candidates = (
            graph.join(trusted_patterns, "pattern").groupBy("value").agg(best_match)
        )
        updates = staged(
            candidates.join(known_identifiers, "value", "left")
            .filter(F.col("best.confidence") > F.coalesce("confidence", F.lit(0.0)))
            .select("value", "best.kind", "best.confidence")
        )
        if updates.isEmpty():
            break
        known_identifiers = staged(
            known_identifiers.join(updates, "value", "left_anti").unionByName(updates)
        )
    return known_identifiers
