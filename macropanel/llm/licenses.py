"""Detect license notices anywhere in a text using MinHash retrieval and exact shingle containment.

Words are lowercased runs of letters and digits, so punctuation, comment markers and line breaks are
ignored. Texts are split into small overlapping windows. Only windows that share a band hash with a
template are shuffled; their shingles are then verified by string comparison.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.llm.banding import compute_min_bands
from macropanel.llm.corpus import ROW_KEY, row_key, text_or_empty
from macropanel.operators.lookup import lookup
from macropanel.scratch import staged

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
# Adjacent windows overlap by one shingle.
WINDOW_STEP = WINDOW_SHINGLES - 1
_ROW_ID_COLUMNS = ["doc_id", *ROW_KEY]


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    min_containment: float = 0.8,
    recall: float = 0.999,
    max_gap: int = 12,
) -> DataFrame:
    """Return one row per notice: ``doc_id``, ``license``, ``start_word``, ``end_word`` (exclusive) and ``containment``.

    ``templates`` has ``license`` and ``text`` columns. A passage is a span in which consecutive matches of a
    template's shingles are at most ``max_gap`` words apart. It counts as a notice if it contains at least
    ``min_containment`` of that template's shingles. If several templates match the same words, the best is reported.

    The band count is chosen for the worst case: a window that shares only one shingle with a template
    still retrieves it with probability ``recall``. Hash collisions never inflate containment.

    Texts without a notice, including null and empty texts, produce no rows. Notices in duplicate rows are
    reported once. Templates shorter than three words never match.
    """
    bands = compute_min_bands(1 / (2 * WINDOW_SHINGLES - 1), recall)
    keyed_templates = templates.select(
        F.xxhash64("license", "text").alias("template"), "license", "text"
    ).distinct()
    template_windows = staged(
        _split_into_windows(keyed_templates, ["template", "license"])
    )
    lsh_index = staged(
        _with_band_hashes(template_windows, bands)
        .select("band_hash", "template")
        .distinct()
    )
    template_shingles = staged(
        _explode_shingles(template_windows)
        .groupBy("template", "license")
        .agg(F.collect_set("shingle").alias("shingles"))
        .select(
            "template",
            "license",
            F.size("shingles").alias("length"),
            F.explode("shingles").alias("shingle"),
        )
    )

    windows = _split_into_windows(
        documents.select("doc_id", *row_key(), "text"), _ROW_ID_COLUMNS
    )
    collisions = lookup(
        _with_band_hashes(windows, bands), lsh_index, ["band_hash"], "inner"
    )
    candidates = collisions.select(
        *_ROW_ID_COLUMNS, "template", "number", "words"
    ).distinct()
    matches = lookup(
        _explode_shingles(candidates),
        template_shingles,
        ["template", "shingle"],
        "inner",
    ).repartition(*ROW_KEY)
    return _select_best_matches(
        _group_into_passages(matches, max_gap).filter(
            F.col("containment") >= min_containment
        )
    )


def _split_into_windows(texts: DataFrame, id_cols: list[str]) -> DataFrame:
    """Return each window's index (``number``) and ``words``. Every shingle appears in at least one window."""
    words = F.col("words")
    starts = F.sequence(
        F.lit(1),
        F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(1)),
        F.lit(WINDOW_STEP),
    )
    windows = F.transform(
        starts, lambda start: F.slice(words, start, WINDOW_SHINGLES + SHINGLE_WORDS - 1)
    )
    tokens = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    return texts.select(*id_cols, tokens.alias("words")).select(
        *id_cols, F.posexplode(windows).alias("number", "words")
    )


def _shingle_words(offset: int) -> list[Column]:
    return [F.get("words", offset + i) for i in range(SHINGLE_WORDS)]


def _with_band_hashes(windows: DataFrame, bands: int) -> DataFrame:
    """Return one row per window and band. Each band is a single MinHash value, which suits low similarities."""
    hashes = {
        f"hash{offset}": F.xxhash64(*_shingle_words(offset))
        for offset in range(WINDOW_SHINGLES)
    }
    seeds = F.array(*[F.xxhash64(F.lit(band)) for band in range(bands)])
    minhash = F.least(
        *[F.xxhash64(F.col(name).bitwiseXOR(F.col("seed"))) for name in hashes]
    )
    return (
        windows.withColumns(hashes)
        .withColumn("seed", F.explode(seeds))
        .withColumn("band_hash", minhash)
    )


def _explode_shingles(windows: DataFrame) -> DataFrame:
    """Return one row per complete ``shingle`` in each window, with the ``position`` of its first word in the text."""
    offset = F.col("offset")
    return (
        windows.withColumn("offset", F.explode(F.lit(list(range(WINDOW_SHINGLES)))))
        .filter(offset + SHINGLE_WORDS <= F.size("words"))
        .withColumn(
            "shingle", F.array_join(F.slice("words", offset + 1, SHINGLE_WORDS), " ")
        )
        .withColumn("position", F.col("number") * WINDOW_STEP + offset)
    )


def _group_into_passages(matches: DataFrame, max_gap: int) -> DataFrame:
    """Group matched shingles into passages per text and template, and count the distinct shingles in each."""
    window_spec = Window.partitionBy(*ROW_KEY, "template").orderBy("position")
    is_passage_start = F.col("position") - F.lag("position").over(window_spec) > max_gap
    return (
        matches.withColumn("opens", is_passage_start)
        .withColumn("passage", F.count_if("opens").over(window_spec))
        .groupBy(*_ROW_ID_COLUMNS, "template", "license", "length", "passage")
        .agg(
            F.size(F.collect_set("shingle")).alias("found"),
            F.collect_set("position").alias("positions"),
        )
        .withColumn("containment", F.col("found") / F.col("length"))
    )


def _select_best_matches(passages: DataFrame) -> DataFrame:
    """Resolve overlaps by assigning each position to the top-scoring passage (matched minus missing shingles).

    Keep a passage only if its assigned position count exceeds half its matched shingle count.
    """
    rank_order = [
        F.desc(2 * F.col("found") - F.col("length")),
        F.desc("containment"),
        "license",
        "template",
    ]
    return (
        passages.withColumn("position", F.explode("positions"))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*ROW_KEY, "position").orderBy(*rank_order)
            ),
        )
        .filter(F.col("rank") == 1)
        .groupBy(
            *_ROW_ID_COLUMNS, "template", "license", "passage", "containment", "found"
        )
        .agg(
            F.count("*").alias("granted"),
            F.min("position").alias("start_word"),
            (F.max("position") + SHINGLE_WORDS).alias("end_word"),
        )
        .filter(2 * F.col("granted") > F.col("found"))
        .select("doc_id", "license", "start_word", "end_word", "containment")
    )
