"""Detect benchmark contamination using word-level Wu-Manber (1994) multi-pattern search.

Every word n-gram of a benchmark item (ten words by default) is a pattern. The last two words of the search window
index a shift table, which gives how far the window can advance without missing a match. When the shift is zero,
the window's two-word suffix and prefix hashes select candidate patterns, which are verified by string comparison.
"""

from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import (
    ROW_KEY,
    ScratchColumns,
    ascii_lower,
    row_key,
    text_or_empty,
)
from macropanel.llm.words import (
    HASH_MULTIPLIER,
    WordIndex,
    broadcast_with_code,
    limit_arrow_batch_size,
    build_list_array,
    make_slab_udf,
    iter_slabs,
)
from macropanel.scratch import staged

# Applied after lowercasing A-Z. Every non-alphanumeric ASCII character is a word separator.
BENCHMARK_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
# Words per search lane. Each lane has its own cursor, and NumPy advances all cursors in one vectorized step.
LANE_WORDS = 36
BENCHMARK_BATCH_BYTES = 64 << 20
_PATTERN_OVERHEAD_BYTES = 64
_HALF_WIDTH_BITS = np.uint64(32)


def with_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    portion_bytes: int = BENCHMARK_BATCH_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, the sorted matching ``item_ids`` (as strings), and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Each item is split into sliding windows of ``window`` words;
    a shorter item is a single window. ``hit_words`` lists the zero-based positions of words covered by any match.

    The windows are broadcast in batches of about ``portion_bytes``. A single batch needs no corpus shuffle.
    Each additional batch scans the corpus again, and its matches are joined back to the documents.

    Null and empty texts have no words in either input. Duplicate items count once, and a null ``item_id``
    becomes an empty string.
    """
    scratch = ScratchColumns(documents)
    n_words, hit_words, item_ids = _compute_overlap(
        scratch, documents, benchmark, window, portion_bytes
    )
    return scratch.finish(
        n_words=n_words,
        hit_words=F.sort_array(hit_words),
        item_ids=F.sort_array(item_ids),
        contaminated=F.size(hit_words) > 0,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    portion_bytes: int = BENCHMARK_BATCH_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`with_contamination` would flag, leaving the columns unchanged."""
    scratch = ScratchColumns(documents)
    _, hit_words, _ = _compute_overlap(
        scratch, documents, benchmark, window, portion_bytes
    )
    return scratch.finish(where=F.size(hit_words) == 0)


def _compute_overlap(
    scratch: ScratchColumns,
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    portion_bytes: int,
) -> tuple[Column, Column, Column]:
    """Return each row's word count, matched word positions and matched item ids across all benchmark batches."""
    limit_arrow_batch_size(documents.sparkSession)
    windows = staged(_build_benchmark_windows(benchmark, window))
    total_bytes = windows.agg(
        F.sum(F.octet_length(F.concat("item", "phrase")) + _PATTERN_OVERHEAD_BYTES)
    ).first()[0]
    n_batches = ceil((total_bytes or 1) / portion_bytes)

    def search_batch(batch: int) -> Column:
        return _build_search_column(
            windows.filter(F.pmod(F.xxhash64("item", "phrase"), n_batches) == batch)
        )

    first_result = scratch.hold(search_batch(0))
    match_cols = {name: first_result[name] for name in ("hit_words", "item_ids")}
    if n_batches > 1:
        extra_df = reduce(
            DataFrame.union,
            (
                _find_matches(documents, search_batch(batch))
                for batch in range(1, n_batches)
            ),
        )
        aggregated_df = extra_df.groupBy(*ROW_KEY).agg(
            *[F.flatten(F.collect_set(name)).alias(name) for name in match_cols]
        )
        extra_matches = scratch.look_up(row_key(), aggregated_df)
        match_cols = {
            name: F.coalesce(F.array_union(col, extra_matches[name]), col)
            for name, col in match_cols.items()
        }
    return first_result["n_words"], match_cols["hit_words"], match_cols["item_ids"]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    words, length = F.col("words"), F.col("length")
    starts = F.sequence(F.lit(1), F.size(words) - length + 1)
    phrases = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, length), " ")
    )
    return (
        benchmark.select(
            F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"),
            F.regexp_extract_all(
                ascii_lower(text_or_empty()), F.lit(BENCHMARK_WORD_PATTERN), 0
            ).alias("words"),
        )
        .withColumn("length", F.least(F.size(words), F.lit(window)))
        .filter(length > 0)
        .select("item", "length", F.explode(phrases).alias("phrase"))
        .distinct()
    )


def _find_matches(documents: DataFrame, search_col: Column) -> DataFrame:
    results = documents.select(*row_key(), search_col.alias("found")).select(
        *ROW_KEY, "found.*"
    )
    return staged(results.filter(F.size("hit_words") > 0))


def _build_search_column(windows: DataFrame) -> Column:
    batch = windows.toArrow()
    items = batch["item"].combine_chunks().dictionary_encode()
    phrases = batch["phrase"].combine_chunks()
    lengths = batch["length"].to_numpy()
    # The shortest pattern limits the maximum shift, so build a separate table for each pattern length.
    tables = [
        PatternTable(
            phrases.filter(lengths == length),
            items.indices.to_numpy()[lengths == length],
            int(length),
        )
        for length in np.unique(lengths)
    ]
    broadcast = broadcast_with_code(windows.sparkSession, (tables, items.dictionary))
    search_udf = make_slab_udf(
        lambda texts: _search_texts(texts, *broadcast.value),
        "n_words long, hit_words array<int>, item_ids array<string>",
    )
    return search_udf(text_or_empty())


def _search_texts(
    texts: pa.Array, tables: list["PatternTable"], item_ids: pa.Array
) -> pa.Array:
    words = WordIndex(texts, SEPARATORS, fold_case=True)
    hashes = words.hashes()
    text_indices = words.owners()
    hit_mask = np.zeros(len(hashes), bool)
    text_item_pairs = [np.zeros((0, 2), np.int64)]
    for table in tables:
        starts, patterns = table.occurrences(words, hashes, text_indices)
        hit_mask[starts[:, None] + np.arange(table.length)] = True
        matched_texts, patterns = np.unique(
            np.column_stack([text_indices[starts], patterns]), axis=0
        ).T
        items = table.items.take(patterns)
        text_item_pairs.append(
            np.column_stack(
                [np.repeat(matched_texts, items.value_lengths()), items.flatten()]
            )
        )
    matched_texts, items = np.unique(np.concatenate(text_item_pairs), axis=0).T
    hits = np.flatnonzero(hit_mask)
    return pa.StructArray.from_arrays(
        [
            words.counts,
            build_list_array(
                np.bincount(text_indices[hits], minlength=len(texts)),
                np.int32(hits - words.offsets[text_indices[hits]]),
            ),
            build_list_array(
                np.bincount(matched_texts, minlength=len(texts)), item_ids.take(items)
            ),
        ],
        ["n_words", "hit_words", "item_ids"],
    )


class PatternTable:
    """Wu-Manber shift table and hash buckets for patterns of exactly ``length`` words."""

    def __init__(self, phrases: pa.Array, items: np.ndarray, length: int):
        self.length, self._block = length, min(2, length)
        encoded = phrases.cast(pa.large_binary()).dictionary_encode()
        self._patterns = encoded.dictionary
        pattern_ids = encoded.indices.to_numpy()
        self.items = build_list_array(
            np.bincount(pattern_ids), items[np.argsort(pattern_ids, kind="stable")]
        )

        self._slot_bits = max(16, len(self._patterns).bit_length() + 4)
        self._shifts = np.full(
            1 << self._slot_bits, min(length - self._block + 1, 255), np.uint8
        )
        keys = []
        for slab in iter_slabs(self._patterns):
            hashes = WordIndex(self._patterns[slab], SEPARATORS).hashes()
            ends = np.arange(length - 1, len(hashes), length)
            for distance in range(length - self._block + 1):
                slots = self._slots(hashes, ends - distance)
                self._shifts[slots] = np.minimum(
                    self._shifts[slots], min(distance, 255)
                )
            keys.append(self._bucket_keys(hashes, ends))
        self._order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[self._order]

    def occurrences(
        self, words: WordIndex, hashes: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word position and pattern index of every match that lies within a single text."""
        ends = self._unskippable(hashes)
        ends = ends[text_indices[ends] == text_indices[ends - self.length + 1]]
        keys = self._bucket_keys(hashes, ends)
        cursors, stops = np.searchsorted(self._keys, keys), np.searchsorted(
            self._keys, keys, side="right"
        )
        starts, cursors, stops = (
            column[cursors < stops]
            for column in (ends - self.length + 1, cursors, stops)
        )
        matched = np.full(len(starts), -1)
        if len(starts):
            phrases = words.phrases(starts, self.length)
            pending = np.arange(len(starts))
            while len(pending):
                patterns = self._order[cursors[pending]]
                is_match = pc.equal(
                    phrases.take(pending), self._patterns.take(patterns)
                ).to_numpy(zero_copy_only=False)
                matched[pending[is_match]] = patterns[is_match]
                cursors[pending] += 1
                pending = pending[~is_match & (cursors[pending] < stops[pending])]
        return starts[matched >= 0], matched[matched >= 0]

    def _unskippable(self, hashes: np.ndarray) -> np.ndarray:
        """Return candidate match end positions, where the scan encounters a zero shift."""
        cursors = np.arange(self.length - 1, len(hashes), LANE_WORDS)
        stops = np.minimum(cursors + LANE_WORDS, len(hashes))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, stops = cursors[cursors < stops], stops[cursors < stops]
        return np.concatenate(candidate_ends)

    def _block_hashes(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return hashes[ends - self._block + 1] * HASH_MULTIPLIER + hashes[ends]

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            self._block_hashes(hashes, ends) >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pack the suffix hash (bucket id) into the high bits and the prefix hash (sort key) into the low bits."""
        prefixes = self._block_hashes(hashes, ends - self.length + self._block)
        return (
            self._block_hashes(hashes, ends) >> _HALF_WIDTH_BITS << _HALF_WIDTH_BITS
        ) | (prefixes >> _HALF_WIDTH_BITS)
