"""Deduplicate passages using content-defined chunking.

A rolling gear hash (Xia et al., 2014) is computed over each text's non-whitespace bytes. A chunk ends at a word
whose hash is a local maximum. Because boundaries depend only on nearby content, copies of a passage are
chunked the same way regardless of position, and an insertion affects only the adjacent chunks.
Only chunk digests are compared across the corpus.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import ScratchColumns, document_id, text_or_empty
from macropanel.llm.words import (
    HASH_MULTIPLIER,
    WordIndex,
    generate_deterministic_uint64,
    sum_segments,
    limit_arrow_batch_size,
    build_list_array,
    counts_to_offsets,
    concat_ranges,
    splitmix64_finalise,
    make_slab_udf,
)
from macropanel.scratch import staged

# Hash width in bits. The hash shifts by one bit per byte, so this is also its window size in bytes.
GEAR_BITS = 16
_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_COUNT_COLUMNS = ["n_words", "n_shared_words", "n_removed_words"]
_REWRITE_SCHEMA = (
    "text string, removed array<struct<start: int, end: int>>, "
    + ", ".join(f"{n} long" for n in _COUNT_COLUMNS)
)


def drop_repeated_passages(
    documents: DataFrame, min_words: int = 50, horizon: int = 3
) -> DataFrame:
    """Remove repeated passages of at least ``min_words`` words from ``text``; add ``removed`` and three word counts.

    A chunk is a duplicate if its 64-bit digest occurs in a document with a smaller id or earlier in the same text.
    Long runs of duplicates are removed, and ``removed`` lists their code point offsets (``end`` exclusive).
    ``n_words`` is the original word count, ``n_removed_words`` counts the words removed, and ``n_shared_words``
    counts the words in long runs shared with any other id, smaller or larger.

    Chunks average ``2 * horizon + 1`` words. Chunks that cross a passage boundary differ between copies and are
    kept. A run therefore counts as long if it has at least ``min_words / 4`` words and the enclosing passage could
    reach ``min_words``. A run covering a whole text needs ``min_words / 2``. Other runs are kept as common phrases.

    Null or empty text is returned as an empty string. Rows with the same id are not deduplicated against each other.
    """
    limit_arrow_batch_size(documents.sparkSession)
    digest_udf = make_slab_udf(
        partial(_compute_chunk_digests, horizon=horizon), "array<long>"
    )
    digests = documents.select(
        document_id().alias("id"), digest_udf(text_or_empty()).alias("digests")
    )
    chunks = staged(
        digests.select("id", F.explode(F.array_distinct("digests")).alias("digest"))
    )
    shared_chunks = staged(
        chunks.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter(F.col("first") < F.col("last"))
    )
    duplicate_digests = F.collect_set(
        F.when(F.col("id") > F.col("first"), F.col("digest"))
    ).alias("taken")
    shared_by_document = (
        chunks.join(shared_chunks, "digest")
        .groupBy("id")
        .agg(F.collect_set("digest").alias("shared"), duplicate_digests)
    )

    scratch = ScratchColumns(documents)
    document_digests = scratch.look_up([document_id()], shared_by_document)
    dedup_udf = make_slab_udf(
        partial(_remove_duplicate_chunks, horizon=horizon, min_words=min_words),
        _REWRITE_SCHEMA,
    )
    result = scratch.hold(
        dedup_udf(
            text_or_empty(), document_digests["shared"], document_digests["taken"]
        )
    )
    return scratch.finish(
        text=F.coalesce(result["text"], text_or_empty()),
        **{name: result[name] for name in ("removed", *_COUNT_COLUMNS)},
    )


def compute_gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, doubling the window size on each pass."""
    hashes = generate_deterministic_uint64(256).astype(f"uint{GEAR_BITS}")[data]
    for step in range(GEAR_BITS.bit_length() - 1):
        hashes[1 << step :] += hashes[: -(1 << step)] << (1 << step)
    return hashes


def split_into_chunks(
    words: WordIndex, horizon: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chunk a batch of texts. Return the boundaries as word offsets, and each chunk's text index and digest."""
    text_indices = words.owners()
    byte_offsets = counts_to_offsets(words.ends - words.starts)
    gear_hashes = compute_gear_hashes(
        np.frombuffer(words.data, np.uint8)[words.in_word]
    )[byte_offsets[1:] - 1]
    # Ignore hashes near the start of a text, where the window still overlaps the previous text.
    gear_hashes[
        byte_offsets[1:] - byte_offsets[words.offsets[text_indices]] < GEAR_BITS
    ] = 0

    is_local_max = gear_hashes > 0
    for step in range(1, horizon + 1):
        crosses_texts = text_indices[step:] != text_indices[:-step]
        is_local_max[step:] &= crosses_texts | (
            gear_hashes[step:] >= gear_hashes[:-step]
        )
        is_local_max[:-step] &= crosses_texts | (
            gear_hashes[:-step] >= gear_hashes[step:]
        )
    is_boundary = np.append(True, is_local_max)
    is_boundary[words.offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    positions = concat_ranges(1, np.diff(boundaries)).astype(np.uint64)
    return (
        boundaries,
        text_indices[boundaries[:-1]],
        sum_segments(
            splitmix64_finalise(words.hashes() + positions * HASH_MULTIPLIER),
            boundaries,
        ),
    )


def _compute_chunk_digests(texts: pa.Array, horizon: int) -> pa.Array:
    _, text_indices, digests = split_into_chunks(WordIndex(texts), horizon)
    return build_list_array(
        np.bincount(text_indices, minlength=len(texts)), digests.view(np.int64)
    )


def _remove_duplicate_chunks(
    texts: pa.Array,
    shared: pa.ListArray,
    taken: pa.ListArray,
    horizon: int,
    min_words: int,
) -> pa.Array:
    """Remove long runs of chunks that occur under a smaller id (``taken``) or earlier in the same text.

    The returned ``text`` is null for unchanged texts.
    """
    words = WordIndex(texts)
    boundaries, text_indices, digests = split_into_chunks(words, horizon)
    # Salt the digests per text so that the whole batch can be matched at once without cross-text matches.
    salts = generate_deterministic_uint64(len(texts))
    salted_digests = digests + salts[text_indices]

    def match_digests(digest_lists: pa.ListArray) -> np.ndarray:
        counts = digest_lists.value_lengths().fill_null(0)
        return np.isin(
            salted_digests,
            digest_lists.flatten().to_numpy().view(np.uint64)
            + np.repeat(salts, counts),
        )

    def find_long_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and the start and stop word offsets of each long run of chunks in ``mask``."""
        continues_run = mask[1:] & mask[:-1] & (text_indices[1:] == text_indices[:-1])
        start_chunks = np.flatnonzero(mask & ~np.append(False, continues_run))
        stop_chunks = np.flatnonzero(mask & ~np.append(continues_run, False)) + 1
        run_text_indices = text_indices[start_chunks]
        starts = boundaries[start_chunks]
        stops = boundaries[stop_chunks]
        is_long_full_text = (stops - starts == words.counts[run_text_indices]) & (
            stops - starts >= min_words / 2
        )
        outer_boundaries = [
            boundaries.take(chunk, mode="clip")
            for chunk in (start_chunks - 1, stop_chunks + 1)
        ]
        may_be_long = (
            _max_passage_length(words, run_text_indices, *outer_boundaries, horizon)
            >= min_words
        )
        is_long = is_long_full_text | (may_be_long & (stops - starts >= min_words / 4))
        return run_text_indices[is_long], starts[is_long], stops[is_long]

    def count_run_words(
        run_text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        return np.bincount(run_text_indices, stops - starts, len(texts)).astype(
            np.int64
        )

    is_repeat = np.ones(len(salted_digests), bool)
    is_repeat[np.unique(salted_digests, return_index=True)[1]] = False
    duplicate_runs = find_long_runs(is_repeat | match_digests(taken))
    counts = [
        words.counts,
        count_run_words(*find_long_runs(match_digests(shared))),
        count_run_words(*duplicate_runs),
    ]
    return pa.StructArray.from_arrays(
        [*_remove_word_spans(words, *duplicate_runs), *counts],
        ["text", "removed", *_COUNT_COLUMNS],
    )


def _max_passage_length(
    words: WordIndex,
    texts: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    horizon: int,
) -> np.ndarray:
    """Return the maximum word count of a repeated passage whose copies differ in the chunks just inside these boundaries.

    A boundary depends on ``horizon`` words on either side, plus the bytes in the first word's hash window. A passage
    containing all of that context would be split there in every copy.
    """
    byte_offsets = counts_to_offsets(words.ends - words.starts)
    earliest_start = np.searchsorted(
        byte_offsets,
        byte_offsets.take(left - horizon, mode="clip") - GEAR_BITS,
        side="right",
    )
    return np.minimum(right + horizon - 1, words.offsets[texts + 1]) - np.maximum(
        earliest_start, words.offsets[texts]
    )


def _remove_word_spans(
    words: WordIndex, text_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the given word spans. Return the rewritten texts (null if unchanged) and the spans' code point offsets."""
    byte_spans = np.column_stack([words.starts[starts], words.ends[stops - 1]])
    rewritten = [None] * len(words.counts)
    spans = [[]] * len(words.counts)
    for text_index in np.unique(text_indices):
        boundaries = [
            words.origins[text_index],
            *byte_spans[text_indices == text_index].ravel(),
            words.origins[text_index + 1] - 1,
        ]
        segments = [
            words.data[start:stop].decode(errors="replace")
            for start, stop in pairwise(boundaries)
        ]
        offsets = np.cumsum([len(segment) for segment in segments]).tolist()
        rewritten[text_index], spans[text_index] = "".join(segments[::2]), list(
            zip(offsets[::2], offsets[1::2])
        )
    return pa.array(rewritten, pa.string()), pa.array(spans, pa.list_(_SPAN_TYPE))
