"""Vectorised word splitting and hashing with numpy, for operators that run Python on the executors."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.corpus import WHITESPACE

# Texts are processed in slabs (sub-batches) of about this size, to bound task memory and fit the CPU cache.
SLAB_BYTES = 1 << 19
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a limit.

    The default allows much larger batches, and each batch is copied several times outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, str(ARROW_BATCH_BYTES))


def iter_slabs(texts: pa.Array, slab_bytes: int = SLAB_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each covering at most ``slab_bytes`` bytes plus one text."""
    slab_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1) // slab_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slab_ids)) + 1).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def make_slab_udf(
    kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` to each slab. Its first argument must be a non-null text column."""

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*[column[slab] for column in columns])
                for slab in iter_slabs(columns[0])
            ]
        )

    # Marked nondeterministic only to stop the optimiser from copying the call into filters, where it would run again.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its classes, which a plain broadcast expects executors to have installed."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for every pair of start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Segments may be empty, and hash sums wrap on overflow."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def build_list_array(counts: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_deterministic_uint64(count: int) -> np.ndarray:
    """Generate pseudorandom 64-bit integers that are reproducible across machines and numpy versions."""
    return splitmix64_finalise(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER
    )


class WordIndex:
    """Index of word positions in ``data``, a slab's UTF-8 bytes with a space around each text.

    Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` begins at byte ``origins[t]`` and has
    ``counts[t]`` words, starting at word ``offsets[t]``. ``fold_case`` lower-cases A to Z.
    """

    def __init__(
        self,
        texts: pa.Array,
        separators: bytes = WHITESPACE.encode(),
        fold_case: bool = False,
    ):
        # Trailing padding lets the last word be read eight bytes at a time.
        joined = b" ".join([b"", *texts.cast(pa.large_binary()).to_pylist(), b" " * 8])
        self.data = joined.lower() if fold_case else joined
        self.in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        self._edges = np.flatnonzero(self.in_word[1:] != self.in_word[:-1]) + 1
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.origins = 1 + counts_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        self.offsets = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word by summing the hashes of its eight-byte blocks."""
        block_counts = (self.ends - self.starts + 7) >> 3
        block_starts = np.repeat(self.starts, block_counts) + 8 * concat_ranges(
            0, block_counts
        )
        bytes_left = (np.repeat(self.ends, block_counts) - block_starts).astype(
            np.uint64
        )
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))[
            block_starts
        ]
        word_bytes = blocks << (
            np.uint64(64) - np.uint64(8) * np.minimum(bytes_left, np.uint64(8))
        )
        return sum_segments(
            splitmix64_finalise(word_bytes + bytes_left * HASH_MULTIPLIER),
            counts_to_offsets(block_counts),
        )

    def ngrams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``size``-word n-grams and each text's offset. A shorter text is one n-gram."""
        padded_offsets = self.offsets + size * np.arange(len(self.offsets))
        padded = np.zeros(padded_offsets[-1] + size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], self.counts)] = self.hashes()
        rolling_hashes = np.ones(padded_offsets[-1], np.uint64)
        for shift in range(size):
            rolling_hashes = (
                rolling_hashes * HASH_MULTIPLIER
                + padded[shift : shift + len(rolling_hashes)]
            )
        counts = np.maximum(self.counts - size + 1, 1)
        return splitmix64_finalise(
            rolling_hashes[concat_ranges(padded_offsets[:-1], counts)]
        ), counts_to_offsets(counts)

    def ngram_sets(self, size: int) -> tuple[pa.ListArray, np.ndarray]:
        """Return each text's distinct n-grams as zero-based dictionary ids, and the hash for each id."""
        ngrams, offsets = self.ngrams(size)
        encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
        vocab_size = len(encoded.dictionary)
        text_indices = np.repeat(np.arange(len(self.counts)), np.diff(offsets))
        pair_keys = np.sort(text_indices * vocab_size + encoded.indices.to_numpy())
        text_indices, ngram_ids = np.divmod(
            pair_keys[np.diff(pair_keys, prepend=-1) > 0], vocab_size
        )
        return (
            build_list_array(np.bincount(text_indices), ngram_ids),
            encoded.dictionary.to_numpy(),
        )

    def phrases(self, start_indices: np.ndarray, length: int) -> pa.Array:
        """Return the ``length`` words beginning at each of ``start_indices``, as bytes joined by single spaces."""
        buffers = [None, pa.py_buffer(self._edges), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges) - 1, buffers
        )
        lengths = np.full(len(start_indices), length)
        words = build_list_array(
            lengths, words_and_gaps.take(2 * concat_ranges(start_indices, lengths))
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary()))
