"""Feature extraction for the quality classifier. Features are language-independent and need no vocabulary."""

import numpy as np
import pyarrow as pa

from macropanel.llm.words import WordIndex

# Byte classes whose fractions of a text are used as features; all other bytes form one additional class.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"'\"()-",
    b"#*$%&@~^",
    b"|/\\_=+",
    b"<>[]{}",
]
# Inclusive upper bounds of the word length bins, in bytes; longer words form one additional bin.
WORD_LENGTH_BINS = [3, 6, 12, 24]
N_FEATURES = len(BYTE_CLASSES) + 1 + len(WORD_LENGTH_BINS) + 1 + 4


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per full text: byte class, word length and repetition fractions, and inverse word count.

    A square root transform is applied to stabilise the variance of the fractions.
    """
    words = WordIndex(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    byte_to_class = bytes(
        next(
            (index for index, members in enumerate(BYTE_CLASSES) if byte in members),
            len(BYTE_CLASSES),
        )
        for byte in range(256)
    )
    classes = np.frombuffer(words.data.translate(byte_to_class), np.uint8)[
        1 : words.origins[-1]
    ]
    repeats_previous_word = (np.diff(hashes, prepend=np.uint64(0)) == 0) & (
        np.diff(text_indices, prepend=-1) == 0
    )
    fractions = [
        _compute_class_fractions(
            classes, len(BYTE_CLASSES) + 1, np.diff(words.origins)
        ),
        _compute_class_fractions(
            np.searchsorted(WORD_LENGTH_BINS, words.ends - words.starts),
            len(WORD_LENGTH_BINS) + 1,
            words.counts,
        ),
        _compute_class_fractions(repeats_previous_word, 2, words.counts)[:, 1],
        *[_compute_repeated_ngram_fraction(*words.ngrams(size)) for size in (2, 5)],
        1 / (1 + words.counts),
    ]
    return np.sqrt(np.column_stack(fractions))


def _compute_class_fractions(
    classes: np.ndarray, n_classes: int, counts: np.ndarray
) -> np.ndarray:
    """Return the fraction of each class per text. ``counts`` gives each text's number of consecutive entries."""
    flat_indices = np.repeat(np.arange(len(counts)) * n_classes, counts) + classes
    class_counts = np.bincount(flat_indices, minlength=len(counts) * n_classes).reshape(
        -1, n_classes
    )
    return class_counts / np.maximum(counts, 1)[:, None]


def _compute_repeated_ngram_fraction(
    ngrams: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in the same text."""
    counts = np.diff(offsets)
    # Pack the text index into the high bits so that a single sort orders the n-grams within every text.
    index_bits = np.uint64(len(counts).bit_length())
    text_indices = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    sorted_keys = np.sort(
        text_indices << (np.uint64(64) - index_bits) | ngrams >> index_bits
    )
    return _compute_class_fractions(
        np.append(False, sorted_keys[1:] == sorted_keys[:-1]), 2, counts
    )[:, 1]
