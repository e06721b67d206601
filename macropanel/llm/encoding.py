"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from macropanel.llm.corpus import WHITESPACE
from macropanel.llm.words import sum_segments, build_list_array, iter_slabs

MAX_REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 200
# End-of-word token suffix, for vocabularies that use one.
_WORD_END = "</w>"
_PROBE_TEXT = "".join(
    f"{gap}{gap}It's 42, né(e){gap}x, y.z. etc.) the end..." for gap in WHITESPACE
)


class TextEncoder:
    """Produce the same ids as ``tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer discards whitespace and splits punctuation from words, texts can be encoded word by word.
    Each distinct word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._ends_word = np.zeros(self.largest_id + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(_WORD_END)
            ]
        ] = True
        self._forget()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([" ".join([_PROBE_TEXT, *added_tokens])])
        self.by_word = np.array_equal(
            self._encode_by_word(probe)[0], self._encode_whole(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encoding.ids, np.uint32)
            for slab in iter_slabs(texts)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[slab].to_pylist(), add_special_tokens=False
            )
        ]
        return np.concatenate(encoded), np.array([len(ids) for ids in encoded])

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            self._forget()
        spaced_texts = pc.replace_substring_regex(
            texts.cast(pa.string()), "([a-zß-öø-ÿ])([.,])", r"\1 \2"
        )
        word_lists = pc.ascii_split_whitespace(spaced_texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), sum_segments(
            ids.value_lengths().to_numpy(), word_lists.offsets.to_numpy()
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any misses. ``words`` must be distinct."""
        # Build the hash table on the requested words, which are usually far fewer than the cached words.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        word_chunks = [self._words]
        id_chunks = [self._ids]
        for mask, encode in (
            ((cache_indices < 0) & is_alpha, self._encode_plain),
            ((cache_indices < 0) & ~is_alpha, self._encode_each),
        ):
            cache_indices[mask] = sum(map(len, word_chunks)) + np.arange(mask.sum())
            word_chunks.append(words.filter(mask))
            misses = word_chunks[-1].to_numpy(zero_copy_only=False).tolist()
            id_chunks += [
                encode(misses[i : i + _WORDS_PER_CALL])
                for i in range(0, len(misses), _WORDS_PER_CALL)
            ]
        self._words, self._ids = pa.concat_arrays(word_chunks), pa.concat_arrays(
            id_chunks
        )
        return self._ids.take(cache_indices)

    def _encode_plain(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as one string for speed, then split the ids at end-of-word tokens.

        Fall back to per-word encoding unless there is exactly one end-of-word token per word.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        ends = np.flatnonzero(self._ends_word[ids])
        return (
            build_list_array(np.diff(ends, prepend=-1), ids)
            if len(ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return build_list_array(counts, np.array(encoding.ids, np.uint32))

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )
