"""Encode text to token ids with the ``tokenizers`` library, caching per word where possible."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from roadwatch.llm.arrays import list_sums
from roadwatch.llm.words import Words

_PUNCTUATION = ".,;:!?#$%&*"
_MAX_KNOWN_WORDS = 1_000_000
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


class Encoder:
    """Text encoder that matches ``tokenizers`` output exactly, without adding special tokens.

    Many tokenizers drop whitespace and split trailing punctuation from words. For these, a text's
    ids are the concatenated ids of its words and punctuation, which repeat often enough to be
    worth caching. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = (
            " \tA\n\nword\r\v\f"
            + "  ".join(f"it's{mark}{mark}so" for mark in _PUNCTUATION)
            + " "
        )
        probe_words = (
            _pre_tokenize(pa.array([probe])).values().cast(pa.string()).to_pylist()
        )
        self.is_by_word = (
            self._tokenizer.pre_tokenizer is not None
            and self._pre_tokens(probe)
            == [
                pre_token
                for word in probe_words
                for pre_token in self._pre_tokens(word)
            ]
        )
        self._spelling = self._letter_spelling()
        self._known = pa.array([], pa.large_binary())
        self._known_ids = self._ids(self._known)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        if not self.is_by_word:
            ids = self._ids(texts)
            return ids.flatten().to_numpy(), ids.value_lengths().to_numpy()
        words = _pre_tokenize(texts)
        dict_encoded = words.values().dictionary_encode()
        # Look up cached words in the batch's dictionary to keep the hash table small.
        batch_idx = (
            pc.index_in(self._known, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)
        uncached_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached_words))
        cached_ids = pa.concat_arrays([self._known_ids, self._ids(uncached_words)])
        ids = cached_ids.take(cache_idx[dict_encoded.indices.to_numpy()])

        # Cap the cache size. Frequent words tend to appear early, so drop the newest entries.
        self._known = pa.concat_arrays([self._known, uncached_words])[:_MAX_KNOWN_WORDS]
        self._known_ids = cached_ids[:_MAX_KNOWN_WORDS]
        return ids.flatten().to_numpy(), list_sums(
            ids.value_lengths().to_numpy(), words.offsets
        )

    def _ids(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        A word of plain letters is a single pre-token, so it goes directly to the tokenizer model.
        """
        letters = set(self._spelling)
        translation_table = str.maketrans(self._spelling)
        tokenize = self._tokenizer.model.tokenize

        def encode_text(text: str) -> list[int]:
            if text and letters.issuperset(text):
                return [
                    token.id for token in tokenize(text.translate(translation_table))
                ]
            return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids

        flat_ids, offsets = array("I"), array("i", [0])
        for text in texts.cast(pa.large_string()).to_pylist():
            flat_ids.extend(encode_text(text))
            offsets.append(len(flat_ids))
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(flat_ids))

    def _letter_spelling(self) -> dict[str, str]:
        """Map each Latin letter with context-independent normalization to its normalized form."""
        letter_map = {}
        for letter in _LATIN_LETTERS:
            normalized = "".join(self._pre_tokens(letter))
            if self._pre_tokens(f"a{letter}{letter}a") == [
                f"a{normalized}{normalized}a"
            ]:
                letter_map[letter] = normalized
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            {} if any(token.content.isalpha() for token in added_tokens) else letter_map
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


def _pre_tokenize(texts: pa.Array) -> Words:
    return Words(
        pc.replace_substring_regex(texts, f"([A-Za-z])([{_PUNCTUATION}])", r"\1 \2")
    )
