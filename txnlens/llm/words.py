"""Word tokenization for batches of texts."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from txnlens.llm.arrays import (
    as_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

# Scripts written without spaces between words; each character is treated as a term.
_UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_TERM_SEPARATOR_PATTERN = r"[^\pL\pN\pM]+"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, dictionary-encoded as indices into a shared vocabulary.

    Anything that depends only on the word itself is computed once per vocabulary entry.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace (space, tab, LF, VT, FF, CR). Null text has no words."""
        return cls.from_lists(pc.ascii_split_whitespace(texts.fill_null("")))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from one list of tokens per text, dropping empty strings."""
        tokens = token_lists.flatten()
        encoded = tokens.dictionary_encode()
        empty_idx = np.flatnonzero(pc.binary_length(tokens).to_numpy() == 0)
        offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ids = np.delete(encoded.indices.to_numpy(), empty_idx)
        return cls(
            encoded.dictionary, ids, offsets - np.searchsorted(empty_idx, offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def text_numbers(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return vocab_hashes[self.ids]

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Join each range of words with single spaces."""
        words = self.vocabulary.cast(pa.string()).take(
            self.ids[concat_ranges(starts, lengths)]
        )
        return pc.binary_join(as_lists(lengths_to_offsets(lengths), words), " ")

    def terms(self) -> Self:
        """Retokenize into NFKD-normalized, case-folded alphanumeric terms."""
        normalized = pc.utf8_lower(
            pc.utf8_upper(pc.utf8_normalize(self.vocabulary, "NFKD"))
        )
        normalized = pc.replace_substring(normalized, "ß", "ss")
        spaced = pc.replace_substring_regex(
            normalized, _UNSPACED_SCRIPT_PATTERN, r" \1 "
        )
        vocab_terms = self.from_lists(
            pc.split_pattern_regex(spaced, _TERM_SEPARATOR_PATTERN)
        )
        counts = vocab_terms.counts[self.ids]
        ids = vocab_terms.ids[concat_ranges(vocab_terms.offsets[self.ids], counts)]
        return type(self)(
            vocab_terms.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )
