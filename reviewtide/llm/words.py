"""Vectorized word tokenization and n-gram hashing for batches of texts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from reviewtide.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    mix_hashes,
    sizes_to_offsets,
    concat_ranges,
)

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_ASCII_NORMALIZATION_TABLE = re.sub(
    rb"[^0-9a-z\x80-\xff]", b" ", bytes(range(256)).lower()
)


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each word occurrence, in order."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start of every window of ``width`` words that lies within a single text."""
        text_starts = self.offsets[:-1]
        return concat_ranges(
            text_starts, np.maximum(text_starts, self.offsets[1:] - width + 1)
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts have no words."""
    return _from_word_lists(pc.ascii_split_whitespace(texts.fill_null("")))


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase runs of letters, marks and digits. The vocabulary may have duplicates."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(
        data.tobytes().translate(_ASCII_NORMALIZATION_TABLE), np.uint8
    )
    tokenized = split_words(to_binary_array(normalized, offsets).view(pa.string()))
    # The regex is slow, so run it only on distinct words that still have non-alphanumeric characters.
    lowercased = pc.utf8_lower(tokenized.vocabulary)
    has_non_alnum = pc.invert(pc.utf8_is_alnum(lowercased))
    cleaned = pc.replace_substring_regex(
        lowercased.filter(has_non_alnum), r"[^\pL\pM\pN]+", " "
    )
    parts = pc.ascii_split_whitespace(
        pc.replace_with_mask(lowercased, has_non_alnum, cleaned)
    )
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    if len(is_word) == len(parts) and is_word.all():
        return tokenized._replace(vocabulary=parts.values)
    part_offsets = sizes_to_offsets(is_word)[parts.offsets.to_numpy()]
    starts = part_offsets[tokenized.codes]
    ends = part_offsets[tokenized.codes + 1]
    vocabulary = parts.values.filter(is_word)
    return TokenizedTexts(
        vocabulary,
        concat_ranges(starts, ends),
        sizes_to_offsets(ends - starts)[tokenized.offsets],
    )


def _from_word_lists(word_lists: pa.ListArray) -> TokenizedTexts:
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    # Splitting produces an empty string wherever a text begins or ends with a separator.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        offsets - empty_indices.searchsorted(offsets),
    )


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``width`` hashes."""
    n_windows = max(0, len(hashes) - width + 1)
    combined = hashes[:n_windows]
    for step in range(1, width):
        combined = mix_hashes(combined) + hashes[step : step + n_windows]
    return combined
