"""Per-text statistics for a batch of texts, computed on the executors."""

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtide.llm.arrays import (
    flatten_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from reviewtide.llm.words import TokenizedTexts

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "caseless",
    "digit",
    "space",
    "punctuation",
    "other",
)
# Punctuation used in prose, as opposed to markup, tables and code.
PUNCTUATION = ".,;:!?'\"()-–—‘’“”„«»¿¡…。、，！？"
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


def compute_base_counts(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    """Compute the reference-free counts defined in :func:`reviewtide.llm.quality.assess_quality`."""
    raw_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(sizes_to_offsets(word_lengths)[words.offsets]),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": np.diff(
            _find_repeated_words(words).searchsorted(words.offsets)
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _find_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Return the positions of words in n-grams that occur more than once in the same text."""
    starts = words.window_starts(REPEAT_WINDOW)
    base = max(1, len(words.vocabulary))
    keys = offsets_to_parent_indices(words.offsets)[starts]
    for step in range(REPEAT_WINDOW):
        if keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + words.codes[starts + step]
    order = np.argsort(keys)
    group_starts, group_ends = find_run_bounds(keys[order])
    repeat_starts = starts[
        order[np.repeat(group_ends - group_starts > 1, group_ends - group_starts)]
    ]
    is_repeated = np.zeros(len(words.codes), bool)
    for step in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + step] = True
    return np.flatnonzero(is_repeated)


def count_character_classes(texts: pa.Array) -> np.ndarray:
    """Return one row per text with its character count for each of ``CHARACTER_CLASSES``."""
    joined = str(flatten_bytes(texts)[0], "utf-8")
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    class_lookup = np.zeros(int(code_points.max(initial=127)) + 1, np.uint8)
    for code_point in (*range(128), *np.unique(code_points[code_points > 127])):
        class_lookup[code_point] = CHARACTER_CLASSES.index(
            character_class(chr(code_point))
        )
    classes_by_text = np.split(
        class_lookup[code_points], np.cumsum(pc.utf8_length(texts).to_numpy())[:-1]
    )
    return np.array(
        [
            np.bincount(classes, minlength=len(CHARACTER_CLASSES))
            for classes in classes_by_text
        ]
    )


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return {"Ll": "lower", "Lu": "upper", "Lt": "upper"}.get(category, "caseless")
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    return "punctuation" if character in PUNCTUATION else "other"


def normalize_words(words: TokenizedTexts) -> TokenizedTexts:
    """Lowercase the words and strip leading and trailing punctuation."""
    normalized = pc.utf8_lower(
        pc.utf8_trim(words.vocabulary, PUNCTUATION)
    ).dictionary_encode()
    return TokenizedTexts(
        normalized.dictionary, normalized.indices.to_numpy()[words.codes], words.offsets
    )


def count_listed_words(
    words: TokenizedTexts, word_lists: list[list[str]]
) -> Iterator[np.ndarray]:
    """Yield a count matrix for each word list, with one row per text and one column per word.

    Matrices are built lazily, one at a time. The vocabulary of ``words`` must have no duplicates.
    """
    target_words = pa.array(
        [word for word_list in word_lists for word in word_list], words.vocabulary.type
    )
    codes = (
        pc.index_in(target_words, words.vocabulary)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    is_target = pc.is_in(words.vocabulary, target_words).to_numpy(zero_copy_only=False)[
        words.codes
    ]
    n_texts = len(words.offsets) - 1
    keys = (
        words.codes[is_target].astype(np.int64) * n_texts
        + offsets_to_parent_indices(words.offsets)[is_target]
    )
    keys, counts = np.unique(keys, return_counts=True)
    for list_start, list_end in pairwise(
        sizes_to_offsets([len(word_list) for word_list in word_lists])
    ):
        starts, ends = (
            keys.searchsorted((codes[list_start:list_end] + step) * n_texts)
            for step in (0, 1)
        )
        matrix = np.zeros((n_texts, list_end - list_start), np.int64)
        indices = concat_ranges(starts, ends)
        matrix[
            keys[indices] % n_texts,
            offsets_to_parent_indices(sizes_to_offsets(ends - starts)),
        ] = counts[indices]
        yield matrix


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance (0 to 1) from each row of ``counts`` to the ``reference`` distribution."""
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    divergence = (
        _entropy((probs + reference) / 2) - (_entropy(probs) + _entropy(reference)) / 2
    )
    return np.sqrt(np.maximum(divergence, 0))


def _entropy(probs: np.ndarray) -> np.ndarray:
    return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)
