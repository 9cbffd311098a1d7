"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from reviewtide.llm.arrays import to_binary_array, flatten_bytes
from reviewtide.llm.word_table import WordTable

ID_BYTES = 4
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
LATIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
LATIN_LETTERS = "".join(filter(LATIN_WORD_PATTERN.fullmatch, map(chr, range(256))))
PROBE_WORDS = (
    "The",
    "of",
    "it's",
    "end.",
    "a,b...",
    "12345",
    "(é)",
    "\N{COMBINING TILDE}a",
    "語",
)
PROBE_SEPARATORS = (
    " ",
    "   ",
    "\n",
    "\n\n",
    " \r\n\t",
    "\v",
    "\N{NBSP} ",
    " \N{EM SPACE}",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produces the same ids as tokenizing each full text, without adding special tokens.

    Most tokenizers never merge a word with the following space, comma or period, and normalize
    Latin words character by character. For those, each distinct word is encoded once per worker
    and cached, which is over ten times faster. If a probe shows that these properties do not hold,
    full texts are encoded instead. The tokenizer is broadcast, so executors do not need the file.
    """

    def __init__(self, spark: SparkSession, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._spelling = _spelling(tokenizer)
        # Workers reuse broadcast values across tasks, so the cache that tasks add here persists.
        self._state = spark.sparkContext.broadcast({"tokenizer": tokenizer})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null texts have no tokens."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._spelling
            else np.unique(offsets)
        )
        state = self._state.value
        if "table" not in state:
            state["table"] = WordTable(
                partial(_encode_word, state["tokenizer"], self._spelling)
            )
        ids, word_offsets = state["table"].look_up(data, boundaries)
        return ids, word_offsets[boundaries.searchsorted(offsets)]


def _encode_word(
    tokenizer: Tokenizer, spelling: list[str] | None, word: bytes
) -> list[int]:
    text = word.decode(errors="replace")
    if spelling and LATIN_WORD_PATTERN.fullmatch(text):
        return [
            token.id for token in tokenizer.model.tokenize(text.translate(spelling))
        ]
    return tokenizer.encode(text, add_special_tokens=False).ids


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the offsets of whitespace, commas and periods after a word."""
    space_positions = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] - np.uint8(ord("\t")) < 5))
        + 2
    )
    prev_bytes = data[space_positions - 1]
    follows_word = (prev_bytes > ord(" ")) & (
        (prev_bytes < 128) | ~np.isin(data[space_positions - 2], UNICODE_SPACE_BYTES)
    )
    punct_positions = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    follows_letter = data[punct_positions - 1] - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[follows_word]] = is_boundary[
        punct_positions[follows_letter]
    ] = is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _spelling(tokenizer: Tokenizer) -> list[str] | None:
    """Build a translation table from Latin-1 characters to model input; None if the probe fails."""
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    if not tokenizer.pre_tokenizer or any(
        re.search(r"^\w+$|[\s.,]", token) for token in added_tokens
    ):
        return None

    def pre_tokenize(text: str) -> str:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return "".join(
            part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
        )

    spelling = [pre_tokenize(chr(code_point)) for code_point in range(256)]
    word_pairs = map("".join, product(PROBE_WORDS, PROBE_SEPARATORS, PROBE_WORDS))
    probe_text = " ".join(
        [*word_pairs, LATIN_LETTERS, LATIN_LETTERS[::-1], "theAnd tHe"]
    )
    data, offsets = flatten_bytes(pa.array([probe_text]))
    words = to_binary_array(data, _find_word_boundaries(data, offsets)).to_pylist()
    per_word_ids = [
        token_id
        for word in words
        for token_id in _encode_word(tokenizer, spelling, word)
    ]
    return (
        spelling
        if per_word_ids == tokenizer.encode(probe_text, add_special_tokens=False).ids
        else None
    )
