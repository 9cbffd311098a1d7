"""Small synthetic corpora for tests."""

import random

from reviewtide.cluster import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string"
SYLLABLES = [
    "an",
    "er",
    "ti",
    "on",
    "ble",
    "sh",
    "ré",
    "ü",
    "ing",
    "ou",
    "st",
    "ka",
    "mi",
    "zo",
]
COMMON_WORDS = ["the", "the", "the", "of", "of", "and", "to", "a", "in", "is"]


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic sentences in which about a third of the words are stop words."""
    rng = random.Random(seed)
    words = [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
            + "." * (rng.random() < 0.1)
        )
        for _ in range(n_words)
    ]
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "word"),
    (5, generate_text(5, 80)),
    (5, generate_text(5, 80)),
    (6, generate_text(5, 80)),
    (None, generate_text(5, 80)),
    (None, None),
    (-7, "naïve 語彙 🙂 \x00 zero\xa0width gap\r\nline <|endoftext|> ΟΔΟΣ İ"),
    (2**62, generate_text(8, 40_000)),
]


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    return create_local_df(spark, rows, schema).repartition(partitions)


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
