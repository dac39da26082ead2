"""Language-agnostic statistics on text structure."""

import string

import numpy as np

from swipewatch.llm.batches import (
    WHITESPACE,
    Texts,
    build_byte_lookup,
    get_parent_indices,
    splitmix64,
)

_LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": WHITESPACE,
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}

STATISTICS = [
    "log_words",
    "log_word_length",
    "log_words_per_line",
    *_BYTE_CLASSES,
    "short_words",
    "words_without_letters",
    "commonest_word",
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
]


def _count_repetitions(
    items: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's duplicate item count and the frequency of its most common item."""
    pairs, counts = np.unique(
        text_idx << 40 | items.astype(np.int64), return_counts=True
    )
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, pairs >> 40, counts)
    return np.bincount(pairs >> 40, counts - 1, n_texts), max_counts


def compute_text_statistics(texts: Texts) -> np.ndarray:
    """Return a row of ``STATISTICS`` per text. All but the first three are square roots of ratios."""
    n = len(texts)
    histogram = np.bincount(
        get_parent_indices(texts.offsets) * 256 + texts.data, minlength=256 * n
    )
    class_masks = np.array(
        [build_byte_lookup(members) for members in _BYTE_CLASSES.values()], float
    )
    byte_ratios = (
        class_masks @ histogram.reshape(n, 256).T / np.maximum(texts.lengths, 1)
    )

    words, first_word = texts.lower().words()
    n_words = np.diff(first_word)
    text_idx = get_parent_indices(first_word)
    word_ids = words.distinct()[1]
    has_letter = np.logical_or.reduceat(
        build_byte_lookup(_LETTERS)[words.data], words.offsets[:-1]
    )
    repeated_words, top_word_count = _count_repetitions(word_ids, text_idx, n)
    hashes = splitmix64(word_ids + 1)
    in_same_text = text_idx[:-2] == text_idx[2:]
    trigram_hashes = (
        splitmix64(splitmix64(3 * hashes[:-2] + hashes[1:-1]) + hashes[2:]) >> 24
    )
    word_counts = [
        np.bincount(text_idx, has_letter & (words.lengths <= 3), n),
        np.bincount(text_idx, ~has_letter, n),
        np.maximum(top_word_count - 1, 0),
        repeated_words,
        _count_repetitions(trigram_hashes[in_same_text], text_idx[2:][in_same_text], n)[
            0
        ],
    ]

    lines, first_line = texts.words(b"\n")
    n_lines = np.maximum(np.diff(first_line), 1)
    repeated_lines = _count_repetitions(
        lines.distinct()[1], get_parent_indices(first_line), n
    )[0]

    mean_word_length = np.bincount(text_idx, words.lengths, n) / np.maximum(n_words, 1)
    ratios = [
        *byte_ratios,
        *(word_counts / np.maximum(n_words, 1)),
        repeated_lines / n_lines,
    ]
    return np.column_stack(
        [*np.log1p([n_words, mean_word_length, n_words / n_lines]), *np.sqrt(ratios)]
    )
