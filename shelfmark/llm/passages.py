"""Split texts into passages and extract a fixed-width feature vector for each."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfmark.llm import batches

PASSAGE_BYTES = 512

# ASCII character classes. Two more classes cover the remaining ASCII bytes and all non-ASCII bytes.
_CHAR_CLASSES = (
    " ",
    "\t\n\v\f\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "'\"()-",
)
_WHITE_KINDS = 2
_KIND_COUNT = len(_CHAR_CLASSES) + 2
_WORD_BUCKETS = 64
_WORD_LENGTHS = 16
_REPEAT_WIDTHS = (1, 2, 4)

NUM_FEATURES = _KIND_COUNT**2 + _WORD_BUCKETS + _WORD_LENGTHS + len(_REPEAT_WIDTHS) + 1


def passage_counts(n_bytes: np.ndarray) -> np.ndarray:
    """Return the number of equal-sized passages of at most ``PASSAGE_BYTES`` in each text.

    An empty text has one empty passage.
    """
    return np.maximum(-(-n_bytes // PASSAGE_BYTES), 1)


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature row for every passage of the non-null ``texts``, and the number of passages per text.

    The features are the relative frequencies of character-class bigrams, hashed words and word lengths, the fractions
    of repeated word n-grams, and the passage size, all square-root transformed. A word belongs to the passage in which
    it starts.
    """
    content, offsets = batches.utf8_bytes(texts)
    counts = passage_counts(n_bytes := np.diff(offsets))
    text_idx = np.repeat(np.arange(len(counts)), counts)
    passage_idx = batches.concat_ranges(np.zeros_like(counts), counts)
    sizes = np.diff(
        offsets[text_idx] + n_bytes[text_idx] * passage_idx // counts[text_idx],
        append=len(content),
    )
    byte_to_passage = np.repeat(np.arange(len(sizes)), sizes)

    def normalized_histogram(
        passage_ids: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        histogram = np.bincount(
            passage_ids * num_bins + bin_ids, minlength=len(sizes) * num_bins
        ).reshape(-1, num_bins)
        return (histogram / np.maximum(histogram.sum(axis=1, keepdims=True), 1)).astype(
            np.float32
        )

    char_classes = _char_class_table()[content]
    prev_classes = np.append(np.uint8(0), char_classes)
    prev_classes[offsets] = 0
    word_to_passage = byte_to_passage[
        (char_classes >= _WHITE_KINDS) & (prev_classes[:-1] < _WHITE_KINDS)
    ]
    words = batches.split_words(texts)
    word_hashes = words.distinct_hashes()[words.codes]
    length_bins = (
        np.minimum(pc.utf8_length(words.distinct).to_numpy(), _WORD_LENGTHS)[
            words.codes
        ]
        - 1
    )
    features = [
        normalized_histogram(
            byte_to_passage,
            prev_classes[:-1] * _KIND_COUNT + char_classes,
            _KIND_COUNT**2,
        ),
        normalized_histogram(
            word_to_passage, (word_hashes % _WORD_BUCKETS).view(np.int64), _WORD_BUCKETS
        ),
        normalized_histogram(word_to_passage, length_bins, _WORD_LENGTHS),
        *(
            _repeated_ngram_fraction(word_to_passage, word_hashes, n, len(sizes))
            for n in _REPEAT_WIDTHS
        ),
        sizes[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features, dtype=np.float32)), counts


def _char_class_table() -> np.ndarray:
    table = np.repeat(
        np.array([len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1], np.uint8), 128
    )
    for class_id, characters in enumerate(_CHAR_CLASSES):
        table[list(characters.encode())] = class_id
    return table


def _repeated_ngram_fraction(
    passage_ids: np.ndarray, word_hashes: np.ndarray, n: int, num_passages: int
) -> np.ndarray:
    """Return the fraction of each passage's word n-grams that duplicate an earlier n-gram in that passage."""
    num_ngrams = max(len(word_hashes) - n + 1, 0)
    within_passage = passage_ids[:num_ngrams] == passage_ids[n - 1 : n - 1 + num_ngrams]
    ngram_hashes = (
        batches.sequence_hash(word_hashes[i : i + num_ngrams] for i in range(n))[
            within_passage
        ]
        >> 32
    )
    keys = np.sort(
        passage_ids[:num_ngrams][within_passage] << 32 | ngram_hashes.view(np.int64)
    )
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_passages
    )
    return (
        duplicate_counts
        / np.maximum(np.bincount(keys >> 32, minlength=num_passages), 1)
    )[:, None]
