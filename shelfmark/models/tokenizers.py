"""Tokenizers that convert a batch of texts to lists of token IDs. Null text is treated as an empty string."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property, lru_cache
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from shelfmark.models.arrays import sizes, to_lists
from shelfmark.settings import require

# The special tokens and limits of BERT-style vocabularies.
PAD = "[PAD]"
UNKNOWN = "[UNK]"
START = "[CLS]"
END = "[SEP]"
MAX_WORD_LENGTH = 100
MAX_TOKENS = 256

# Unicode punctuation, and every visible ASCII character other than a letter or digit.
_PUNCTUATION = r"[\p{P}!-/:-@\[-`{-~]"
_WORD_CHARACTERS = r"\pL\pN\pM"


class Tokenizer:
    """Base tokenizer. ``input`` preprocesses text in the JVM, and ``__call__`` completes tokenization in Python."""

    kind: ClassVar[str]
    token_type: ClassVar[pa.DataType] = pa.string()

    def input(self, text: Column) -> Column:
        return text

    def __getstate__(self) -> dict:
        """Return only the dataclass fields. Each worker rebuilds the cached lookup tables."""
        return {field.name: getattr(self, field.name) for field in fields(self)}


def fold_case(text: str) -> str:
    """Apply NFD normalization, strip nonspacing marks and lowercase the text, as uncased vocabularies expect."""
    return "".join(
        char
        for char in unicodedata.normalize("NFD", text)
        if unicodedata.category(char) != "Mn"
    ).lower()


@dataclass(frozen=True, eq=False)
class WordPieceTokenizer(Tokenizer):
    """Splits text on whitespace and punctuation, then greedily splits each word into subwords from left to right.

    An ``uncased`` tokenizer first applies ``fold_case``.
    """

    kind: ClassVar[str] = "word_pieces"
    tokens: list[str]
    max_length: int = MAX_TOKENS
    uncased: bool = False

    def __post_init__(self) -> None:
        require(
            self.max_length >= 2, f"max_length must leave room for {START} and {END}"
        )
        for token in (PAD, UNKNOWN, START, END):
            require(token in self.tokens, f"the vocabulary lacks {token}")

    @cached_property
    def _cut(self) -> Callable[[str], list[int]]:
        token_to_id = {token: token_id for token_id, token in enumerate(self.tokens)}
        tokenizer = tokenizers.Tokenizer(
            tokenizers.models.WordPiece(
                token_to_id, unk_token=UNKNOWN, max_input_chars_per_word=MAX_WORD_LENGTH
            )
        )
        pre_tokenizers = tokenizers.pre_tokenizers
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.WhitespaceSplit(),
                pre_tokenizers.Split(tokenizers.Regex(_PUNCTUATION), "isolated"),
            ]
        )
        normalize = fold_case if self.uncased else str
        return lru_cache(maxsize=1 << 18)(
            lambda text: tokenizer.encode(normalize(text)).ids
        )

    def pieces(self, texts: pa.Array) -> pa.ListArray:
        """Return all subword IDs for each text. Titles share most words, so each distinct word is tokenized once."""
        words = pc.split_pattern(texts.fill_null(""), " ")
        encoded_words = words.flatten().dictionary_encode()
        subword_ids = pa.array(
            [self._cut(word) for word in encoded_words.dictionary.to_pylist()],
            pa.list_(pa.int32()),
        )
        ids_per_word = subword_ids.take(encoded_words.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self.frame(self.pieces(texts))

    def frame(self, pieces: pa.ListArray) -> pa.ListArray:
        """Wrap each sequence in [CLS] and [SEP], truncating its subwords so the result fits ``max_length``."""
        lengths = sizes(pieces)
        truncated_lengths = np.minimum(lengths, self.max_length - 2)
        positions = np.arange(lengths.sum()) - np.repeat(
            np.cumsum(lengths) - lengths, lengths
        )
        ends = np.cumsum(truncated_lengths + 2)
        token_ids = np.full(
            truncated_lengths.sum() + 2 * len(truncated_lengths), -1, np.int32
        )
        token_ids[ends - truncated_lengths - 2], token_ids[ends - 1] = (
            self.tokens.index(START),
            self.tokens.index(END),
        )
        token_ids[token_ids < 0] = pieces.flatten().to_numpy()[
            positions < self.max_length - 2
        ]
        return to_lists(token_ids, truncated_lengths + 2)

    def count_unknown(self, token_ids: pa.ListArray) -> np.ndarray:
        is_unknown = token_ids.flatten().to_numpy() == self.tokens.index(UNKNOWN)
        return np.bincount(
            pc.list_parent_indices(token_ids).to_numpy()[is_unknown],
            minlength=len(token_ids),
        )


@dataclass(frozen=True, eq=False)
class HashingTokenizer(Tokenizer):
    """Hashes each lowercased alphanumeric word, in any script, to one of ``2 ** bits`` slots.

    The vocabulary is never pruned, so a large one only causes more hash collisions. ``tokens`` lists the slots seen
    in the training data, and only those have a row in the model. Words that hash to other slots are skipped.
    """

    kind: ClassVar[str] = "hashed_words"
    token_type: ClassVar[pa.DataType] = pa.int32()
    tokens: Sequence[int] = ()
    bits: int = 20

    def input(self, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(f"[{_WORD_CHARACTERS}]+"), 0)
        return transform(
            words,
            lambda word: shiftrightunsigned(xxhash64(word), 64 - self.bits).cast("int"),
        )

    @cached_property
    def _positions(self) -> np.ndarray:
        slot_to_id = np.full(1 << self.bits, -1, np.int32)
        slot_to_id[np.asarray(self.tokens, np.int64)] = np.arange(len(self.tokens))
        return slot_to_id

    def __call__(self, slots: pa.ListArray) -> pa.ListArray:
        return _known(slots, self._positions[slots.flatten().to_numpy()])


@dataclass(frozen=True, eq=False)
class WordTokenizer(Tokenizer):
    """Lowercasing word-level tokenizer for models with a fixed vocabulary. Out-of-vocabulary words are skipped."""

    kind: ClassVar[str] = "words"
    tokens: list[str]

    @cached_property
    def _vocabulary(self) -> pa.Array:
        return pa.array(self.tokens, pa.string())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = pc.split_pattern_regex(
            pc.utf8_lower(texts.fill_null("")), f"[^{_WORD_CHARACTERS}]+"
        )
        return _known(
            words,
            pc.index_in(words.flatten(), self._vocabulary).fill_null(-1).to_numpy(),
        )


def _known(words: pa.ListArray, token_ids: np.ndarray) -> pa.ListArray:
    """Group ``token_ids`` by text, dropping the negative IDs that mark out-of-vocabulary words."""
    text_indices = np.repeat(np.arange(len(words)), sizes(words))[token_ids >= 0]
    return to_lists(
        token_ids[token_ids >= 0], np.bincount(text_indices, minlength=len(words))
    )
