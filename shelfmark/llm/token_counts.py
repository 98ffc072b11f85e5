"""Count tokens with a persistent cache, so each distinct text is encoded once per tokenizer across all runs."""

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    unhex,
)

from shelfmark.llm import batches
from shelfmark.llm.corpus import coalesce_empty
from shelfmark.llm.workspace import materialize_result, workspace
from shelfmark.operators.shipping import broadcast_once
from shelfmark.sources import storage
from shelfmark.sources.versions import read_folders

CACHE_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"
MAX_TOKENIZER_BYTES = 64 << 20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CHUNK_BYTES = 16 << 20
_ENCODE_BATCH_BYTES = 32 << 10


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    cache_dir: str,
    normalize: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (a cache hit from an earlier run) for every row.

    ``tokenizer_file`` is a local ``.json`` file for the tokenizers library or a SentencePiece ``.model``. Counts cover
    the full text, without added special tokens, truncation or padding. Null text is treated as an empty string,
    which has 0 tokens. ``normalize`` may transform the text further, and both counts are computed on its output.

    The cache is a Parquet table keyed by the SHA-256 of the normalized text and a digest of the tokenizer file and
    library version. Cache misses are deduplicated, encoded and appended. Entries are immutable, so an interrupted
    or repeated append is safe. Empty input returns no rows and leaves the cache unchanged.
    """
    spark = documents.sparkSession
    tokenizer = _Tokenizer.read(Path(tokenizer_file))
    tokenizer_digest = tokenizer.digest()
    contents = documents.select(
        "doc_id", coalesce(normalize(coalesce_empty()), lit("")).alias("text")
    ).withColumns(
        {
            "content_digest": unhex(sha2("text", 256)),
            "tokenizer_digest": lit(tokenizer_digest),
        }
    )
    cache_key = ["tokenizer_digest", "content_digest"]
    digests = materialize_result(
        contents.select(
            "doc_id", octet_length("text").cast("bigint").alias("n_bytes"), *cache_key
        ),
        "digests",
    )
    cache = read_folders(
        spark, [cache_dir] if storage.exists(spark, cache_dir) else [], CACHE_SCHEMA
    )
    cache = cache.filter(col("tokenizer_digest") == tokenizer_digest).dropDuplicates(
        cache_key
    )

    with workspace(spark, "token-counts") as scratch:
        cache_lookup = scratch.store(
            digests.groupBy(*cache_key)
            .agg(F.min("doc_id").alias("doc_id"))
            .join(cache, cache_key, "left")
        )
        counts = cache_lookup.filter("n_tokens IS NOT NULL").select(
            *cache_key, "n_tokens", lit(True).alias("cached")
        )
        # Include doc_id in the join key to avoid skew from heavily duplicated texts.
        join_key = struct("doc_id", "content_digest").alias("copy")
        misses = cache_lookup.filter("n_tokens IS NULL").select(join_key)
        if not misses.isEmpty():
            texts = contents.select(join_key, *cache_key, "text").join(
                misses.hint("shuffle_hash"), "copy"
            )
            new_counts = scratch.store(
                texts.select(
                    *cache_key, _token_count(tokenizer).alias("n_tokens")
                ).dropDuplicates(cache_key)
            )
            new_counts.hint("rebalance").write.partitionBy("tokenizer_digest").mode(
                "append"
            ).parquet(cache_dir)
            counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
        counts = materialize_result(counts, "token-counts")
    return digests.join(counts, cache_key).select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


@dataclass(frozen=True, eq=False)
class _Tokenizer:
    library: str
    definition: bytes

    @classmethod
    def read(cls, path: Path) -> "_Tokenizer":
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        if path.stat().st_size > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large to send to every task")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def digest(self) -> str:
        return hashlib.sha256(
            f"{self.library} {version(self.library)}\n".encode() + self.definition
        ).hexdigest()

    def count(self, texts: pa.Array) -> np.ndarray:
        if self._word_starts is None:
            return self._lengths(texts)
        return _count_tokens_by_word(texts, self._word_starts, self._lengths)

    def _lengths(self, texts: pa.Array) -> np.ndarray:
        chunks = batches.chunk_texts([texts], _ENCODE_BATCH_BYTES)
        return np.array(
            [
                len(tokens)
                for chunk in chunks
                for tokens in self._encode(chunk.to_pylist())
            ],
            np.int64,
        )

    @cached_property
    def _word_starts(self) -> np.ndarray | None:
        return (
            _independent_word_starts(json.loads(self.definition))
            if self.library == "tokenizers"
            else None
        )

    @cached_property
    def _encode(self) -> Callable[[list[str]], list]:
        if self.library == "sentencepiece":
            return partial(
                sentencepiece.SentencePieceProcessor(
                    model_proto=self.definition
                ).encode,
                num_threads=1,
            )
        # Spark already runs one task per core, and each extra thread would keep its own word cache.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return partial(tokenizer.encode_batch_fast, add_special_tokens=False)


def _token_count(tokenizer: _Tokenizer) -> Column:
    broadcast_tokenizer = broadcast_once(tokenizer)

    @arrow_udf("bigint")
    def count(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches.chunk_texts(text_batches, _CHUNK_BYTES):
            yield pa.array(broadcast_tokenizer.get().count(texts))

    return count(make_valid_utf8("text"))


def _independent_word_starts(config: dict) -> np.ndarray | None:
    """Return a mask of bytes that guarantee a new token starts at the preceding space, or None if unsupported.

    A plain byte-level tokenizer always splits before a space followed by a letter or digit, regardless of context.
    """
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    may_span_words = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in added_tokens
    )
    if not is_plain_byte_level or may_span_words or config.get("normalizer"):
        return None
    # 0xC3 to 0xDF are the UTF-8 lead bytes for U+00C0 to U+07FF, a range that contains no whitespace.
    is_word_start = np.array(
        [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xDF for byte in range(256)]
    )
    is_word_start[[token["content"].encode()[0] for token in added_tokens]] = False
    return is_word_start


def _count_tokens_by_word(
    texts: pa.Array,
    is_word_start: np.ndarray,
    count_fn: Callable[[pa.Array], np.ndarray],
) -> np.ndarray:
    """Return the same counts as ``count_fn(texts)``, encoding each distinct word in the batch only once."""
    content, offsets = batches.utf8_bytes(texts)
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[:-2] = (content[:-1] == ord(" ")) & is_word_start[content[1:]]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    encoded_words = words.dictionary_encode()
    cumulative_counts = np.zeros(len(boundaries), np.int64)
    np.cumsum(
        count_fn(encoded_words.dictionary)[encoded_words.indices.to_numpy()],
        out=cumulative_counts[1:],
    )
    return np.diff(cumulative_counts[np.searchsorted(boundaries, offsets)])
