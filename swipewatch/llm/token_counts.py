"""Token counting with a persistent cache, so each distinct text is encoded only once."""

import hashlib
import json
from functools import cached_property
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm.batches import Texts, map_texts, lengths_to_offsets, text_or_empty
from swipewatch.llm.groups import (
    join_salted_summary,
    filter_kept_documents,
    numbered,
    aggregate_with_salt_mask,
    text_key,
)
from swipewatch.sources.files import HadoopFileSystem
from swipewatch.sources.scratch import materialize

_CACHE_SCHEMA = "digest binary, n_tokens long"
_BATCH_BYTES = 8 << 20
_WORDS_PER_CALL = 2048


class TokenCounter:
    """Count tokens with a Hugging Face (``.json``) or SentencePiece (``.model``) tokenizer.

    Counts match the underlying library, with no special tokens added.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_bytes()
        self._is_json = Path(path).suffix == ".json"
        self._by_words = self._is_json and _splits_at_spaces(
            json.loads(self._definition)
        )

    @property
    def version(self) -> str:
        """Hash of the library version and tokenizer definition, used to invalidate the cache."""
        library = tokenizers if self._is_json else sentencepiece
        return hashlib.sha256(
            library.__version__.encode() + self._definition
        ).hexdigest()

    @cached_property
    def _tokenizer(self):
        if not self._is_json:
            return sentencepiece.SentencePieceProcessor(model_proto=self._definition)
        tokenizer = tokenizers.Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        ids = range(self._tokenizer.get_vocab_size())
        return np.array(
            [len(self._tokenizer.id_to_token(token_id)) for token_id in ids]
        )

    def __call__(self, texts: Texts) -> pa.Array:
        if self._by_words:
            return pa.array(self._count_by_words(texts))
        options = {"add_special_tokens": False} if self._is_json else {}
        counts = [
            len(self._tokenizer.encode(text, **options)) for text in texts.to_strings()
        ]
        return pa.array(counts, pa.int64())

    def _count_by_words(self, texts: Texts) -> np.ndarray:
        """Count tokens by encoding each distinct word in the batch once, with its leading space."""
        prev_byte = np.roll(texts.data, 1)
        words, first_word = texts.cut(
            (texts.data == 0x20) & (prev_byte > 0x20) & (prev_byte < 0x7F)
        )
        unique_words, inverse_idx = words.distinct()
        strings = unique_words.to_strings()
        ids = [np.empty(0, np.int32)]
        for start in range(0, len(strings), _WORDS_PER_CALL):
            chunk = strings[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
        token_starts = lengths_to_offsets(self._token_bytes[np.concatenate(ids)])
        tokens_per_word = np.diff(np.searchsorted(token_starts, unique_words.offsets))
        return np.diff(lengths_to_offsets(tokens_per_word[inverse_idx])[first_word])


def _splits_at_spaces(definition: dict) -> bool:
    """Return whether tokens preserve the input bytes and never span a word and the next space."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    plain_added_tokens = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition.get("added_tokens", [])
    )
    affixes = ("continuing_subword_prefix", "end_of_word_suffix", "unk_token")
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and not any(definition["model"].get(affix) for affix in affixes)
        and plain_added_tokens
    )


def _read_cached_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    if not HadoopFileSystem(spark, cache_dir).exists(cache_dir):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir).drop("run")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row of ``docs``.

    The cache is a Parquet table on shared storage, partitioned by tokenizer version and keyed by
    the text's SHA-256. Cache misses are deduplicated, encoded and appended eagerly; only those
    texts are sent to Python. Each run writes to its own directory, so concurrent runs are safe.

    Normalization does not affect tokenization: null becomes empty (0 bytes, 0 tokens) and invalid
    UTF-8 becomes U+FFFD. Null and duplicate ids are passed through.
    """
    spark = docs.sparkSession
    counter = TokenCounter(tokenizer_path)
    cache_dir = f"{cache_path.rstrip('/')}/tokenizer={counter.version}"
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    rows = numbered(texts.select("doc_id", text_key(), digest, n_bytes))
    unique_digests = materialize(
        aggregate_with_salt_mask(rows, "digest", "row", F.min("row").alias("holder"))
    )

    # Fetch each cache miss from one representative row to avoid skew from duplicate texts.
    cache_misses = unique_digests.join(
        _read_cached_counts(spark, cache_dir), "digest", "anti"
    )
    rows_to_encode = cache_misses.select(
        F.col("holder").alias("row"), F.lit(True).alias("kept")
    )
    n_tokens = map_texts(counter, F.col("text"), "long", _BATCH_BYTES).alias("n_tokens")
    new_counts = filter_kept_documents(
        texts, rows.join(rows_to_encode, "row", "left")
    ).select(digest, n_tokens)
    new_counts.write.parquet(f"{cache_dir}/run=r{uuid4().hex}")

    cached_counts = _read_cached_counts(spark, cache_dir)
    counts = (
        unique_digests.drop("holder")
        .join(cached_counts, "digest")
        .dropDuplicates(["digest"])
    )
    return join_salted_summary(rows, counts, "digest", "row").select(
        "doc_id", "n_bytes", "n_tokens"
    )
