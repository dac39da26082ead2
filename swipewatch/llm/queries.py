"""Named queries that run the corpus operators on a data directory with production settings.

The directory contains ``documents.parquet`` (doc_id, text, lang, source) and ``labels.parquet``
(doc_id, quality, toxic). Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch.llm import (
    context_mixing,
    exact_dedup,
    mixing,
    pii,
    quality,
    sentence_pieces,
    simhash,
    toxicity,
)
from swipewatch.llm.labels import in_fold
from swipewatch.llm.piece_model import PieceModel
from swipewatch.llm.pii_candidates import KINDS
from swipewatch.llm.pii_examples import generate_synthetic_examples
from swipewatch.llm.token_counts import count_tokens
from swipewatch.sources.scratch import materialize, new_scratch_path
from swipewatch.sources.tables import table_path

TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
MIXTURE = mixing.MixtureConfig(
    domains={"web": 0.5, "books": 0.3, "news": 0.2},
    languages={"en": 0.5, "de": 0.16, "fr": 0.16, "es": 0.16, mixing.OTHER: 0.02},
    sources={
        "web": {f"src{number}": 1 for number in range(10)} | {mixing.OTHER: 1},
        "books": {f"src{number}": 1 for number in range(10, 15)},
        "news": {f"src{number}": 1 for number in range(15, 20)},
    },
)
MIXTURE_BUDGET = 0.8
MIXTURE_EPOCHS = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _is_held_out() -> Column:
    """Flag the third of the documents that is held out from classifier training."""
    return in_fold(3, 1)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~_is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    return PieceModel.load(_get_tokenizer_path("piece_bpe_32k.model", tokenizer_dir))


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those too long for one training sequence.

    Set ``spark.swipewatch.tokenCache`` to a path to persist the cache across runs. Otherwise, the
    run starts with an empty cache in its scratch directory.
    """
    cache_path = spark.conf.get(
        "spark.swipewatch.tokenCache", None
    ) or new_scratch_path(spark, "tokens")
    tokenizer_path = _get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = count_tokens(read_documents(spark, data_dir), tokenizer_path, cache_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being toxic. Evaluate on the ``held_out`` rows."""
    labels = read_training_labels(spark, data_dir, "toxic")
    return _to_predictions(
        toxicity.score_toxicity(read_documents(spark, data_dir), labels),
        TOXICITY_THRESHOLD,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster id."""
    docs = read_documents(spark, data_dir)
    clusters = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return clusters.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability of being high quality. Evaluate on the ``held_out`` rows."""
    labels = read_training_labels(spark, data_dir, "quality")
    return _to_predictions(
        quality.score_quality(read_documents(spark, data_dir), labels),
        QUALITY_THRESHOLD,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    model = pii.fit_span_model(generate_synthetic_examples(spark))
    return pii.find_personal_data(read_documents(spark, data_dir), model).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's predictability with language models trained on 90% of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(10, 0)
    scores = context_mixing.score_documents(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row for each time a document is sampled."""
    n_tokens = mixing.word_token_count().alias("n_tokens")
    docs = read_documents(spark, data_dir)
    doc_sizes = materialize(docs.select("doc_id", "lang", "source", n_tokens))
    sampled = mixing.mix_sources(
        doc_sizes, MIXTURE, MIXTURE_BUDGET, MIXTURE_EPOCHS, tokens=F.col("n_tokens")
    )
    return sampled.select("document.*", "domain", "epoch")


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = load_piece_model(tokenizer_dir)
    encoded = sentence_pieces.encode_documents(read_documents(spark, data_dir), model)
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        "text_key"
    )


EXACT_COPIES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY text)
"""
