"""Convert raw documents to training token ids: filter, deduplicate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage takes the session, the previous stage's output and the data directory. Every stage but
the last preserves its input schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from swipewatch.llm import (
    exact_dedup,
    mixing,
    quality,
    queries,
    sentence_pieces,
    simhash,
)
from swipewatch.session import build_session
from swipewatch.sources.scratch import clear_scratch, materialize, new_scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labels in ``sf_dir``."""
    labels = queries.read_training_labels(spark, sf_dir, "quality")
    return quality.drop_low_quality(docs, labels, queries.QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target weights. Scarce sources repeat once per epoch."""
    budget = queries.MIXTURE_BUDGET
    epochs = queries.MIXTURE_EPOCHS
    sampled = mixing.mix_sources(docs, queries.MIXTURE, budget, epochs)
    return sampled.select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and flag whether the encoding round-trips."""
    return sentence_pieces.encode_documents(docs, queries.load_piece_model()).drop(
        "text"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), new_scratch_path(spark, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    run(spark, args.data).write.parquet(args.output)
    clear_scratch(spark)


if __name__ == "__main__":
    main()
