"""From raw documents to packed training sequences, in five stages.

Each stage takes a session, the previous stage's output, and the corpus directory. Its result is
materialized as Parquet in the cluster's shared directory, so losing an executor only recomputes
part of one stage. Every stage except the last returns exactly the ``documents`` columns.
Null text is treated as empty, long text is never truncated, and empty input yields empty output.

Usage: ``python corpus_pipeline.py <corpus directory> <new output directory>``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.jobs import fit_balanced_mixture, pack_documents
from tierline.llm.labelled import training_labels
from tierline.llm.mixing import keyword_topic, word_count
from tierline.llm.secret_scan import fit_secret_scanner
from tierline.llm.simhash import drop_near_duplicates
from tierline.llm.tables import TABLE_COLUMNS, read_corpus
from tierline.llm.toxicity import drop_toxic, fit_toxicity_model
from tierline.runtime import materialize
from tierline.session import build_session

DOCUMENT_COLUMNS = TABLE_COLUMNS["documents"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a k-nearest-neighbour vote over labelled examples.

    Rows are classified by text only. Empty texts are kept, and nothing is dropped without labels.
    """
    labels = training_labels(read_corpus(spark, sf_dir, "labels"), "toxic")
    return drop_toxic(docs.select(*DOCUMENT_COLUMNS), fit_toxicity_model(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    scanner = fit_secret_scanner(docs)
    redacted = docs.select(
        *DOCUMENT_COLUMNS, scanner.redacted(F.col("text")).alias("safe")
    )
    n_chars = F.when(F.col("safe") != F.col("text"), F.length("safe")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumns({"text": F.col("safe"), "n_chars": n_chars}).select(
        *DOCUMENT_COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample at least half of the tokens to match the target source, language and topic shares.

    A group too small to reach its target is kept in full, and the others cover the shortfall.
    A null source or language forms its own group. Rows sharing an id are kept or dropped together.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    text = F.col("text")
    mixture = fit_balanced_mixture(docs, keyword_topic(text), word_count(text))
    return mixture.draw(docs).where("copies > 0").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece with its token ids."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds the documents and their labels"
    )
    parser.add_argument("output", help="a new Parquet folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
