"""Jobs that run each operator with production settings on a full table in a corpus directory.

Large outputs are reported as checksums, so two runs or two stores can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm import quality, toxicity
from tierline.llm.chat_trees import build_chat_trees
from tierline.llm.fingerprints import fingerprint, serialize_sketch
from tierline.llm.labelled import is_held_out, training_labels
from tierline.llm.lattice_dedup import group_embeddings
from tierline.llm.mixing import Mixture, Target, fit_mixture, keyword_topic, word_count
from tierline.llm.packing import pack_examples
from tierline.llm.secret_scan import (
    LEARNED_FORMAT_KIND,
    SECRET_RULES,
    fit_secret_scanner,
    scan_secrets,
)
from tierline.llm.simhash import group_by_simhash
from tierline.llm.tables import read_corpus
from tierline.llm.token_shards import write_token_shards
from tierline.llm.tokenizing import default_tokenizer_file
from tierline.runtime import materialize, scratch_path

# Minimum fraction of the corpus tokens that a balanced mixture retains.
MIN_MIXTURE_SHARE = 0.5


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a hash of rule matches.

    Each span covers the rule's full match, so an assignment starts at the variable name.
    """
    documents = read_corpus(spark, data_dir, "documents")
    kinds = F.lit([*[rule.kind for rule in SECRET_RULES], LEARNED_FORMAT_KIND])

    def to_sortable_entry(span: Column) -> Column:
        start = span.start - span.lead
        serialized = F.concat_ws(":", span.kind, start, span.end).alias("written")
        return F.struct(start, F.array_position(kinds, span.kind), serialized)

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["written"], ","
        )

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.size(spans).cast("bigint").alias(f"n_{kind}")

    rule_spans = F.filter("spans", lambda span: span.kind != LEARNED_FORMAT_KIND)
    return scan_secrets(documents, fit_secret_scanner(documents)).select(
        "doc_id",
        *[count_spans(rule.kind) for rule in SECRET_RULES],
        F.sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans(LEARNED_FORMAT_KIND),
        F.array_max("spans.bits").alias("top_bits"),
    )


def wavelet_shards(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the corpus as token shards, then read them back and summarize each document."""
    documents = read_corpus(spark, data_dir, "documents")
    path = path or scratch_path(spark, "token-shards")
    stored_df = write_token_shards(
        documents, path, default_tokenizer_file()
    ).documents()
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def lattice_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label."""
    return group_embeddings(read_corpus(spark, data_dir, "embeddings"), within="label")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_corpus(spark, data_dir, "documents")
    documents = documents.withColumn("size_class", F.floor(F.log2(F.length("text"))))
    labels = training_labels(read_corpus(spark, data_dir, "labels"), "quality")
    model = quality.fit_quality_model(documents, labels, metadata=["size_class"])
    return _with_prediction(
        quality.score_quality(documents, model), quality.QUALITY_THRESHOLD
    )


def chat_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build prefix trees of all conversations, with tokens, positions, loss weights and attention."""
    return build_chat_trees(
        read_corpus(spark, data_dir, "conversations"), default_tokenizer_file()
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cell, token count, sampling probability and whether it was sampled."""
    metadata_df = read_corpus(spark, data_dir, "documents").select(
        *("doc_id", "source", "lang"),
        keyword_topic(F.col("text")).alias("topic"),
        word_count(F.col("text")).alias("n_tokens"),
    )
    metadata_df = materialize(metadata_df, "described")
    mixture = fit_balanced_mixture(metadata_df, F.col("topic"), F.col("n_tokens"))
    sampling_cols = F.col("rate").alias("probability"), (F.col("copies") > 0).alias(
        "sampled"
    )
    return mixture.draw(metadata_df).select(*metadata_df.columns, *sampling_cols)


def paragraph_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sketch. Texts with the same set of paragraphs have equal sketches."""
    documents = read_corpus(spark, data_dir, "documents")
    sketches = documents.select("doc_id", fingerprint(F.col("text")).alias("sketch"))
    return sketches.select(
        "doc_id", serialize_sketch(F.col("sketch")).alias("fingerprint"), "sketch"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with supporting evidence, using only training examples."""
    documents = read_corpus(spark, data_dir, "documents")
    labels = training_labels(read_corpus(spark, data_dir, "labels"), "toxic")
    model = toxicity.fit_toxicity_model(documents, labels)
    return _with_prediction(
        toxicity.score_toxicity(documents, model), toxicity.TOXICITY_THRESHOLD
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the position of each chunk."""
    return pack_documents(read_corpus(spark, data_dir, "documents")).drop("token_ids")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and its near-duplicate group."""
    groups = group_by_simhash(read_corpus(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_targets(topic: Column) -> list[Target]:
    """Return token share targets that rebalance sources most, then languages, then topics."""
    return [
        Target(topic, exponent=0.9),
        Target(F.col("lang"), exponent=0.8),
        Target(F.col("source"), exponent=0.5),
    ]


def fit_balanced_mixture(
    documents: DataFrame, topic: Column, tokens: Column
) -> Mixture:
    """Fit the balanced targets without oversampling, retaining at least ``MIN_MIXTURE_SHARE``."""
    return fit_mixture(
        documents, balanced_targets(topic), tokens, min_share=MIN_MIXTURE_SHARE
    )


def pack_documents(documents: DataFrame) -> DataFrame:
    """Pack documents, splitting them as needed to fill sequences, and checksum each chunk."""
    chunks = pack_examples(documents, default_tokenizer_file(), cut_to_fill=True)
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = "doc_tokens", "sequence_id", "offset"
    return chunks.select(
        "doc_id", "start", "length", checksum, *placement_cols, "token_ids"
    )


def _with_prediction(scored_df: DataFrame, threshold: float) -> DataFrame:
    return scored_df.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        *scored_df.drop("doc_id", "score").columns,
    )
