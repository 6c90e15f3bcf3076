"""Labelled data for the classifiers: the train/holdout split and size-capped stratified samples."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import text_or_empty
from tierline.runtime import materialize
from tierline.scale.joins import union_by_name

NUM_FOLDS = 5
CLASSES = (0, 1)


@dataclass(frozen=True)
class LabelledSample:
    """Materialized ``rows`` (``doc_id``, ``label``, ``text``) and class sizes before sampling."""

    rows: DataFrame
    class_sizes: np.ndarray

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return sample weights with mean 1 that restore the class proportions before sampling."""
        weights = (
            self.class_sizes[labels]
            / np.bincount(labels, minlength=len(CLASSES))[labels]
        )
        return weights / weights.mean() if len(weights) else weights


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% fold held out for evaluation."""
    return F.crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS == 0


def training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the training split as (``doc_id``, ``label``), using ``label_col`` as the label."""
    return labels.where(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_labelled(
    documents: DataFrame, labels: DataFrame, per_class: int, carried: Sequence[str] = ()
) -> LabelledSample:
    """Sample up to ``per_class`` documents per label by id hash, keeping the ``carried`` columns.

    Labels other than 0 and 1, or with no matching document, are ignored. Rows are deduplicated by
    id: conflicting labels resolve to 1, and the lexicographically smallest text is kept.
    """
    valid_labels = (
        labels.select(F.col("doc_id").cast("bigint"), F.col("label").cast("int"))
        .where(F.col("label").isin(*CLASSES))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    valid_labels = materialize(valid_labels, "labels")
    class_sizes = dict(valid_labels.groupBy("label").count().collect())
    class_samples = [
        valid_labels.where(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        for label in CLASSES
    ]
    content = F.struct(text_or_empty(), *carried).alias("content")
    rows = (
        documents.select(F.col("doc_id").cast("bigint"), content)
        .join(F.broadcast(union_by_name(*class_samples)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("content").alias("content"))
        .select("doc_id", "label", "content.*")
    )
    return LabelledSample(
        materialize(rows, "examples"),
        np.array([class_sizes.get(label, 0) for label in CLASSES]),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -logits))
