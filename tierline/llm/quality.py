"""Quality classifier using a factorisation machine over word, structure and metadata features.

Each feature has a weight and a short vector of latent factors. Pairwise interactions are modelled
as dot products of these vectors (Rendle, "Factorization machines", ICDM 2010). The sum over all
pairs equals half the difference between the squared sum and the sum of squares, so scoring is
linear in the number of features.

Feature extraction and scoring are distributed. Only training runs on the driver, using a sample of
bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.batches import (
    to_list_array,
    get_values_and_offsets,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from tierline.llm.labelled import sample_labelled, sigmoid
from tierline.llm.words import Words, count_per_text
from tierline.runtime import materialize

QUALITY_THRESHOLD = 0.3

_FEATURES_SCHEMA = (
    "struct<buckets: array<int>, values: array<float>, structure: array<float>>"
)
# Each pattern defines one structure feature: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "lower case": r"^\p{Ll}+$",
    "capitalized": r"^\p{Lu}",
    "shouted": r"\p{Lu}{2}",
    "with a digit": r"\d",
    "ending a sentence": r"[.!?]$",
    "with a symbol": r"[^\pL\pN.,]",
    "without a letter": r"^\PL+$",
}
_NUM_STRUCTURE_FEATURES = len(_WORD_PATTERNS) + 8


@dataclass(frozen=True)
class QualitySettings:
    """Sampling limits and training hyperparameters.

    The training sample is capped at ``examples_per_class`` documents per label and ``max_values``
    non-zero feature values in total. Words and metadata are hashed into ``buckets`` features.
    """

    examples_per_class: int = 5_000
    max_values: int = 8_000_000
    buckets: int = 1 << 16
    factors: int = 8
    steps: int = 600
    batch_size: int = 64
    learning_rate: float = 0.1
    penalty: float = 1e-3
    seed: int = 0


class SparseRows(NamedTuple):
    """Feature indices, values and row offsets in CSR format. Every row must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            self.features[indices], self.values[indices], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """``parameters`` has one column per feature: the weight in row 0, then the latent factors."""

    parameters: np.ndarray

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds for each row."""
        return self._forward(rows)[0]

    def gradient(
        self, rows: SparseRows, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the active features in ``rows`` and the gradient of the mean log loss for each."""
        margins, terms, sums = self._forward(rows)
        lengths = np.diff(rows.offsets)
        grads = np.repeat(sums, lengths, axis=1) - terms
        grads[0] = 1
        grads *= rows.values * np.repeat((sigmoid(margins) - labels) * weights, lengths)
        active, columns = np.unique(rows.features, return_inverse=True)
        return active, np.array([np.bincount(columns, grad) for grad in grads]) / len(
            labels
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.features, axis=1)
        terms *= rows.values
        sums = np.add.reduceat(terms, rows.offsets[:-1], axis=1)
        squares = np.add.reduceat(
            np.einsum("ij,ij->j", terms[1:], terms[1:]), rows.offsets[:-1]
        )
        return sums[0] + ((sums[1:] ** 2).sum(axis=0) - squares) / 2, terms, sums


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with the ``centre`` and ``scale`` used to standardize structure features."""

    machine: FactorisationMachine
    buckets: int
    metadata: tuple[str, ...]
    centre: np.ndarray
    scale: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 given the text and the row's metadata columns.

        Null text is scored as an empty string. Null metadata is treated as its own category.
        """
        return map_texts(
            self._score, "double", text, _hash_metadata(self.metadata, self.buckets)
        )

    def rows(self, features: pa.StructArray) -> SparseRows:
        """Build sparse rows of standardized structure features, a bias term and hashed features."""
        buckets, offsets = get_values_and_offsets(features.field("buckets"))
        values, _ = get_values_and_offsets(features.field("values"))
        dense = np.ones((len(features), _NUM_STRUCTURE_FEATURES + 1), np.float32)
        dense[:, :-1] = np.clip(
            (_get_structure_matrix(features) - self.centre) / self.scale, -4, 4
        )
        dense_idx = np.tile(
            self.buckets + np.arange(_NUM_STRUCTURE_FEATURES + 1), len(features)
        )
        insert_positions = np.repeat(offsets[:-1], _NUM_STRUCTURE_FEATURES + 1)
        return SparseRows(
            np.insert(buckets, insert_positions, dense_idx),
            np.insert(values, insert_positions, dense.ravel()),
            offsets + (_NUM_STRUCTURE_FEATURES + 1) * np.arange(len(offsets)),
        )

    def _score(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = self.rows(_extract_features(self.buckets, texts, metadata))
        return pa.array(sigmoid(self.machine.margins(rows)))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    settings: QualitySettings = QualitySettings(),
) -> QualityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in ``labels``.

    ``metadata`` lists additional columns to use as categorical features. If there are no training
    examples, the model scores every document 0.5.
    """
    tags = _hash_metadata(metadata, settings.buckets).alias("tags")
    tagged_df = documents.select("doc_id", "text", tags)
    sample = sample_labelled(
        tagged_df, labels, settings.examples_per_class, carried=["tags"]
    )
    extract = partial(_extract_features, settings.buckets)
    features = map_texts(extract, _FEATURES_SCHEMA, F.col("text"), F.col("tags")).alias(
        "features"
    )
    examples = sample.rows.select(
        F.hash("doc_id").alias("draw"), "doc_id", "label", features
    )
    examples = _collect_bounded_sample(
        materialize(examples, "features"), settings.max_values
    )

    features = examples["features"].combine_chunks()
    targets = examples["label"].to_numpy()
    structure = (
        _get_structure_matrix(features)
        if len(targets)
        else np.zeros((1, _NUM_STRUCTURE_FEATURES))
    )
    parameters = np.zeros(
        (1 + settings.factors, settings.buckets + _NUM_STRUCTURE_FEATURES + 1)
    )
    machine = FactorisationMachine(parameters)
    centre = structure.mean(axis=0)
    scale = structure.std(axis=0) + 0.01
    model = QualityModel(machine, settings.buckets, tuple(metadata), centre, scale)
    if len(targets):
        _train(
            machine, model.rows(features), targets, sample.weights(targets), settings
        )
    return model


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``score`` of its full text; see ``QualityModel.score``.

    Duplicate rows and rows with null ids are scored normally, and empty input produces empty
    output. Additional columns are ignored unless the model uses them as metadata.
    """
    score = model.score(F.col("text")).alias("score")
    return documents.select(F.col("doc_id").cast("bigint"), score)


def _hash_metadata(columns: Sequence[str], buckets: int) -> Column:
    hashes = [F.xxhash64(F.lit(name), F.col(name).cast("string")) for name in columns]
    return F.array(*[F.pmod(hash_col, buckets) for hash_col in hashes]).cast(
        "array<int>"
    )


def _extract_features(
    buckets: int, texts: pa.Array, metadata: pa.Array
) -> pa.StructArray:
    """Extract each text's hashed metadata, L2-normalized hashed words and structure features."""
    words = Words.of(texts)
    word_buckets = (words.hashes() % buckets).astype(np.int32)[words.codes]
    bucket_ids, counts, offsets = count_per_text(words.owners, word_buckets, len(texts))
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    values = np.log1p(counts)
    values = (values / np.sqrt(np.bincount(text_idx, values**2))[text_idx]).astype(
        np.float32
    )

    tags, tag_offsets = get_values_and_offsets(metadata)
    insert_positions = np.repeat(offsets[:-1], np.diff(tag_offsets))
    structure = _compute_structure_features(texts, words).astype(np.float32).ravel()
    arrays = (
        to_list_array(
            np.insert(bucket_ids, insert_positions, tags), offsets + tag_offsets
        ),
        to_list_array(np.insert(values, insert_positions, 1), offsets + tag_offsets),
        to_list_array(structure, _NUM_STRUCTURE_FEATURES * np.arange(len(offsets))),
    )
    return pa.StructArray.from_arrays(arrays, ["buckets", "values", "structure"])


def _compute_structure_features(texts: pa.Array, words: Words) -> np.ndarray:
    """Compute text, line and word lengths, repetition ratios, and word pattern frequencies."""
    codes, counts, offsets = words.counts()
    text_idx = np.repeat(np.arange(len(texts)), np.diff(offsets))
    n_words = np.bincount(text_idx, counts, len(texts))
    inv_n_words = 1 / np.maximum(n_words, 1)

    def mean_over_words(vocab_values: pa.Array) -> np.ndarray:
        values = vocab_values.to_numpy(zero_copy_only=False)[codes]
        return inv_n_words * np.bincount(text_idx, counts * values, len(texts))

    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, text_idx, counts)
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(words.owners) == 0)
    lines = pc.split_pattern(texts, "\n")
    n_lines = pc.list_value_length(lines).to_numpy()
    line_codes = lines.flatten().dictionary_encode().indices.to_numpy()
    line_text_idx = pc.list_parent_indices(lines).to_numpy()
    _, _, line_offsets = count_per_text(line_text_idx, line_codes, len(texts))
    matches = [
        pc.match_substring_regex(words.distinct, regex)
        for regex in _WORD_PATTERNS.values()
    ]
    statistics = [
        np.log1p(pc.utf8_length(texts).to_numpy()),
        inv_n_words,
        np.log1p(n_words / n_lines),
        np.diff(line_offsets) / n_lines,
        np.log1p(mean_over_words(pc.utf8_length(words.distinct))),
        inv_n_words * np.diff(offsets),
        inv_n_words * max_word_counts,
        inv_n_words
        * np.bincount(words.owners[1:][repeats_previous], minlength=len(texts)),
        *map(mean_over_words, matches),
    ]
    return np.column_stack(statistics)


def _get_structure_matrix(features: pa.StructArray) -> np.ndarray:
    return get_values_and_offsets(features.field("structure"))[0].reshape(
        -1, _NUM_STRUCTURE_FEATURES
    )


def _collect_bounded_sample(examples: DataFrame, max_values: int) -> pa.Table:
    """Collect examples in ``draw`` order, up to a total of ``max_values`` hashed feature values."""
    sizes = examples.select("draw", F.size("features.buckets").alias("size")).toArrow()
    sizes = sizes.sort_by("draw")
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_values
    ]
    if len(over_limit):
        examples = examples.where(F.col("draw") < int(over_limit[0]))
    return examples.toArrow().sort_by([("draw", "ascending"), ("doc_id", "ascending")])


def _train(
    machine: FactorisationMachine,
    rows: SparseRows,
    labels: np.ndarray,
    weights: np.ndarray,
    settings: QualitySettings,
) -> None:
    """Train in place with mini-batch AdaGrad, updating only the features active in each batch."""
    rng = np.random.default_rng(settings.seed)
    parameters = machine.parameters
    seen_features = np.unique(rows.features)
    parameters[1:, seen_features] = rng.normal(
        0, 0.01, (settings.factors, len(seen_features))
    )
    grad_sq_sums = np.full_like(parameters, 1e-4)
    for _ in range(settings.steps):
        batch = rng.integers(len(labels), size=settings.batch_size)
        active, grads = machine.gradient(
            rows.take(batch), labels[batch], weights[batch]
        )
        grads += settings.penalty * parameters[:, active]
        grad_sq_sums[:, active] += grads**2
        parameters[:, active] -= (
            settings.learning_rate * grads / np.sqrt(grad_sq_sums[:, active])
        )
