"""Score toxicity with a k-nearest-neighbour classifier over labelled examples.

A few abusive words barely change the full-vocabulary TF-IDF vector of a long text, whose neighbours
merely share its language and topic. The vectors are therefore restricted to discriminative terms
(words and prefixes associated with toxicity in the examples), plus one pooled term that every word
counts towards. The pooled term keeps a text with an incidental match close to the clean examples.
Document frequencies are computed over the whole corpus.

A block-max index finds each text's exact nearest neighbours by cosine similarity. Their votes are
weighted by squared cosine and calibrated into a probability by a logistic regression fitted on
leave-one-out votes.

A text with no discriminative term may still contain abuse too rare to pass feature selection. It
falls back to a full scan of the examples using TF-IDF over all their words, and those votes are
calibrated separately.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierline.llm.batches import (
    Batches,
    BroadcastTable,
    select_id_and_text,
    to_list_array,
    get_values_and_offsets,
    map_texts,
    lengths_to_offsets,
    split_text_batches,
)
from tierline.llm.block_max import BlockMaxIndex
from tierline.llm.full_scan import FullScanIndex, Postings
from tierline.llm.labelled import sample_labelled, sigmoid
from tierline.llm.words import Words
from tierline.runtime import map_batches, materialize, materialize_with_metric

TOXICITY_THRESHOLD = 0.5

_PREFIX_LENGTHS = (4, 5, 6, 7)
_MAX_TERM_LENGTH = 64
_MINHASH_SIZE = 4
# The pooled term saturates at this count, so that no amount of harmless text can mask abuse.
_POOLED_WORDS = 100
_VECTOR_SCHEMA = "struct<terms: array<int>, weights: array<double>>"
_WORD_VECTOR_SCHEMA = "struct<terms: array<int>, weights: array<float>>"
_NEIGHBOUR_SCHEMA = "struct<doc_id: bigint, label: int, cosine: double>"
_PREDICTION_SCHEMA = f"struct<score: double, evidence: array<{_NEIGHBOUR_SCHEMA}>>"
# Prior logistic coefficients: intercept, clean vote weight and toxic vote weight.
_DEFAULT_CALIBRATION = (-1.0, -1.0, 1.0)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. ``examples_per_class`` bounds the model size.

    A term is selected if it is at least ``min_lift`` times as frequent in toxic examples as in
    clean ones, with a G-test statistic of at least ``min_significance``.
    """

    examples_per_class: int = 10_000
    min_lift: float = 10.0
    min_significance: float = 10.83
    neighbours: int = 15


@dataclass(frozen=True)
class TfIdf:
    """L2-normalized TF-IDF vectorizer over ``terms``, where a term like ``idi*`` is a prefix."""

    terms: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sorted term ids, with the pooled term last, and their weights."""
        words = Words.of(texts)
        terms, counts, offsets = _extract_terms(words, self.terms).counts()
        lengths = 1 + np.bincount(words.owners, minlength=len(texts))
        pooled_tf = lengths / (1 + lengths / _POOLED_WORDS)
        weights = np.insert(
            np.sqrt(counts) * self.idf[terms], offsets[1:], np.sqrt(pooled_tf)
        )
        terms = np.insert(terms, offsets[1:], len(self.terms))
        offsets += np.arange(len(offsets))
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        fields = to_list_array(terms, offsets), to_list_array(weights, offsets)
        return pa.StructArray.from_arrays(fields, ["terms", "weights"])


@dataclass(frozen=True)
class WordTfIdf:
    """L2-normalized TF-IDF vectorizer over whole ``words``."""

    words: pa.Array
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's sorted word ids and their weights."""
        terms, counts, offsets = _extract_terms(
            Words.of(texts), self.words, prefix_lengths=()
        ).counts()
        weights = np.sqrt(counts) * self.idf[terms]
        text_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        weights /= np.sqrt(np.bincount(text_indices, weights**2))[text_indices]
        fields = to_list_array(terms, offsets), to_list_array(
            weights.astype(np.float32), offsets
        )
        return pa.StructArray.from_arrays(fields, ["terms", "weights"])


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN classifier with its examples indexed by discriminative terms and by all words.

    ``calibration`` holds the coefficients that map votes to log-odds, first for the term index and
    then for the word index. The word index is large, so each task builds it from the broadcast
    ``example_words``. A model is therefore only valid within the Spark application that fitted it.
    """

    space: TfIdf
    index: BlockMaxIndex
    word_space: WordTfIdf
    example_words: BroadcastTable
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray

    def verdict(self, text: Column) -> Column:
        """Return a text's ``score`` from 0 to 1 and its neighbours, nearest first, as ``evidence``.

        A text that shares no term or word with any example, such as a null or empty one, has no
        evidence. Ties are broken by index order, which is deterministic across
        runs.
        """
        return map_texts(self._judge, _PREDICTION_SCHEMA, text)

    @cached_property
    def _word_index(self) -> FullScanIndex:
        return FullScanIndex(
            self._word_postings, len(self.doc_ids), len(self.word_space.words)
        )

    def _word_postings(self) -> Iterator[Postings]:
        for batch in self.example_words:
            terms, weights, offsets = _unpack_sparse_vectors(batch["words"])
            yield np.repeat(
                self._numbers(batch["doc_id"]), np.diff(offsets)
            ), terms, weights

    def _numbers(self, doc_ids: pa.Array) -> np.ndarray:
        return pc.index_in(doc_ids, value_set=pa.array(self.doc_ids)).to_numpy()

    def _leave_one_out(self, batches: Batches) -> Batches:
        """Yield the leave-one-out ``votes`` for each ``example``."""
        for batch in batches:
            self_indices = self._numbers(batch["doc_id"])
            has_term = _has_discriminative_term(batch["vector"])
            neighbours = self._nearest(
                batch["vector"], batch["words"].filter(~has_term), self_indices
            )
            votes = self._votes(*neighbours, has_term)
            yield pa.record_batch(
                [self_indices, pa.array(list(votes))], ["example", "votes"]
            )

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        vectors = self.space.vectors(texts)
        has_term = _has_discriminative_term(vectors)
        word_vectors = self.word_space.vectors(texts.filter(~has_term))
        neighbours, cosines, offsets = self._nearest(vectors, word_vectors)
        scores = sigmoid(
            self._votes(neighbours, cosines, offsets, has_term) @ self.calibration
        )
        evidence_fields = self.doc_ids[neighbours], self.labels[neighbours], cosines
        evidence = pa.StructArray.from_arrays(
            evidence_fields, ["doc_id", "label", "cosine"]
        )
        fields = pa.array(scores), to_list_array(evidence, offsets)
        return pa.StructArray.from_arrays(fields, ["score", "evidence"])

    def _search(
        self, vectors: pa.StructArray, word_vectors: pa.StructArray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        terms, weights, offsets = _unpack_sparse_vectors(vectors)
        word_results = self._word_index.nearest(
            *_unpack_sparse_vectors(word_vectors), k
        )
        for span, has_term in zip(
            map(slice, offsets, offsets[1:]), _has_discriminative_term(vectors)
        ):
            yield (
                self.index.nearest(terms[span], weights[span], k)
                if has_term
                else next(word_results)
            )

    def _nearest(
        self,
        vectors: pa.StructArray,
        word_vectors: pa.StructArray,
        self_indices: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened neighbour indices and cosines, and the offsets for each vector.

        ``word_vectors`` are the fallbacks, in order, for vectors with no discriminative term. If
        the vectors are examples, pass their indices as ``self_indices`` to exclude self-matches.
        """
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        candidates = self._search(vectors, word_vectors, self.neighbours + 1)
        for row, (indices, cosines) in enumerate(candidates):
            top_k = np.flatnonzero(
                indices != (-1 if self_indices is None else self_indices[row])
            )[: self.neighbours]
            results.append((indices[top_k], cosines[top_k]))
        neighbours, cosines = map(np.concatenate, zip(*results))
        return (
            neighbours,
            cosines,
            lengths_to_offsets([len(indices) for indices, _ in results[1:]]),
        )

    def _votes(
        self,
        neighbours: np.ndarray,
        cosines: np.ndarray,
        offsets: np.ndarray,
        has_term: np.ndarray,
    ) -> np.ndarray:
        """Build features per text and index: an intercept and log-scaled clean and toxic votes.

        All three are 0 for the index in which the text was not searched.
        """
        n_texts = len(offsets) - 1
        bins = (
            2 * np.repeat(np.arange(n_texts), np.diff(offsets))
            + self.labels[neighbours]
        )
        vote_totals = np.bincount(bins, cosines**2, 2 * n_texts).reshape(n_texts, 2)
        features = np.column_stack([np.ones(n_texts), np.log1p(vote_totals)])
        return np.hstack([features * has_term[:, None], features * ~has_term[:, None]])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``).

    If either class has no examples, no term is discriminative and every text uses the word index.
    """
    sample = sample_labelled(documents, labels, settings.examples_per_class)
    examples, class_sizes = _drop_near_duplicate_examples(sample.rows)
    term_tfidf, word_tfidf = _fit_vectorizers(
        documents, _build_vocabulary(examples, class_sizes, settings)
    )

    encoded = examples.select(
        *("doc_id", "label"),
        map_texts(term_tfidf.vectors, _VECTOR_SCHEMA, F.col("text")).alias("vector"),
        map_texts(word_tfidf.vectors, _WORD_VECTOR_SCHEMA, F.col("text")).alias(
            "words"
        ),
    )
    encoded = materialize(encoded, "vectors")
    table = encoded.drop("words").withColumn("draw", F.xxhash64("doc_id")).toArrow()
    # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
    top_terms = [
        max(
            zip(vector["weights"].as_py(), vector["terms"].as_py()[:-1]),
            default=(0, -1),
        )[1]
        for vector in table["vector"]
    ]
    table = table.take(np.lexsort((table["draw"].to_numpy(), top_terms)))
    doc_ids = table["doc_id"].to_numpy()
    targets = table["label"].to_numpy()
    index = BlockMaxIndex(
        *_unpack_sparse_vectors(table["vector"].combine_chunks()), len(term_tfidf.terms)
    )
    example_words = BroadcastTable(encoded.select("doc_id", "words"))

    indexes = (term_tfidf, index, word_tfidf, example_words)
    prior = np.tile(_DEFAULT_CALIBRATION, 2)
    model = ToxicityModel(*indexes, doc_ids, targets, settings.neighbours, prior)
    votes_df = map_batches(
        encoded, model._leave_one_out, "example int, votes array<double>"
    )
    votes = get_values_and_offsets(votes_df.toArrow().sort_by("example")["votes"])[
        0
    ].reshape(-1, len(prior))
    coefficients = _fit_logistic(
        votes, targets, sample.weights(targets), prior=model.calibration
    )
    return replace(model, calibration=coefficients)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``evidence``; see ``ToxicityModel.verdict``.

    Texts are not truncated. Duplicate rows and null ids are scored like any others, other columns
    are ignored, and empty input gives an empty result.
    """
    scored = select_id_and_text(documents).select(
        "doc_id", model.verdict(F.col("text")).alias("verdict")
    )
    return scored.select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, preserving all columns."""
    return documents.where(model.verdict(F.col("text"))["score"] < threshold)


def _unpack_sparse_vectors(
    vectors: pa.StructArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, offsets = get_values_and_offsets(vectors.field("terms"))
    return terms, get_values_and_offsets(vectors.field("weights"))[0], offsets


def _has_discriminative_term(vectors: pa.StructArray) -> np.ndarray:
    return pc.list_value_length(vectors.field("terms")).to_numpy() > 1


def _extract_terms(
    words: Words,
    vocabulary: pa.Array | None = None,
    prefix_lengths: tuple[int, ...] = _PREFIX_LENGTHS,
) -> Words:
    """Extract normalized words and their prefixes, restricted to ``vocabulary`` if given."""
    words = words.normalized()
    unique_words = words.distinct.cast(pa.string())
    lengths = pc.utf8_length(unique_words).to_numpy()
    source_codes = [np.flatnonzero(lengths <= _MAX_TERM_LENGTH)]
    terms = [unique_words.take(source_codes[0])]
    for length in prefix_lengths:
        source_codes.append(np.flatnonzero(lengths > length))
        prefixes = pc.utf8_slice_codeunits(
            unique_words.take(source_codes[-1]), 0, length
        )
        terms.append(pc.binary_join_element_wise(prefixes, "*", ""))
    terms = pa.concat_arrays(terms)
    vocabulary = terms.unique() if vocabulary is None else vocabulary
    term_ids = pc.index_in(terms, value_set=vocabulary)
    matched_codes = np.concatenate(source_codes)[
        term_ids.is_valid().to_numpy(zero_copy_only=False)
    ]
    return words.replaced(matched_codes, term_ids.drop_null().to_numpy(), vocabulary)


def _drop_near_duplicate_examples(examples: DataFrame) -> tuple[DataFrame, list[int]]:
    """Drop near-duplicates of earlier examples, and count the remaining examples by class.

    Otherwise every rare word in a heavily duplicated toxic text would appear discriminative.
    """
    minhashes = map_texts(_trigram_minhashes, "array<bigint>", F.col("text"))
    first_doc_id = F.min("doc_id").over(Window.partitionBy("label", "hash"))
    deduplicated = (
        examples.select("doc_id", "label", F.explode_outer(minhashes).alias("hash"))
        .withColumn("is_new", F.col("doc_id") == first_doc_id)
        .groupBy("doc_id", "label")
        .agg(F.avg(F.col("is_new").cast("int")).alias("novelty"))
        .where("novelty > 0.5")
    )
    counts = F.expr("array(count_if(label = 0), count_if(label = 1))")
    deduplicated, class_sizes = materialize_with_metric(
        deduplicated, "originals", counts
    )
    return examples.join(F.broadcast(deduplicated), "doc_id", "left_semi"), list(
        class_sizes
    )


def _trigram_minhashes(texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts)
    hashes = words.hashes().view(np.int64)[words.codes]
    sketches = []
    for start, stop in pairwise(
        np.searchsorted(words.owners, np.arange(len(texts) + 1))
    ):
        padded = np.pad(hashes[start:stop], (0, 2))
        sketches.append(
            np.unique(padded[:-2] + 3 * padded[1:-1] + 5 * padded[2:])[:_MINHASH_SIZE]
        )
    return pa.array(sketches, pa.list_(pa.int64()))


def _build_vocabulary(
    examples: DataFrame, class_sizes: list[int], settings: ToxicitySettings
) -> pa.Table:
    """Return discriminative (``telling``) terms and ``whole`` words, most significant first."""
    n_clean, n_toxic = class_sizes

    def entropy(*counts: Column) -> Column:
        def x_log_x(count: Column) -> Column:
            return count * F.ln(F.greatest(count, F.lit(1)))

        return x_log_x(sum(counts)) - sum(map(x_log_x, counts))

    clean, toxic = F.col("clean"), F.col("toxic")
    conditional_entropy = entropy(clean, toxic) + entropy(
        n_clean - clean, n_toxic - toxic
    )
    significance = 2 * (entropy(F.lit(n_clean), F.lit(n_toxic)) - conditional_entropy)
    has_min_lift = toxic * n_clean >= settings.min_lift * clean * n_toxic
    is_discriminative = (
        F.lit(all(class_sizes))
        & has_min_lift
        & (significance >= settings.min_significance)
    )
    return (
        map_batches(
            examples, _count_terms_by_class, "term string, clean bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .select(
            "term",
            significance.alias("significance"),
            is_discriminative.alias("telling"),
        )
        .withColumn("whole", ~F.col("term").endswith("*"))
        .where("telling OR whole")
        .toArrow()
        .sort_by([("significance", "descending"), ("term", "ascending")])
    )


def _fit_vectorizers(
    documents: DataFrame, vocabulary: pa.Table
) -> tuple[TfIdf, WordTfIdf]:
    terms = vocabulary["term"].combine_chunks()
    idf = _inverse_document_frequencies(documents, terms)
    term_ids, word_ids = (
        np.flatnonzero(vocabulary[name].to_numpy()) for name in ("telling", "whole")
    )
    return TfIdf(terms.take(term_ids), idf[term_ids]), WordTfIdf(
        terms.take(word_ids), idf[word_ids]
    )


def _count_terms_by_class(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        terms = _extract_terms(Words.of(batch["text"]))
        term_ids, _, offsets = terms.counts()
        bins = 2 * term_ids + np.repeat(batch["label"].to_numpy(), np.diff(offsets))
        counts = np.bincount(bins, minlength=2 * len(terms.distinct))
        yield pa.record_batch(
            {"term": terms.distinct, "clean": counts[::2], "toxic": counts[1::2]}
        )


def _inverse_document_frequencies(documents: DataFrame, terms: pa.Array) -> np.ndarray:
    count_fn = partial(_count_document_frequencies, terms)
    counts = map_batches(
        select_id_and_text(documents).select("text"),
        count_fn,
        "term bigint, texts bigint",
    )
    doc_freqs = np.zeros(len(terms) + 1)
    totals = counts.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    doc_freqs[totals["term"].to_numpy()] = totals["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _count_document_frequencies(terms: pa.Array, batches: Batches) -> Batches:
    """Count the texts containing each term; the id ``len(terms)`` holds the total text count."""
    doc_freqs = np.zeros(len(terms) + 1, np.int64)
    for batch in split_text_batches(batches):
        term_ids, _, _ = _extract_terms(Words.of(batch["text"]), terms).counts()
        doc_freqs += np.bincount(term_ids, minlength=len(doc_freqs))
        doc_freqs[-1] += len(batch)
    yield pa.record_batch(
        {"term": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression with damped Newton steps.

    Weak L2 regularization towards ``prior`` stabilizes the fit on separable or small datasets.
    """
    l2_penalty, coefficients = 0.1, prior
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (features.T * weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return coefficients
