"""Detect credentials using regex rules and formats learned from labelled credentials.

The rules match assignments to sensitive names, cloud access key ids and long hexadecimal strings.
To detect other secrets, a probabilistic automaton is inferred for each kind of labelled credential.
Every long run of credential characters in the corpus is a candidate. A candidate is reported if it
is much more likely under some automaton than under a background model of the corpus' ordinary
candidates, such as long words and host names. Rule matches are always reported, and their scores
help distinguish real keys from placeholders.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierline.llm.automata import Automaton, infer_automaton
from tierline.llm.batches import (
    Batches,
    select_id_and_text,
    map_texts,
    split_text_batches,
)
from tierline.runtime import map_batches

REDACTION_PLACEHOLDER = "[REDACTED]"
LEARNED_FORMAT_KIND = "format"

# A run of this length is a candidate even if all labelled credentials are longer.
_MIN_CANDIDATE_LENGTH = 16
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, format: string, bits: double, "
    "lead: bigint>>"
)
_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "bits": pa.float64(),
        "lead": pa.int64(),
    }
)
_ASCII_SIZE = 128


class SecretRule(NamedTuple):
    """A regex rule for detecting secrets.

    The last capture group of ``pattern`` is a secret if it has at least ``min_length`` characters.
    ``hint`` is a simpler prefilter pattern that must match every text containing such a secret.
    """

    kind: str
    pattern: re.Pattern
    min_length: int
    hint: str


SECRET_RULES = (
    SecretRule(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        12,
        r"(?i)password|passwd|secret|token|api_?key",
    ),
    SecretRule("access", re.compile(r"(AKIA[A-Z0-9]+)"), 18, "AKIA"),
    SecretRule("hex", re.compile(r"([0-9a-f]{16,})"), 16, "[0-9a-f]{16}"),
)


class Span(NamedTuple):
    """A detected secret between code point offsets ``start`` (inclusive) and ``end`` (exclusive).

    ``kind`` names the matching rule, or is ``"format"`` if no rule matched. ``format`` is the most
    likely learned format, and ``bits`` is its log2 likelihood ratio against the background model.
    The full rule match, including the name the secret is assigned to, begins ``lead`` code points
    before ``start``.
    """

    kind: str
    start: int
    end: int
    format: str | None = None
    bits: float | None = None
    lead: int = 0


@dataclass(frozen=True)
class SecretScanner:
    """Scan text for secrets using the rules and the learned ``formats``.

    ``ordinary`` is the background model, stored as log2 character bigram probabilities. Runs of at
    least ``min_length`` credential characters are candidates.
    """

    formats: Mapping[str, Automaton]
    ordinary: np.ndarray
    min_bits: float
    min_length: int = _MIN_CANDIDATE_LENGTH

    def spans(self, text: Column) -> Column:
        """Return detected secrets as ``Span`` records, sorted by start and then by rule order.

        Spans of different kinds may overlap. A candidate contained in a rule's span is not
        reported again. Null or empty text produces no spans.
        """

        def scan(texts: pa.Array) -> pa.Array:
            return pa.array(self._scan(texts), pa.list_(_SPAN_ARROW_TYPE))

        return map_texts(scan, _SPANS_SCHEMA, text)

    def redacted(
        self, text: Column, placeholder: str = REDACTION_PLACEHOLDER
    ) -> Column:
        """Replace secrets with ``placeholder``, merging overlapping or adjacent spans.

        Null text stays null.
        """

        def redact(texts: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), self._scan(texts), strict=True)
            return pa.array(
                [_redact(*pair, placeholder) for pair in pairs], pa.string()
            )

        return F.when(text.isNotNull(), map_texts(redact, "string", text))

    def _scan(self, texts: pa.Array) -> list[list[Span]]:
        if not self.formats:
            return [spans for _, spans in _apply_rules(texts)]
        results = []
        for text, spans in _apply_rules(texts):
            matches = _find_candidates(text, spans, self.min_length)
            candidates = [Span(LEARNED_FORMAT_KIND, *match.span()) for match in matches]
            scored = [self._scored(span, text) for span in (*spans, *candidates)]
            detected = [
                span
                for span in scored
                if span.kind != LEARNED_FORMAT_KIND or span.bits >= self.min_bits
            ]
            results.append(sorted(detected, key=lambda span: span.start))
        return results

    def _scored(self, span: Span, text: str) -> Span:
        value = text[span.start : span.end]
        score, name = max(
            (fmt.log_likelihood(value), name) for name, fmt in self.formats.items()
        )
        return span._replace(
            format=name, bits=score - self.ordinary[_encode_bigrams(value)].sum()
        )


def find_rule_matches(documents: DataFrame) -> DataFrame:
    """Return every ``secret`` matched by a rule, labelled with the rule's ``kind``."""

    def extract_secrets(batches: Batches) -> Batches:
        schema = pa.schema({"kind": pa.string(), "secret": pa.string()})
        for batch in split_text_batches(batches):
            records = [
                {"kind": span.kind, "secret": text[span.start : span.end]}
                for text, spans in _apply_rules(batch["text"])
                for span in spans
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return map_batches(
        select_id_and_text(documents).select("text"),
        extract_secrets,
        "kind string, secret string",
    )


def fit_secret_scanner(
    documents: DataFrame,
    credentials: DataFrame | None = None,
    examples_per_kind: int = 1_000,
    min_bits: float = 20.0,
    characters_per_kind: int = 128_000,
) -> SecretScanner:
    """Learn a format for each ``kind`` of ``secret`` and a background model of all ``documents``.

    If ``credentials`` is omitted, rule matches in the corpus are used as labelled examples. Each
    format is learned from at most ``examples_per_kind`` distinct secrets of any length, one per
    hash bucket, sampled until their total length reaches ``characters_per_kind``. A single secret
    longer than that is truncated. Null and empty secrets are skipped. If there are no examples,
    the scanner applies only the rules.

    Candidates may be as short as the shortest labelled secret, whether or not it was sampled.
    """
    labelled_df = find_rule_matches(documents) if credentials is None else credentials
    is_valid = F.col("kind").isNotNull() & (F.length("secret") > 0)
    secret_hash = F.xxhash64("secret")
    buckets = labelled_df.where(is_valid).groupBy(
        "kind", F.pmod(secret_hash, examples_per_kind)
    )
    sampled = F.min_by(
        F.substring("secret", 1, characters_per_kind), secret_hash
    ).alias("secret")
    examples: dict[str, list[str]] = {}
    min_length = _MIN_CANDIDATE_LENGTH
    for row in buckets.agg(
        sampled, F.min(F.length("secret")).alias("shortest")
    ).collect():
        examples.setdefault(row["kind"], []).append(row["secret"])
        min_length = min(min_length, row["shortest"])
    formats = {
        kind: infer_automaton(_sample_secrets(secrets, characters_per_kind))
        for kind, secrets in examples.items()
    }
    return SecretScanner(
        formats, _fit_background_model(documents, min_length), min_bits, min_length
    )


def scan_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return each row's ``doc_id`` and the ``spans`` in its full text; see ``SecretScanner.spans``.

    Duplicate rows and rows with null ids are scanned normally, other columns are ignored, and
    empty input produces empty output.
    """
    return select_id_and_text(documents).select(
        "doc_id", scanner.spans(F.col("text")).alias("spans")
    )


def _sample_secrets(secrets: list[str], char_budget: int) -> Iterator[str]:
    """Yield secrets until ``char_budget`` is exhausted, favouring short ones so that more fit."""
    for secret in sorted(secrets, key=lambda s: (len(s) * crc32(s.encode()), s)):
        if char_budget <= 0:
            return
        char_budget -= len(secret)
        yield secret


def _apply_rules(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    """Yield each text with the spans matched by all rules, sorted by start offset."""
    hints = zip(
        *[
            pc.match_substring_regex(texts, rule.hint).to_pylist()
            for rule in SECRET_RULES
        ]
    )
    for text, hint_matches in zip(texts.to_pylist(), hints, strict=True):
        spans = [
            _match_to_span(rule.kind, match)
            for rule, hint_matched in zip(SECRET_RULES, hint_matches, strict=True)
            if hint_matched
            for match in rule.pattern.finditer(text)
            if len(match[match.lastindex]) >= rule.min_length
        ]
        yield text, sorted(spans, key=lambda span: span.start)


def _match_to_span(kind: str, match: re.Match) -> Span:
    start, end = match.span(match.lastindex)
    return Span(kind, start, end, lead=start - match.start())


def _find_candidates(
    text: str, spans: list[Span], min_length: int
) -> Iterator[re.Match]:
    """Yield long runs of credential characters not contained in any of the sorted ``spans``."""
    span_idx = covered_end = 0
    for candidate in _candidate_pattern(min_length).finditer(text):
        while span_idx < len(spans) and spans[span_idx].start <= candidate.start():
            covered_end = max(covered_end, spans[span_idx].end)
            span_idx += 1
        if candidate.end() > covered_end and len(candidate[0]) >= min_length:
            yield candidate


@cache
def _candidate_pattern(min_length: int) -> re.Pattern:
    """Compile the candidate regex, including ``=`` padding but not leading or trailing dots.

    The lookahead rejects short runs early.
    """
    lookahead = f"(?=[A-Za-z0-9+/_.=-]{{{min_length - 1}}})"
    return re.compile(
        f"[A-Za-z0-9+/_-]{lookahead}(?:[A-Za-z0-9+/_.-]*[A-Za-z0-9+/_-])?={{0,2}}"
    )


def _encode_bigrams(text: str) -> np.ndarray:
    """Encode the bigrams of an ASCII string as integers, padding each end with a space."""
    codes = np.frombuffer(f" {text} ".encode(), np.uint8).astype(np.int64)
    return codes[:-1] * _ASCII_SIZE + codes[1:]


def _fit_background_model(documents: DataFrame, min_length: int) -> np.ndarray:
    """Estimate log2 character transition probabilities from all candidates in the corpus."""

    def count_bigrams(batches: Batches) -> Batches:
        counts = np.zeros(_ASCII_SIZE**2, np.int64)
        for batch in split_text_batches(batches):
            rule_results = _apply_rules(batch["text"])
            candidates = [
                m[0]
                for item in rule_results
                for m in _find_candidates(*item, min_length)
            ]
            if candidates:
                counts += np.bincount(
                    _encode_bigrams(" ".join(candidates)), minlength=len(counts)
                )
        yield pa.record_batch(
            {"pair": np.flatnonzero(counts), "times": counts[counts > 0]}
        )

    texts_df = select_id_and_text(documents).select("text")
    partial_counts_df = map_batches(
        texts_df, count_bigrams, "pair bigint, times bigint"
    )
    table = np.full((_ASCII_SIZE, _ASCII_SIZE), 0.5)
    for bigram, count in partial_counts_df.groupBy("pair").sum("times").collect():
        # Leave one occurrence out so a rare candidate cannot inflate its own background likelihood.
        table.flat[bigram] += count - 1
    return np.log2(table / table.sum(axis=1, keepdims=True)).ravel()


def _redact(text: str, spans: list[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start > cursor or not parts:
            parts.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return placeholder.join([*parts, text[cursor:]])
