"""Detect licence notices with a paragraph classifier and verify them against templates.

A multinomial logistic regression on word unigrams and bigrams assigns each paragraph a licence
family or the class `unknown`. It is trained on notices augmented with noise and mixed with corpus
paragraphs, and its temperature and the unknown class's bias are calibrated on held-out examples.
A prediction is confirmed only if the paragraph also contains most of a template of that family.
Scanning requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    lit,
    struct,
    transform,
)

from claimloom.llm.fitting import SparseMatrix, minimise
from claimloom.llm.frames import (
    bounded_sample,
    apply_text_udf,
    map_text_chunks,
    text_or_empty,
    with_struct_fields,
)
from claimloom.llm.hashing import HashIndex, lengths_to_offsets
from claimloom.llm.licence_notices import (
    HARD_NEGATIVES,
    NOTICES,
    ALL_RIGHTS_RESERVED,
    Notice,
)
from claimloom.llm.tokens import SIGN, decode_texts, tokenize

UNKNOWN = "unknown"
# A line feed ends a paragraph if it follows a full sentence or precedes a line without words. Any
# other line feed is treated as line wrapping.
PARAGRAPH_BREAK_PATTERN = re.compile(
    r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[^\w\n]*\n))"
)
BRITISH, AMERICAN = tokenize(["licence licenced", "license licensed"]).hashes.reshape(
    2, -1
)

MAX_BACKGROUND_PARAGRAPHS = 2_000
VARIANTS_PER_NOTICE = 8
# Probability of dropping each n-gram from an augmented variant of a notice.
NOISE_RATE = 0.15
RIDGE_STRENGTH = 0.05
NOTICES_SCHEMA = (
    "notices array<struct<paragraph: int, family: string, probability: double, "
    "similarity: double, confirmed: boolean>>"
)


class NoticeTemplates:
    """Licence notices represented as n-gram sets, which also define the classifier's features."""

    def __init__(self, notices: Sequence[Notice]):
        self.families = [UNKNOWN, *sorted({notice.family for notice in notices})]
        self.labels = np.array(
            [self.families.index(notice.family) for notice in notices]
        )
        texts = [notice.text for notice in notices]
        self._words = HashIndex(np.unique(_words(texts)[1]))
        self._ngrams = np.unique(self._ngram_codes(texts)[1])
        self.width = len(self._ngrams)
        self.members = self.dense(self.features(texts))

        # IDF weighting: n-grams used by few families, such as a licence's name, weigh the most.
        self._used = (
            np.arange(len(self.families))[:, None] == self.labels
        ) @ self.members
        weights = self.members * np.log1p(len(self.families) / self._used.sum(axis=0))
        self._shares = (weights / weights.sum(axis=1, keepdims=True)).T

    def features(self, paragraphs: Sequence[str]) -> SparseMatrix:
        """Return binary n-gram features per paragraph. Surrounding text does not dilute a notice."""
        rows, codes = self._ngram_codes(paragraphs)
        columns = np.searchsorted(self._ngrams, codes)
        in_vocab = self._ngrams.take(columns, mode="clip") == codes
        flat_idx = np.sort(rows[in_vocab] * self.width + columns[in_vocab])
        flat_idx = flat_idx[np.diff(flat_idx, prepend=-1) != 0]
        return SparseMatrix(
            len(paragraphs), *np.divmod(flat_idx, self.width), np.ones(len(flat_idx))
        )

    def dense(self, features: SparseMatrix) -> np.ndarray:
        matrix = np.zeros((features.height, self.width), bool)
        matrix[features.rows, features.columns] = True
        return matrix

    def similarity(self, ngrams: np.ndarray) -> float:
        """Return the highest weighted fraction of any template that `ngrams` covers."""
        return self._shares[ngrams].sum(axis=0).max()

    def without(self, ngrams: np.ndarray, labels: list[int]) -> SparseMatrix:
        """Return a paragraph's features, excluding n-grams used only by the families in `labels`."""
        remaining = ngrams[np.delete(self._used[:, ngrams], labels, axis=0).any(axis=0)]
        return SparseMatrix(
            1, np.zeros(len(remaining), int), remaining, np.ones(len(remaining))
        )

    def similarity_beside(
        self, ngrams: np.ndarray, label: int, other_labels: list[int]
    ) -> float:
        """Return `similarity` to one family, capped by coverage of the n-grams `other_labels` lack.

        This stops an LGPL notice from confirming the GPL, whose template it almost fully contains.
        """
        weights = self._shares[:, self.labels == label]
        unique_weights = weights * ~self._used[other_labels].any(axis=0)[:, None]
        unique_coverage = unique_weights[ngrams].sum(axis=0) / np.maximum(
            unique_weights.sum(axis=0), 1e-9
        )
        return min(np.minimum(weights[ngrams].sum(axis=0), unique_coverage).max(), 1.0)

    def _ngram_codes(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        rows, hashes = _words(paragraphs)
        positions, word_ids = self._words.find(hashes)
        rows = rows[positions]
        bigram_starts = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = (word_ids[bigram_starts] + 1) * len(self._words) + word_ids[
            bigram_starts + 1
        ]
        return np.append(rows, rows[bigram_starts]), np.append(word_ids, bigrams)


@dataclass(frozen=True)
class LicenceModel:
    """Calibrated classifier with `weights` per n-gram and family, and per-family bias `offsets`."""

    templates: NoticeTemplates
    weights: np.ndarray
    offsets: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return each paragraph's probability distribution over `templates.families`."""
        return np.exp(_log_softmax(_logits(features, self.weights, self.offsets)))

    def predictions(self, ngrams: np.ndarray) -> Iterator[tuple[str, float, float]]:
        """Yield `(family, probability, template similarity)` for each family in a paragraph.

        After each prediction, the n-grams specific to the predicted families are removed and the
        remainder is reclassified, until `unknown` is the most likely class.
        """
        predicted: list[int] = []
        while True:
            logits = _logits(
                self.templates.without(ngrams, predicted), self.weights, self.offsets
            )
            logits[0, predicted] = -np.inf
            if not (label := int(logits.argmax())):
                return
            similarity = self.templates.similarity_beside(ngrams, label, predicted)
            yield self.templates.families[label], np.exp(
                _log_softmax(logits).max()
            ), similarity
            predicted.append(label)


def fit_licence_model(
    docs: DataFrame,
    notices: Sequence[Notice] = NOTICES,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
) -> LicenceModel:
    """Train on `notices`, with up to `max_background` paragraphs of `docs` as negative examples.

    One paragraph is sampled per document. Paragraphs that resemble a notice are not used as
    background. `docs` may be empty.
    """
    templates = NoticeTemplates(notices)
    sample = bounded_sample(
        docs.select("doc_id", text_or_empty().alias("text")), max_background
    )
    ngrams_df = map_text_chunks(
        sample, partial(_sample_paragraph_per_doc, templates), "ngrams array<int>"
    )
    ngrams = sorted(ngrams_df.toArrow()["ngrams"].to_pylist())
    background = np.zeros((len(ngrams) + 1, templates.width), bool)
    for row, columns in zip(background, ngrams):
        row[columns] = templates.similarity(columns) < 0.5

    rng = np.random.default_rng(0)
    training = _generate_examples(templates, background[::2], rng)
    held_out = _generate_examples(
        templates, np.vstack([background[1::2], background[-1:]]), rng
    )
    weights, biases = _fit_softmax(*training, templates)
    return _calibrate(LicenceModel(templates, weights, biases), *held_out)


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add `notices`, `families` and `licence` to `docs`, replacing existing columns of those names.

    `notices` lists each paragraph that the classifier assigns a family, and whether a template
    confirmed it. `families` holds the confirmed families, sorted. `licence` is the most likely of
    them, with a licence grant taking precedence over "all rights reserved", or `unknown` if there
    is none, as for empty or null text. A paragraph is examined if its probability of containing any
    notice is at least `min_probability`. It may name several licences; after the first, only
    confirmed ones are reported.
    """
    detect_notices = partial(_detect_notices, model, min_probability, min_similarity)
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    rank_keys = transform(
        confirmed,
        lambda notice: struct(
            notice["family"] != ALL_RIGHTS_RESERVED,
            notice["probability"],
            notice["family"].alias("family"),
        ),
    )
    return with_struct_fields(
        docs, apply_text_udf(detect_notices, NOTICES_SCHEMA)
    ).withColumns(
        {
            "families": array_sort(array_distinct(confirmed["family"])),
            "licence": coalesce(array_max(rank_keys)["family"], lit(UNKNOWN)),
        }
    )


def _words(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    tokens = tokenize(texts)
    is_word = tokens.shapes != SIGN
    hashes = tokens.hashes[is_word]
    for british, american in zip(BRITISH, AMERICAN):
        hashes[hashes == british] = american
    return tokens.rows[is_word], hashes


def _sample_paragraph_per_doc(
    templates: NoticeTemplates, piece: pa.RecordBatch
) -> dict:
    split_docs = [
        (len(text), PARAGRAPH_BREAK_PATTERN.split(text))
        for text in decode_texts(piece["text"])
    ]
    features = templates.features(
        [parts[length % len(parts)] for length, parts in split_docs]
    )
    offsets = lengths_to_offsets(np.bincount(features.rows, minlength=features.height))
    return {"ngrams": pa.ListArray.from_arrays(offsets, features.columns)}


def _detect_notices(
    model: LicenceModel,
    min_probability: float,
    min_similarity: float,
    piece: pa.RecordBatch,
) -> dict:
    split_docs = [
        PARAGRAPH_BREAK_PATTERN.split(text) for text in decode_texts(piece["text"])
    ]
    doc_offsets = lengths_to_offsets([len(parts) for parts in split_docs])
    features = model.templates.features(
        [part for parts in split_docs for part in parts]
    )
    has_notice = 1 - model.probabilities(features)[:, 0] >= min_probability

    notices: list[list[tuple]] = [[] for _ in split_docs]
    for paragraph_idx in np.flatnonzero(has_notice):
        row = np.searchsorted(doc_offsets, paragraph_idx, "right") - 1
        start, end = np.searchsorted(features.rows, [paragraph_idx, paragraph_idx + 1])
        predictions = model.predictions(features.columns[start:end])
        for rank, (family, probability, similarity) in enumerate(predictions):
            confirmed = similarity >= min_similarity
            if rank and not confirmed:
                break
            notices[row].append(
                (
                    paragraph_idx - doc_offsets[row],
                    family,
                    probability,
                    similarity,
                    confirmed,
                )
            )
    return {"notices": notices}


def _generate_examples(
    templates: NoticeTemplates, background: np.ndarray, rng: np.random.Generator
) -> tuple[SparseMatrix, np.ndarray]:
    """Return features and labels for noisy notices and hard negatives, followed by `background`.

    Half of the noisy variants are mixed with a random background paragraph.
    """
    hard_negatives = templates.dense(templates.features(HARD_NEGATIVES))
    variants = np.vstack([templates.members, hard_negatives]).repeat(
        VARIANTS_PER_NOTICE, axis=0
    )
    variants &= rng.random(variants.shape, np.float32) >= NOISE_RATE
    variants[::2] |= rng.choice(background, len(variants[::2]))
    matrix = np.vstack([variants, background])
    labels = templates.labels.repeat(VARIANTS_PER_NOTICE)
    rows, columns = np.nonzero(matrix)
    features = SparseMatrix(
        len(matrix), rows.copy(), columns.copy(), np.ones(len(rows))
    )
    return features, np.pad(labels, (0, len(matrix) - len(labels)))


def _fit_softmax(
    features: SparseMatrix, labels: np.ndarray, templates: NoticeTemplates
) -> tuple[np.ndarray, np.ndarray]:
    shape = templates.width + 1, len(templates.families)

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters.reshape(shape)[:-1]
        biases = parameters.reshape(shape)[-1]
        loss, residuals = _log_loss(_logits(features, weights, biases), labels)
        weight_grads = [
            features.transposed_times(column, templates.width) for column in residuals.T
        ]
        gradient = np.vstack(
            [
                np.transpose(weight_grads) + RIDGE_STRENGTH * weights,
                residuals.sum(axis=0),
            ]
        )
        return loss + RIDGE_STRENGTH * (weights**2).sum() / 2, gradient.ravel()

    fitted = minimise(
        loss_and_gradient, np.zeros(shape).ravel(), tolerance=1e-4
    ).reshape(shape)
    return fitted[:-1], fitted[-1]


def _calibrate(
    model: LicenceModel, features: SparseMatrix, labels: np.ndarray
) -> LicenceModel:
    """Fit the temperature and the unknown class's bias shift by minimising held-out log loss."""
    logits = _logits(features, model.weights, model.offsets)
    is_unknown = np.arange(logits.shape[1]) == 0

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        loss, residuals = _log_loss(
            parameters[0] * logits + parameters[1] * is_unknown, labels
        )
        return loss, np.array([(residuals * logits).sum(), residuals[:, 0].sum()])

    inv_temperature, shift = minimise(loss_and_gradient, np.array([1.0, 0.0]))
    biases = inv_temperature * model.offsets + shift * is_unknown
    return LicenceModel(model.templates, inv_temperature * model.weights, biases)


def _logits(
    features: SparseMatrix, weights: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    return np.transpose([features.times(column) for column in weights.T]) + biases


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def _log_loss(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    log_probs = _log_softmax(logits)
    one_hot = labels[:, None] == np.arange(logits.shape[1])
    return -log_probs[one_hot].sum(), np.exp(log_probs) - one_hot
