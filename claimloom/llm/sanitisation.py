"""Mask personal identifiers and any co-occurring terms that could re-identify them.

A rare surname that only co-occurs with one email address reveals that address even after it is
masked. Following Sánchez and Batet (2016), a term's disclosure of an entity is their pointwise
mutual information as a fraction of the entity's information content:

    log(P(entity | term) / P(entity)) / -log P(entity)

It is 1 if the term implies the entity and 0 if they are independent. Probabilities are estimated
from document frequencies over the whole corpus. A term over the threshold is replaced with its
generalisation, or redacted if that is also over the threshold.

Every entity is scored, however rare. To dampen chance co-occurrences, P(entity | term) is smoothed
with a pseudo-count of half a document per term, containing the entity with probability P(entity).

A term co-occurs with an entity if both appear anywhere in the same document. Two optimisations
reduce the number of pairs without changing the result: terms too frequent to reach the threshold
are pruned, and entities with identical document sets, as in an address list, are scored only once.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    explode,
    first,
    lit,
    log,
    try_divide,
    xxhash64,
)

from claimloom.llm.frames import (
    apply_text_udf,
    map_text_chunks,
    row_key,
    aggregate_for_join,
    select_texts,
    with_struct_fields,
)
from claimloom.llm.hashing import HashIndex, distinct_per_row, mix, lengths_to_offsets
from claimloom.llm.identifiers import Span, find_identifiers
from claimloom.llm.sieve import BloomFilter, join_annotations, bloom_join
from claimloom.llm.tokens import SIGN, decode_texts, tokenize
from claimloom.operators.balancing import FAN_OUT_SLICE_ROWS, skew_join
from claimloom.session import MaterializedFrame, store
from claimloom.sources.scratch import ScratchSpace

CONTEXT_SCHEMA = "row_key long, entities array<string>, terms array<long>"
SANITISED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
REDACTION_PLACEHOLDER = "[REMOVED]"
PRIOR_DOCUMENT_COUNT = 0.5


@dataclass(frozen=True)
class SanitisationPolicy:
    """The disclosure threshold and the generalisation rules for risky terms.

    A term is risky if it co-occurs with an entity and its disclosure is at least `max_disclosure`.
    `taxonomy` maps single words to broader ones, such as a town to its region; it is serialised
    with each task. Any other word is generalised to its first two characters.
    """

    max_disclosure: float = 0.8
    taxonomy: Mapping[str, str] = field(default_factory=dict)


class _Terms(NamedTuple):
    """Words outside identifier spans. Text i's words are at `bounds[i]:bounds[i + 1]`."""

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    broader: np.ndarray


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return `docs` with sanitised `text` and the `spans` of the original text that were replaced.

    A span has a `kind`, a `start` and an exclusive `end` in code points. Identifiers become
    `[EMAIL]`, `[IP]`, `[CARD]` and `[PHONE]`. A risky term is masked throughout every document
    where it co-occurs with its entity, so documents without identifiers are unchanged.
    Null text becomes empty. Duplicate rows all count towards document frequencies, and an existing
    `spans` column is overwritten.
    """
    processor = _TextProcessor(policy)
    annotated, annotation_col = join_annotations(
        docs, row_key(), _find_risky_terms(docs, processor)
    )
    risky_terms = col(annotation_col)["risky"].alias("risky")
    return with_struct_fields(
        annotated, apply_text_udf(processor.sanitised, SANITISED_SCHEMA, risky_terms)
    ).drop(annotation_col)


def _find_risky_terms(docs: DataFrame, processor: _TextProcessor) -> MaterializedFrame:
    """Return each affected document's `risky` terms and generalisations for its entities."""
    texts = select_texts(docs, row_key().alias("row_key"))
    num_docs = docs.count()
    with ScratchSpace(docs.sparkSession) as scratch:
        pairs = scratch.keep(
            _build_entity_term_pairs(texts, processor, scratch, num_docs)
        ).frame
        pair_counts = pairs.groupBy("pair", "with_entity", "with_term").agg(
            F.sum("copies").alias("together")
        )
        is_risky = (
            _disclosure_ratio(col("together"), num_docs)
            >= processor.policy.max_disclosure
        )
        risky_pairs = bloom_join(
            pairs, scratch.keep(pair_counts.filter(is_risky).select("pair")), "semi"
        )
        return store(
            risky_pairs.groupBy("row_key").agg(collect_set("term").alias("risky"))
        )


def _build_entity_term_pairs(
    texts: DataFrame, processor: _TextProcessor, scratch: ScratchSpace, num_docs: int
) -> DataFrame:
    """Pair each document's entities with those of its terms that can reach the threshold."""

    def can_reach_threshold(entity_doc_count: Column) -> Column:
        """Rule out terms too frequent to qualify even if they occur in all the entity's documents."""
        max_fraction = F.pow(
            entity_doc_count / max(num_docs, 1), processor.policy.max_disclosure
        )
        return col("with_term") <= (num_docs + PRIOR_DOCUMENT_COUNT) * max_fraction

    contexts = map_text_chunks(texts, processor.contexts, CONTEXT_SCHEMA).groupBy(
        "row_key"
    )
    array_aggs = (first(name).alias(name) for name in ("entities", "terms"))
    contexts = scratch.keep(contexts.agg(count("*").alias("copies"), *array_aggs)).frame
    mentions = scratch.keep(_extract_entity_mentions(contexts)).frame
    max_entity_doc_count = mentions.agg(F.max("with_entity")).first()[0] or 0

    terms = contexts.select("row_key", explode("terms").alias("term"))
    term_filter = BloomFilter(scratch.keep(terms.select("term").distinct()), "term")
    count_terms = partial(processor.document_counts, term_filter)
    counts = map_text_chunks(
        texts, count_terms, "term long, documents long", _sum_term_counts
    ).groupBy("term")
    counts = counts.agg(F.sum("documents").alias("with_term"))
    counts = scratch.keep(counts.filter(can_reach_threshold(lit(max_entity_doc_count))))

    candidates = scratch.keep(bloom_join(terms, counts))
    pairs = skew_join(mentions, candidates, ["row_key"], slice_rows=FAN_OUT_SLICE_ROWS)
    pairs = pairs.filter(can_reach_threshold(col("with_entity")))
    return pairs.withColumn("pair", xxhash64("occurrences", "term")).drop("occurrences")


def _extract_entity_mentions(contexts: DataFrame) -> DataFrame:
    """Return one row per document and entity, deduplicated by document set (`occurrences`)."""
    mentions = contexts.select("row_key", "copies", explode("entities").alias("entity"))
    aggs = F.sum("copies").alias("with_entity"), bit_xor("row_key").alias("occurrences")
    entity_stats = aggregate_for_join(mentions, ["entity"], *aggs)
    return mentions.join(entity_stats.hint("merge"), "entity").drop("entity").distinct()


def _disclosure_ratio(cooccurrences: Column, num_docs: int) -> Column:
    """Compute a term's disclosure of an entity, or null if the entity is in every document."""
    prior = col("with_entity") / num_docs
    posterior = (cooccurrences + PRIOR_DOCUMENT_COUNT * prior) / (
        col("with_term") + PRIOR_DOCUMENT_COUNT
    )
    return try_divide(log(posterior / prior), -log(prior))


def _sum_term_counts(counts: pa.Table) -> pa.Table:
    totals = counts.group_by("term", use_threads=False).aggregate(
        [("documents", "sum")]
    )
    return totals.select(["term", "documents_sum"]).rename_columns(counts.column_names)


class _TextProcessor:
    """Implements the three passes over the texts: context extraction, term counting and masking."""

    def __init__(self, policy: SanitisationPolicy):
        self.policy = policy
        self._taxonomy = {
            word.lower(): generalisation
            for word, generalisation in policy.taxonomy.items()
        }
        words = tokenize(list(self._taxonomy))
        if not np.array_equal(words.rows, np.arange(len(self._taxonomy))):
            raise ValueError(
                "Each key of the taxonomy must be a single word or number."
            )
        self._listed = HashIndex(words.hashes)
        class_ids = np.unique(list(self._taxonomy.values()), return_inverse=True)[1]
        # Offset the taxonomy class ids into a range that no two-character prefix hashes to.
        self._classes = class_ids.astype(np.uint64) + (1 << 32)

    def contexts(self, batch: pa.RecordBatch) -> dict:
        """Return the entities, terms and generalisations of each document with an identifier."""
        texts = decode_texts(batch["text"])
        spans_by_row = {
            row: spans
            for row, text in enumerate(texts)
            if (spans := find_identifiers(text))
        }
        term_hashes, lengths = self._present(
            [texts[row] for row in spans_by_row], list(spans_by_row.values())
        )
        entities = (
            {f"{span.kind}:{span.value}" for span in spans}
            for spans in spans_by_row.values()
        )
        return {
            "row_key": batch["row_key"].take(np.array(list(spans_by_row), int)),
            "entities": [sorted(names) for names in entities],
            "terms": pa.ListArray.from_arrays(lengths_to_offsets(lengths), term_hashes),
        }

    def document_counts(self, term_filter: BloomFilter, batch: pa.RecordBatch) -> dict:
        """Count the batch's documents for each term or generalisation that passes `term_filter`."""
        texts = decode_texts(batch["text"])
        term_hashes, _ = self._present(
            texts, [find_identifiers(text) for text in texts]
        )
        hashes, counts = np.unique(term_hashes, return_counts=True)
        match_idx = term_filter.passing(hashes)
        return {"term": hashes[match_idx], "documents": counts[match_idx]}

    def sanitised(self, batch: pa.RecordBatch) -> dict:
        texts, masked_spans = [], []
        for text, risky_terms in zip(
            decode_texts(batch["text"]), batch["risky"].to_pylist()
        ):
            spans = find_identifiers(text)
            masks = [span._replace(value=f"[{span.kind.upper()}]") for span in spans]
            if risky_terms:
                masks += self._term_masks(text, spans, risky_terms)
                masks.sort(key=Span.order)
            texts.append(_replace_spans(text, masks))
            masked_spans.append([mask[:3] for mask in masks])
        return {"text": texts, "spans": masked_spans}

    def _term_masks(
        self, text: str, identifiers: list[Span], risky_terms: list[int]
    ) -> list[Span]:
        terms = self._terms([text], [identifiers])
        masks = []
        should_redact = np.isin(terms.broader, risky_terms)
        for i in np.flatnonzero(np.isin(terms.hashes, risky_terms)):
            word = text[terms.starts[i] : terms.ends[i]]
            generalisation = self._taxonomy.get(
                word.lower(), f"{word[:2]}*" if word[2:] else REDACTION_PLACEHOLDER
            )
            replacement = REDACTION_PLACEHOLDER if should_redact[i] else generalisation
            masks.append(
                Span("term", int(terms.starts[i]), int(terms.ends[i]), replacement)
            )
        return masks

    def _present(
        self, texts: list[str], identifiers: list[list[Span]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct terms and generalisations, flattened, and the count per text."""
        terms = self._terms(texts, identifiers)
        interleaved = np.column_stack([terms.hashes, terms.broader]).ravel()
        return distinct_per_row(interleaved, 2 * np.diff(terms.bounds))

    def _terms(self, texts: list[str], identifiers: list[list[Span]]) -> _Terms:
        tokens = tokenize(
            [_blank_spans(text, spans) for text, spans in zip(texts, identifiers)]
        )
        words = tokens.at(np.flatnonzero(tokens.shapes != SIGN))
        matches, taxonomy_idx = self._listed.find(words.hashes)
        words.initials[matches] = self._classes[taxonomy_idx]
        hashes = words.hashes.view(np.int64)
        generalisations = mix(words.initials).view(np.int64)
        bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1))
        return _Terms(bounds, words.starts, words.ends, hashes, generalisations)


def _replace_spans(text: str, masks: list[Span]) -> str:
    """Replace each span with its value, skipping spans nested inside another."""
    parts, cursor = [], 0
    for mask in masks:
        if mask.end > cursor:
            parts += text[cursor : mask.start], mask.value
            cursor = mask.end
    return "".join([*parts, text[cursor:]])


def _blank_spans(text: str, spans: list[Span]) -> str:
    """Replace the spans with spaces, preserving the offsets of the remaining text."""
    parts, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            parts.append(text[cursor : span.start].ljust(span.end - cursor))
            cursor = span.end
    return "".join([*parts, text[cursor:]])
