"""Cluster near-duplicate documents using MinHash LSH banding.

Comparing all pairs in a bucket is quadratic and unnecessary, since a connected component needs only
one link per member. Links are instead found in three steps, each limited to the buckets that still
span several components:

1. Compare every document with one pivot, the most central document it shares a bucket with.
2. While large buckets remain and keep shrinking, compare the members of each with a new pivot.
3. Compare the remaining members with those of the bucket's other components. Buckets that are still
   large, for example because many pages share only boilerplate, are first re-keyed on their
   members' rarest shingles (prefix filtering), which loses no links.

Bucket sizes are not capped, so the result matches an all-pairs comparison within every bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    max_by,
    struct,
)

from claimloom.llm.components import connected_components
from claimloom.llm.frames import aggregate_for_join, select_texts
from claimloom.llm.minhash import MinHash
from claimloom.llm.sieve import bloom_join
from claimloom.llm.survivors import filter_kept_documents
from claimloom.session import MaterializedFrame, store
from claimloom.sources.scratch import ScratchSpace

# A bucket is large if resolving it would take more than this many comparisons per member.
LARGE_BUCKET_THRESHOLD = 4
# Pivot rounds continue while they link at least this fraction of the documents in large buckets.
MIN_PROGRESS_RATIO = 0.25
PAIR_COLUMNS = ["doc_id", "other_id"]
DIGEST_COLUMNS = ["digest_high", "digest_low"]
BUCKET_ENTRY_COLUMNS = [
    "bucket",
    "doc_id",
    "n_shingles",
    "centrality",
    "signature",
    "shareable",
]


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than the shingle size
    has a single shingle of all its words. Every link is verified on the full shingle sets.
    `component_id` is the minimum id in the connected component, and that document is kept.

    Documents without words are never linked. Neither are rows with a null id, which are kept and
    have a null component. Rows that share an id form a single node with all of their links.
    """
    texts = select_texts(docs, col("doc_id").cast("long"))
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.keep(minhash.sketches(texts)).frame
        unique_sketches, duplicate_links = _deduplicate_sketches(sketches, scratch)
        components = _ComponentLinker(
            minhash, scratch, unique_sketches, texts, duplicate_links
        ).run()
        labelled = _with_components(sketches.select("doc_id", "n_shingles"), components)
        result = labelled.withColumnRenamed("component", "component_id")
        return store(result.withColumn("kept", expr("doc_id <=> component_id"))).frame


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate `docs`, keeping one document per component of `near_duplicate_groups`."""
    return filter_kept_documents(docs, near_duplicate_groups(docs, minhash))


def _deduplicate_sketches(
    sketches: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and links from its duplicates to that sketch."""
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_sketches = linkable.groupBy(*DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("holders"),
        *(first(name).alias(name) for name in ("n_shingles", "buckets", "signature")),
    )
    materialized = scratch.keep(unique_sketches).frame
    roots = materialized.filter(col("holders") > 1).select(
        *DIGEST_COLUMNS, col("doc_id").alias("root")
    )
    return (
        materialized,
        scratch.keep(
            linkable.join(roots, DIGEST_COLUMNS).select("doc_id", "root")
        ).frame,
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = df.join(components.toDF("doc_id", "root"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("root", "doc_id")).drop("root")


def _with_pivots(entries: DataFrame) -> DataFrame:
    """Attach each bucket's most central entry as `pivot`, and drop the pivot's own row."""
    pivot = F.max(struct("centrality", "doc_id", "signature")).alias("pivot")
    pivots = aggregate_for_join(entries, ["bucket"], pivot)
    return entries.join(pivots, "bucket").filter(col("doc_id") != col("pivot.doc_id"))


def _estimate_large_bucket_docs(entries: MaterializedFrame) -> int:
    """Estimate the number of documents in large buckets, excluding the pivot's component."""
    large_entries = entries.frame.filter(
        (col("outsiders") > LARGE_BUCKET_THRESHOLD) & ~col("leads")
    )
    return (
        entries.rows and large_entries.agg(approx_count_distinct("doc_id")).first()[0]
    )


class _ComponentLinker:
    """Merges components in `groups`, a node-to-root mapping, until no bucket can add a link."""

    def __init__(
        self,
        minhash: MinHash,
        scratch: ScratchSpace,
        sketches: DataFrame,
        texts: DataFrame,
        links: DataFrame,
    ):
        self.rule = minhash
        self.scratch = scratch
        self.groups = links
        members = self._bucket_sharers(sketches)
        member_ids = members.view(lambda df: df.select("doc_id"))
        self.members = members.frame
        self.texts = scratch.keep(bloom_join(texts, member_ids, "semi")).frame

    def run(self) -> DataFrame:
        entries = self.members.withColumn("bucket", explode("buckets"))
        entries = entries.withColumn("shareable", col("n_shingles")).select(
            *BUCKET_ENTRY_COLUMNS
        )
        best_pivots = (
            self._near_pivots(entries).groupBy("doc_id").agg(F.max("pivot")["doc_id"])
        )
        self._merge(self._confirmed(best_pivots))

        unresolved = self._unsettled(entries)
        while large_bucket_doc_count := _estimate_large_bucket_docs(unresolved):
            large_buckets = unresolved.frame.filter(
                col("outsiders") > LARGE_BUCKET_THRESHOLD
            )
            small_buckets = unresolved.frame.filter(
                col("outsiders") <= LARGE_BUCKET_THRESHOLD
            ).select(*BUCKET_ENTRY_COLUMNS)
            pairs = self._near_pivots(large_buckets).filter(~col("leads"))
            links = self._confirmed(
                pairs.select("doc_id", "pivot.doc_id").toDF(*PAIR_COLUMNS).distinct()
            )
            if links.rows < MIN_PROGRESS_RATIO * large_bucket_doc_count:
                unresolved = self._unsettled(
                    small_buckets.union(self._prefix_entries(large_buckets))
                )
                break
            self._merge(links)
            non_pivots = self.scratch.keep(
                _with_pivots(large_buckets).select(*BUCKET_ENTRY_COLUMNS)
            ).frame
            unresolved = self._unsettled(small_buckets.union(non_pivots))

        if unresolved.rows and (links := self._links_across(unresolved.frame)).rows:
            self._merge(links)
        return self.groups

    def _bucket_sharers(self, sketches: DataFrame) -> MaterializedFrame:
        """Return the documents that share a bucket with another, along with their shared buckets.

        Centrality is the total size of those buckets. It is highest for the original text from
        which a cluster of near-duplicates was derived.
        """
        entries = sketches.select("doc_id", explode("buckets").alias("bucket"))
        shared_buckets = self.scratch.keep(
            entries.groupBy("bucket").count().filter(col("count") > 1)
        )
        candidates = bloom_join(entries, shared_buckets).groupBy("doc_id")
        candidates = candidates.agg(
            F.sum("count").alias("centrality"), collect_list("bucket").alias("buckets")
        )
        signatures = sketches.select("doc_id", "n_shingles", "signature")
        return self.scratch.keep(candidates.join(signatures, "doc_id"))

    def _merge(self, links: MaterializedFrame) -> None:
        self.groups = connected_components(
            self.groups.union(links.frame), self.scratch
        ).frame

    def _near_pivots(self, entries: DataFrame) -> DataFrame:
        matches_pivot = self.rule.signatures_agree(
            col("signature"), col("pivot.signature")
        )
        return _with_pivots(entries).filter(matches_pivot)

    def _links_across(self, entries: DataFrame) -> MaterializedFrame:
        """Find links between a bucket's components, pre-filtering pairs by size and signature."""
        left_df = entries.filter(~col("leads")).select(
            "bucket", struct("*").alias("one")
        )
        right_df = entries.select("bucket", struct("*").alias("other"))
        left, right = col("one"), col("other")
        max_overlap = least(left["shareable"], right["shareable"])
        pairs = left_df.join(right_df, "bucket").filter(
            (right["leads"] | (left["component"] < right["component"]))
            & self.rule.is_enough(max_overlap, left["n_shingles"], right["n_shingles"])
            & self.rule.signatures_agree(left["signature"], right["signature"])
        )
        ids = left["doc_id"], right["doc_id"]
        return self._confirmed(pairs.select(greatest(*ids), least(*ids)).distinct())

    def _confirmed(self, pairs: DataFrame) -> MaterializedFrame:
        other_texts = self.texts.toDF("other_id", "other_text")
        text_pairs = (
            pairs.toDF(*PAIR_COLUMNS)
            .join(self.texts, "doc_id")
            .join(other_texts, "other_id")
        )
        return self.scratch.keep(self.rule.confirmed(text_pairs))

    def _unsettled(self, entries: DataFrame) -> MaterializedFrame:
        """Return the entries of multi-component buckets. `leads` flags the pivot's component."""
        entries = _with_components(entries.select(*BUCKET_ENTRY_COLUMNS), self.groups)
        max_rank = F.max(struct("centrality", "doc_id")).alias("rank")
        component_stats = entries.groupBy("bucket", "component").agg(
            count("*").alias("size"), F.min("n_shingles").alias("smallest"), max_rank
        )
        bucket_stats = aggregate_for_join(
            component_stats,
            ["bucket"],
            max_by("component", "rank").alias("leader"),
            (F.sum("size") - max_by("size", "rank")).alias("outsiders"),
            F.min("smallest").alias("smallest"),
        )
        unresolved = entries.join(bucket_stats.filter(col("outsiders") > 0), "bucket")
        in_pivot_component = col("component") == col("leader")
        return self.scratch.keep(
            unresolved.withColumn("leads", in_pivot_component).drop("leader")
        )

    def _prefix_entries(self, entries: DataFrame) -> DataFrame:
        """Re-bucket documents by their rarest shingles using prefix filtering (Xiao et al., 2008).

        With shingles ordered rarest first, the overlap of two sets is bounded by how many shingles
        either has from their first common shingle onwards, which is that entry's `shareable`. A
        document needs entries only while this bound meets the threshold for its smallest possible
        match, and none for shingles that occur in no other component.
        """
        doc_columns = ["doc_id", "n_shingles", "centrality", "signature", "component"]
        docs = entries.groupBy(*doc_columns).agg(F.min("smallest").alias("smallest"))
        docs = self.scratch.keep(docs.join(self.texts, "doc_id")).frame
        shingles = self.rule.shingles(docs)
        spans_components = (F.min("component") < F.max("component")).alias(
            "spans_groups"
        )
        shingle_counts = shingles.groupBy("shingle").agg(
            count("*").alias("holders"), spans_components
        )
        shared_shingles = bloom_join(
            shingles, self.scratch.keep(shingle_counts.filter("spans_groups"))
        )

        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("holders"), "shingle"
        )
        ranked = shared_shingles.select(
            "doc_id", "shingle", dense_rank().over(frequency_window)
        )
        ranked = ranked.toDF("doc_id", "bucket", "shareable").join(
            docs.drop("text"), "doc_id"
        )
        size = col("n_shingles")
        min_match_size = greatest("smallest", ceil(size * self.rule.percent / 100))
        return ranked.filter(
            self.rule.is_enough(col("shareable"), size, min_match_size)
        ).select(*BUCKET_ENTRY_COLUMNS)
