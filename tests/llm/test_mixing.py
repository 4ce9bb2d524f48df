"""Tests for source mixing: hand-computed targets and how closely sampling meets them."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from claimloom.llm.mixing import (
    MixConfig,
    mix_report,
    mix_sources,
    assign_cyclic_weights,
)
from claimloom.operators.literals import literal_table
from claimloom.session import setting
from tests.llm.support import collect_by_doc_id, documents
from tests.support import assert_rows_equal, to_tuples


def make_weights_df(spark, weights: list[tuple]):
    return literal_table(spark, weights, "source string, weight double")


def test_clamping_one_source_pushes_the_next_over_its_cap(spark):
    sizes = {"tiny": 10, "small": 100, "big": 490, None: 400, "blank": 0}
    docs = documents(
        spark,
        [(doc_id, "w " * sizes[source], source) for doc_id, source in enumerate(sizes)],
    )
    report = mix_report(
        docs, make_weights_df(spark, [(source, 1.0) for source in sizes])
    )
    # At 250 each, `tiny` is capped at 30; at 323 each, `small` is capped at 300; the other two split 670.
    expected = [
        (0, 10, 30.0, 30),
        (1, 100, 300.0, 300),
        (2, 490, 335.0, 490),
        (3, 400, 335.0, 400),
    ]
    expected += [(4, 0, 0.0, 0)]
    assert_rows_equal(
        report.select("doc_id", "source_size", "target", "taken"), expected
    )


def test_excludes_sources_without_a_valid_weight(spark):
    docs = documents(
        spark,
        [(doc_id, "a b\tc\xa0d", source) for doc_id, source in enumerate("abcde")],
    )
    weights = make_weights_df(
        spark, [("a", 1.0), ("a", 1.0), ("b", None), ("c", -1.0), ("d", math.nan)]
    )
    assert collect_by_doc_id(mix_report(docs, weights), "taken") == {
        0: 9,
        1: 0,
        2: 0,
        3: 0,
        4: 0,
    }


def test_fractional_epochs_approximate_target_regardless_of_partitioning(
    spark, no_broadcast
):
    rng = random.Random(1)
    rows = [
        (doc_id, "w " * rng.randrange(21), rng.choice("aaabc"))
        for doc_id in range(9_000)
    ]
    docs = documents(spark, rows)
    weights = make_weights_df(spark, [("a", 1.0), ("b", 2.0), ("c", 9.0)])
    config = MixConfig(max_epochs=2.5)
    report = mix_report(docs, weights, config)
    totals = report.groupBy("target", "source_size").agg(
        F.sum("taken"), collect_set("copies")
    )
    for target, size, sampled_size, copies in to_tuples(totals):
        assert abs(sampled_size - target) <= 10 and set(copies) == {
            target // size,
            target // size + 1,
        }

    copies = collect_by_doc_id(report, "copies")
    mixed_df = mix_sources(docs.repartition(3), weights, config)
    assert Counter(to_tuples(mixed_df)) == Counter(
        {row: copies[row[0]] for row in rows}
    )
    assert (
        collect_by_doc_id(
            mix_report(docs, weights, MixConfig(1.0, 2.5, seed=1)), "copies"
        )
        != copies
    )


def test_fills_target_with_short_documents_when_a_long_one_does_not_fit(spark):
    rows = [
        (doc_id, "w " * (5 if doc_id % 100 else 200), f"s{doc_id % 7}")
        for doc_id in range(7_000)
    ]
    docs = documents(spark, rows)
    report = mix_report(docs, assign_cyclic_weights(docs, [1]), MixConfig(share=0.5))
    totals = to_tuples(report.groupBy("source", "target").agg(F.sum("taken")))
    assert len(totals) == 7 and all(
        abs(sampled_size - target) < 5 for _, target, sampled_size in totals
    )


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "é", "￿", "😀", None]
    docs = documents(spark, [(1, "", source) for source in sources[::-1] * 2])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert_rows_equal(
            assign_cyclic_weights(docs, (1, 2, 3)),
            list(zip(sources, [1.0, 2.0, 3.0] * 3)),
        )
