"""Edge-case tests for every operator and stage: nulls, duplicates, huge text, column conflicts, empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from claimloom.llm.exact_dedup import drop_exact_duplicates
from claimloom.llm.licences import fit_licence_model, scan_licences
from claimloom.llm.line_dedup import drop_repeated_runs
from claimloom.llm.sanitisation import sanitise
from claimloom.session import named, setting
from corpus_pipeline import STAGES
from tests.llm.support import documents, random_text
from tests.support import get_sample_data_dir, to_tuples

HUGE_TEXT = "\n".join(random_text(random.Random(seed), 10) for seed in range(15_000))
ROWS = [
    *[(-1, "One.\nTwo.\nThree.", "a")] * 2,
    *((-2, HUGE_TEXT, "a"), (-3, None, "a"), (-4, "", "a"), (-5, " \n\x00😀", "a")),
    *((None, "No id.", "a"), (None, None, None), (-6, "One.\nTwo.\nThree.", "a")),
]
CONFLICTING_COLUMNS = "note NOTE_ passes fields plan page lines row_key key size hash slot kept a.b".split()

STEPS = {
    **dict(STAGES),
    "exact_dedup": lambda spark, docs, data_dir: drop_exact_duplicates(docs),
    "line_dedup": lambda spark, docs, data_dir: drop_repeated_runs(docs),
    "licences": lambda spark, docs, data_dir: scan_licences(
        docs, fit_licence_model(docs)
    ),
    "sanitisation": lambda spark, docs, data_dir: sanitise(docs),
}
ALL_IDS = [row[0] for row in ROWS]
# None of these rows is labelled, so the quality stage does not filter any out.
EXPECTED_REMAINING_IDS = {
    "near_dedup": [-2, -3, -4, -5, -6, None, None],
    "exact_dedup": [-1, -2, -3, -5, None, None],
    "mixing": [-1, -1, -2, -3, -4, -5, -6, None],
}


@pytest.fixture(scope="module")
def results(spark):
    """Run each step on the edge-case rows and on empty input, concurrently since the jobs are small."""
    docs = documents(spark, ROWS).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )

    def run_step(step: str, num_rows: int):
        result = STEPS[step](
            spark, docs.limit(num_rows), get_sample_data_dir("sf0.001")
        )
        return result.columns, to_tuples(
            result.select("doc_id", *map(named, CONFLICTING_COLUMNS))
        )

    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        with ThreadPoolExecutor(4) as pool:
            return {
                (step, n): pool.submit(run_step, step, n)
                for step in STEPS
                for n in (len(ROWS), 0)
            }


@pytest.mark.parametrize("step", STEPS)
def test_handles_edge_case_rows_and_preserves_extra_columns(results, step):
    columns, rows = results[step, len(ROWS)].result()
    assert columns[: 3 + len(CONFLICTING_COLUMNS)] == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    expected = [
        (doc_id, *CONFLICTING_COLUMNS)
        for doc_id in EXPECTED_REMAINING_IDS.get(step, ALL_IDS)
    ]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("step", STEPS)
def test_empty_input_returns_empty_output_with_same_columns(results, step):
    assert results[step, 0].result() == (results[step, len(ROWS)].result()[0], [])
