"""Tests for the report jobs and the corpus pipeline on the sample tables."""

from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.udf import UserDefinedFunction

import corpus_pipeline
from claimloom.llm import jobs, jobs_sql
from tests.llm.support import collect_by_doc_id
from tests.support import assert_rows_equal, get_sample_data_dir, to_tuples


def sample(table_name: str) -> dict[int, tuple]:
    rows = to_tuples(
        pq.read_table(f"{get_sample_data_dir('sf0.01')}/{table_name}.parquet")
    )
    return {key: tuple(values) for key, *values in rows}


def run_sql(sql: str):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{get_sample_data_dir('sf0.01')}/documents.parquet"
        ).to_view("documents")
        return connection.sql(sql).to_arrow_table()


def get_contaminated_ids() -> set[int]:
    benchmark_texts = [
        " ".join(text.lower().split()) for (text,) in sample("benchmark").values()
    ]
    texts = {
        doc_id: " ".join(text.lower().split())
        for doc_id, (text, *_) in sample("documents").items()
    }
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_texts)
    }


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.exact_duplicates, jobs_sql.EXACT_DUPLICATES),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "near"],
)
def test_duplicate_reports_match_reference_sql(spark, job, sql):
    result = job(spark, get_sample_data_dir("sf0.01"))
    expected = run_sql(sql)
    assert result.columns == expected.column_names
    assert_rows_equal(result, to_tuples(expected))


def test_benchmark_leaks_match_substring_search(spark):
    flags = collect_by_doc_id(
        jobs.benchmark_leaks(spark, get_sample_data_dir("sf0.01")), "contaminated"
    )
    assert (
        {doc_id for doc_id, contaminated in flags.items() if contaminated}
        == get_contaminated_ids()
        != set()
    )


def test_line_dedup_report_lists_all_removed_lines(spark):
    originals = sample("documents")
    report = jobs.texts_without_repeats(spark, get_sample_data_dir("sf0.01"))
    for doc_id, removed_count, removed_csv, text in to_tuples(report):
        removed_indices = [int(index) for index in removed_csv.split(",") if index]
        lines = [
            line
            for i, line in enumerate(originals.pop(doc_id)[0].split("\n"))
            if i not in removed_indices
        ]
        assert (removed_count, text) == (len(removed_indices), "\n".join(lines))
    assert not originals


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.source_mix, jobs.shards])
def test_job_runs_without_python_udfs_or_rdds(spark, monkeypatch, job):
    monkeypatch.delattr(UserDefinedFunction, "__call__")
    monkeypatch.setattr(DataFrame, "rdd", None)
    assert len(to_tuples(job(spark, get_sample_data_dir("sf0.001")))) == 200


def test_shard_report_reads_shard_files_containing_all_texts(spark):
    report = jobs.shards(spark, get_sample_data_dir("sf0.01"))
    files = report.inputFiles()
    assert files and all("/shard_id=" in file for file in files)
    texts = {doc_id: text for doc_id, (text, *_) in sample("documents").items()}
    assert collect_by_doc_id(spark.read.parquet(*files), "text") == texts
    assert collect_by_doc_id(report, "n_bytes") == {
        doc_id: len(text.encode()) for doc_id, text in texts.items()
    }


def test_pipeline_applies_every_stage(spark):
    result = corpus_pipeline.run(spark, get_sample_data_dir("sf0.01"))
    rows = to_tuples(result)
    originals = sample("documents")
    assert result.columns[5] == "shard_id" and all(
        row[1:5] == originals[row[0]] for row in rows
    )
    assert {file.split("/")[-2] for file in result.inputFiles()} == {"shard_id=1"}

    copy_counts = Counter(row[0] for row in rows)
    assert len(copy_counts) > 500 and 1 < max(copy_counts.values()) <= 3
    assert not copy_counts.keys() & get_contaminated_ids()
    # The sample has only 42 toxic labels, too few to learn toxic terms in its rarer languages.
    label_counts = Counter(
        label for doc_id, label in sample("labels").items() if doc_id in copy_counts
    )
    assert label_counts.keys() <= {(1, 0), (1, 1)} and label_counts[1, 1] <= 5
    group_ids = {
        doc_id: group_id
        for doc_id, _, group_id, _ in to_tuples(run_sql(jobs_sql.NEAR_DUPLICATES))
    }
    assert len({group_ids[doc_id] for doc_id in copy_counts}) == len(copy_counts)
