"""Tests for sketch estimates against exact results, on data large enough to force approximation."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from claimloom.plans import estimates
from claimloom.sources.lake import Lake
from tests.support import assert_rows_equal, to_tuples, write_exports

ROW_COUNT = 120_000


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    rng = random.Random(1)

    def random_member_id() -> int | None:
        long_tail_id = rng.randrange(10**5)
        return rng.choices(
            [7, 8, 9, None, long_tail_id], weights=[330, 11, 4, 50, 605]
        )[0]

    consultations = [
        {
            "id": i,
            "certificate_number": random_member_id(),
            "fecha_consulta": f"{rng.choice([2023, 2024])}-{rng.randint(1, 13)}-1",
            "specialty": rng.choice(["", "Piel", "piel"]),
            "received_at": datetime(2024, 1, 1, microsecond=i),
        }
        for i in range(ROW_COUNT)
    ]
    claims = [
        {
            "pagos": str(int(rng.lognormvariate(8, 2)) - 500),
            "deducible": "0",
            "ivarec": "N/D",
        }
        for _ in range(ROW_COUNT)
    ]
    return {
        "consultations": consultations,
        "claims": [*claims, {"ocurrido": "9" * 16 + ",99"}],
    }


@pytest.fixture(scope="module")
def data_dir(tables, tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("large"), **tables)


def get_non_empty_values(tables, table: str, column: str) -> list:
    return [
        row[column]
        for row in tables.get(table, [])
        if row.get(column) not in (None, "")
    ]


def test_distinct_counts(spark, tables, data_dir):
    result = to_tuples(estimates.estimate_distinct_values(spark, data_dir))
    assert len(result) == 36
    for table, column, row_count, null_count, estimate in result:
        values = get_non_empty_values(tables, table, column)
        assert (row_count, row_count - null_count) == (
            len(tables.get(table, [])),
            len(values),
        )
        assert estimate == pytest.approx(len(set(values)), rel=0.05)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, tables, data_dir):
    rows = to_tuples(estimates.estimate_amount_quantiles(spark, data_dir))
    result = {row[:2]: row[2:] for row in rows}
    payments = sorted(map(Decimal, get_non_empty_values(tables, "claims", "pagos")))
    assert len(result) == 20
    for pct in estimates.PERCENTS:
        count, estimate = result["pagos", pct]
        lower_rank = bisect_left(payments, estimate)
        upper_rank = bisect_right(payments, estimate)
        assert count == ROW_COUNT and lower_rank < upper_rank
        assert (
            lower_rank <= (pct / 100 + 0.001) * ROW_COUNT
            and upper_rank >= (pct / 100 - 0.001) * ROW_COUNT
        )
        assert result["deducible", pct] == (ROW_COUNT, 0)
        assert result["ivarec", pct] == (0, None)
        assert result["ocurrido", pct] == (1, Decimal("9" * 16 + ".99"))


def test_heavy_hitters(spark, tables, data_dir):
    result = to_tuples(estimates.estimate_heavy_hitters(spark, data_dir))
    assert sorted(row[2] for row in result) == ["7", "8", "Piel", "piel"]
    for table, column, item, count, estimate in result:
        counts = Counter(map(str, get_non_empty_values(tables, table, column)))
        assert count == counts.total()
        assert estimate == pytest.approx(counts[item], abs=0.001 * count)


def test_period_estimates_roll_up_from_stored_monthly_sketches(
    spark, tables, data_dir, tmp_path
):
    members_by_period = defaultdict(list)
    for row in tables["consultations"]:
        year, month, _ = row["fecha_consulta"].split("-")
        if row["certificate_number"] is not None and month != "13":
            for period in (f"{year}-{month:0>2}", year, "all"):
                members_by_period[period].append(row["certificate_number"])
    result = to_tuples(
        estimates.estimate_members_by_period(spark, data_dir, str(tmp_path))
    )
    assert sorted(row[0] for row in result) == sorted(members_by_period)
    for period, row_count, estimate in result:
        assert row_count == len(members_by_period[period])
        assert estimate == pytest.approx(len(set(members_by_period[period])), rel=0.05)

    sketches_df = (
        Lake(spark, str(tmp_path)).table(estimates.MONTHLY_MEMBER_SKETCHES).read()
    )
    assert sketches_df.count() == 24
    assert_rows_equal(estimates.roll_up_member_sketches(sketches_df), result)


def test_empty_exports(spark, empty_data):
    assert (
        estimates.estimate_amount_quantiles(spark, empty_data).filter("n = 0").count()
        == 20
    )
    assert estimates.estimate_heavy_hitters(spark, empty_data).count() == 0
    assert estimates.estimate_members_by_period(spark, empty_data).count() == 0
