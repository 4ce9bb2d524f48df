"""Tests for model quality on held-out data and for the absence of label leakage.

All members and claims built here are synthetic.
"""

import random
import shutil
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimloom.learning.claim_amounts import expected_payments
from claimloom.learning.claim_anomalies import anomaly_scores
from claimloom.learning.diagnosis_codes import predict_codes
from claimloom.learning.match_acceptance import (
    predict_acceptance_probability,
    score_matches,
)
from claimloom.learning.member_linkage import link_members
from claimloom.learning.specialties import predict_specialties
from claimloom.operators.literals import literal_table
from claimloom.sources.exports import CLAIMS, CONSULTATIONS, MATCH_REVIEWS
from tests.awkward_rows import EDGE_CASE_ROWS, claim, closure
from tests.brute_force import add_typos
from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    to_tuples,
    write_exports,
    write_rows,
)

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOON = datetime(2024, 1, 1, 12)
# Maps each model to its prediction column.
MODELS = {
    score_matches: "probability",
    predict_codes: "predicted_code",
    predict_specialties: "predicted_specialty",
    expected_payments: "expected_paid",
    anomaly_scores: "anomaly_score",
    link_members: "match_probability",
}


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sample(name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{get_sample_data_dir('sf0.01')}/{name}.parquet")


def test_acceptance_model_meets_auc_threshold_on_held_out_reviews(spark):
    scored = frame(score_matches(spark, get_sample_data_dir("sf0.01")))
    assert scored.probability.between(0, 1).all()
    assert (
        scored.groupby(["cie_diagnosis", "pathology_name"]).probability.nunique().max()
        == 1
    )
    held_out = (
        sample("match_reviews").dropna(subset="accepted").query("review_id % 5 == 0")
    )
    labeled = held_out.merge(scored, on="review_id")
    accepted, rejected = (
        labeled.probability[labeled.accepted == v].to_numpy() for v in (True, False)
    )
    assert (accepted[:, None] > rejected).mean() >= 0.9


def test_code_model_meets_accuracy_threshold_on_held_out_claims(spark):
    claims = sample("claims")
    claims["label"] = claims.cie10.str.replace("[. ]", "", regex=True).str.upper()
    train_labels = set(claims.label[claims.cve_mes < 202501].dropna()) - {""}
    held_out = claims[(claims.cve_mes >= 202501) & claims.label.isin(train_labels)]
    labeled = held_out.merge(
        frame(predict_codes(spark, get_sample_data_dir("sf0.01"))), on="diagnosis"
    )
    assert len(labeled) >= 500
    assert (labeled.label == labeled.predicted_code).mean() >= 0.85


def test_code_model_uses_majority_label_and_falls_back_to_most_frequent_code(
    spark, tmp_path
):
    rows = [
        claim("k", 1, None, None, code, "TOS SECA")
        for code in ("r05", "R0.5", "Z99", None)
    ]
    rows += [
        claim("k", 1, None, None, None, name) for name in ("TOS SECCA", "fiebre", "???")
    ]
    data_dir = write_exports(
        tmp_path, claims=[*rows, claim("k", 1, None, None, "A01", "FIEBRE")]
    )
    expected = [("TOS SECA", "R05", 1), ("TOS SECCA", "R05", 1), ("???", "R05", 1)]
    expected += [("fiebre", "A01", 1), ("FIEBRE", "A01", 0)]
    assert_rows_equal(predict_codes(spark, data_dir), expected)


def test_code_model_handles_synonyms_and_typos(spark, tmp_path):
    counts = {"HIPERTENSION": 100, "HTA": 90, "TENSION ELEVADA": 80, "PRESION ALTA": 70}
    names = [name for name, count in counts.items() for _ in range(count)]
    rows = [claim("k", 1, None, None, "I10", name) for name in names]
    rows += [claim("k", 1, None, None, "I95", "PRESION BAJA")] * 50
    rows += [
        claim("k", 1, None, None, None, name)
        for name in ("PRESON ALTA", "PRESION BAJAS")
    ]
    predictions = to_tuples(predict_codes(spark, write_exports(tmp_path, claims=rows)))
    code_by_name = {name: code for name, code, _ in predictions}
    assert code_by_name == {
        name: "I95" if "BAJA" in name else "I10" for name in code_by_name
    }


def test_specialty_model_fits_hundreds_of_classes_or_raises_on_size_limit(
    spark, tmp_path
):
    rows = [
        {
            "id": key,
            "specialty": f"S{key // 5}",
            "closure": closure(key // 5),
            "received_at": NOON,
        }
        for key in range(1_500)
    ]
    data_dir = write_exports(tmp_path, consultations=rows)
    assert all(
        label == pred
        for _, label, pred in to_tuples(predict_specialties(spark, data_dir))
    )
    with pytest.raises(ValueError, match="model_bytes"):
        predict_specialties(spark, data_dir, model_bytes=1024**2)


def test_short_token_can_determine_acceptance_prediction(spark):
    stems = ["".join(random.Random(seed).choices(LETTERS, k=12)) for seed in range(60)]
    label_by_token = {"CON": True, "SIN": False}
    rows = [
        (f"{stem} {token} TOS", f"{stem} TOS", None if stem == "GRIPE" else label)
        for stem in [*stems, "GRIPE"]
        for token, label in label_by_token.items()
    ]
    schema = "cie_diagnosis string, pathology_name string, accepted boolean"
    pairs_df = literal_table(spark, rows, schema)
    scored_df = predict_acceptance_probability(pairs_df).where("accepted IS NULL")
    predictions_df = scored_df.selectExpr("cie_diagnosis", "probability > 0.5")
    assert_rows_equal(
        predictions_df, [("GRIPE CON TOS", True), ("GRIPE SIN TOS", False)]
    )


def test_linkage_scores_all_duplicate_pairs_despite_same_name_non_match(
    spark, tmp_path
):
    members = [
        (1, "Eva Sol", "Norte", "1900-01-01"),
        (2, "Eva Sol", "Sur", "1900-01-01"),
        (3, "Eva Sol", "Sur", None),
        *((key, "Leo Paz", "Este", "1970-05-05") for key in (4, 5, 6)),
    ]
    rows = [
        dict(zip(("id", "nombre", "ciudad", "fecha_nacimiento"), row))
        for row in members
    ]
    links_df = link_members(spark, write_exports(tmp_path, certificates=rows))
    assert_rows_equal(links_df.select("id_a", "id_b"), [(2, 3), (4, 5), (4, 6), (5, 6)])


def test_specialty_model_beats_majority_class_baseline(spark):
    visits = frame(predict_specialties(spark, get_sample_data_dir("sf0.01")))
    assert visits.id.is_unique and visits.predicted_specialty.notna().all()
    held_out = visits.dropna().query("id % 5 == 0")
    majority_class = visits.query("id % 5 != 0").specialty.mode()[0]
    accuracy = (held_out.specialty == held_out.predicted_specialty).mean()
    assert accuracy >= (held_out.specialty == majority_class).mean() + 0.3


def test_payment_model_beats_geometric_mean_baseline(spark):
    claims = frame(expected_payments(spark, get_sample_data_dir("sf0.01"))).astype(
        {"pagos": float}
    )
    paid = claims[claims.pagos > 0].assign(log=lambda df: np.log(df.pagos))
    held_out = paid[paid.cve_mes >= 202501]
    train_mean = paid.log[paid.cve_mes < 202501].mean()
    error = np.linalg.norm(np.log(held_out.expected_paid) - held_out.log)
    assert error <= 0.85 * np.linalg.norm(train_mean - held_out.log)


def is_later(row: dict) -> bool:
    return (row["cve_mes"] or 0) >= 202501


@pytest.mark.parametrize(
    ("model", "export", "is_held_out", "label", "wrong"),
    [
        (
            score_matches,
            MATCH_REVIEWS,
            lambda row: row["review_id"] % 5 == 0,
            "accepted",
            True,
        ),
        (
            predict_specialties,
            CONSULTATIONS,
            lambda row: row["id"] % 5 == 0,
            "specialty",
            "Otra",
        ),
        (
            predict_codes,
            CLAIMS,
            lambda row: is_later(row) and row["cie10"],
            "cie10",
            "Z99",
        ),
        (expected_payments, CLAIMS, is_later, "pagos", "1"),
    ],
    ids=["matches", "specialties", "codes", "amounts"],
)
def test_held_out_labels_do_not_leak(
    spark, tmp_path, model, export, is_held_out, label, wrong
):
    original_dir = get_sample_data_dir("sf0.001")
    altered_dir = write_exports(tmp_path)
    for path in tmp_path.iterdir():
        shutil.copyfile(Path(original_dir, path.name), path)
    path = tmp_path / f"{export.name}.parquet"
    rows = pq.read_table(path).to_pylist()
    write_rows(
        path,
        export,
        [row | {label: wrong} if is_held_out(row) else row for row in rows],
    )
    assert_rows_equal(
        model(spark, altered_dir).drop(label),
        to_tuples(model(spark, original_dir).drop(label)),
    )


def test_injected_anomalies_rank_first_with_expected_reasons(
    spark, no_broadcast, tmp_path
):
    rng = random.Random(1)

    def make_claim(key, code, amount, payment_date="20/3/2024"):
        return claim(
            key, 1, "1/3/2024", str(amount), code, code, fecha_pago=payment_date
        )

    rows = [make_claim("cheap", "A01", rng.randint(130, 250)) for _ in range(300)]
    rows += [make_claim("dear", "B02", rng.randint(17_000, 30_000)) for _ in range(300)]
    rows += [
        make_claim("lost comma", "A01", 20_000),
        make_claim("early", "B02", 20_000, "1/1/2024"),
        {},
    ]
    scored_df = anomaly_scores(spark, write_exports(tmp_path, claims=rows))
    assert scored_df.count() == len(rows)
    top_df = scored_df.where("audit_rank <= 2").select(
        "audit_rank", "siniestro", "main_reason"
    )
    assert_rows_equal(
        top_df, [(1, "early", "payment_delay"), (2, "lost comma", "payment_size")]
    )


def test_linkage_finds_injected_duplicates_and_ignores_shared_email(spark, tmp_path):
    rng = random.Random(2)
    members = [
        {
            "id": member_id,
            "nombre": "".join(rng.choices(LETTERS, k=24)),
            "email": (
                "broker@a.example" if member_id % 3 == 0 else f"{member_id}@a.example"
            ),
            "fecha_nacimiento": (
                f"{1940 + member_id % 60}-{rng.randint(1, 12)}-{1 + member_id % 28}"
            ),
            "ciudad": rng.choice(LETTERS),
        }
        for member_id in range(900)
    ]
    duplicates = [
        member
        | {"id": member["id"] + 1_000}
        | {"nombre": add_typos(rng, member["nombre"], 1, LETTERS)}
        | rng.choice(
            [{}, {"email": None}, {"email": "new@b.example"}, {"ciudad": "Otra"}]
        )
        for member in members[:100]
    ]
    links_df = link_members(
        spark, write_exports(tmp_path, certificates=[*members, *duplicates, {"id": -1}])
    )
    matches_df = links_df.where("match_probability > 0.5").select("id_a", "id_b")
    assert_rows_equal(
        matches_df, [(member_id, member_id + 1_000) for member_id in range(100)]
    )


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_rows_get_non_null_finite_predictions(spark, awkward_data, model):
    predictions = [
        row[0] for row in to_tuples(model(spark, awkward_data).select(MODELS[model]))
    ]
    assert predictions and None not in predictions
    assert all(np.isfinite(value) for value in predictions if isinstance(value, float))


@pytest.mark.parametrize("model", MODELS)
def test_empty_exports_return_no_rows(spark, empty_data, model):
    assert to_tuples(model(spark, empty_data)) == []


@pytest.mark.parametrize(
    "model", [predict_codes, predict_specialties, expected_payments]
)
def test_prediction_is_null_without_training_data(spark, tmp_path, model):
    data_dir = write_exports(
        tmp_path,
        claims=[claim("k", 1, "1/1/2025", "5", cve_mes=202501)],
        consultations=[EDGE_CASE_ROWS["consultations"][0] | {"id": 5}],
    )
    assert_rows_equal(model(spark, data_dir).select(MODELS[model]), [(None,)])
