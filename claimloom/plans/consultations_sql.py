"""DuckDB SQL reference queries for the consultation reports."""

from claimloom.sources.exports_sql import (
    DIAGNOSIS_BRIDGE,
    CONSULTATIONS,
    LATEST_DIAGNOSES,
    PATHOLOGIES,
)

DIAGNOSIS_ENTRIES = f"SELECT * FROM {DIAGNOSIS_BRIDGE}"

CONSULTATIONS_WITHOUT_DIAGNOSIS = f"""
    SELECT * EXCLUDE (closure) FROM {CONSULTATIONS} ANTI JOIN {DIAGNOSIS_BRIDGE} ON consultation_id = id"""

TOP_PATHOLOGIES_BY_SPECIALTY = f"""
    SELECT specialty,
        row_number() OVER (PARTITION BY specialty ORDER BY count(*) DESC, p.id)::INT AS place,
        p.id AS pathology_id, p.name AS pathology_name, count(*) AS visits
    FROM {LATEST_DIAGNOSES} JOIN {PATHOLOGIES} p ON p.id = diagnosis
    GROUP BY specialty, p.id, p.name QUALIFY place <= 10"""

DIAGNOSIS_PAIRS = f"""
    WITH entries AS MATERIALIZED (
        SELECT id, diagnosis, count(*) OVER (PARTITION BY diagnosis) AS visits
        FROM {LATEST_DIAGNOSES})
    SELECT a.diagnosis AS diagnosis_a, b.diagnosis AS diagnosis_b, count(*) AS together,
        a.visits AS visits_a, b.visits AS visits_b,
        count(*) * (SELECT count(DISTINCT id) FROM entries) / (a.visits * b.visits) AS lift
    FROM entries a JOIN entries b ON a.id = b.id AND a.diagnosis < b.diagnosis
    GROUP BY a.diagnosis, b.diagnosis, a.visits, b.visits"""
