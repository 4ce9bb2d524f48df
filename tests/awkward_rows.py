"""A small set of test exports in which nearly every row is an edge case.

All people, addresses and diagnoses are synthetic, and the garbled text is intentional.
"""

import json
from datetime import datetime

from claimloom.sources import exports

LARGEST_ID = 2**63 - 1


def closure(*diagnoses, **fields) -> str:
    """Build a closure JSON string with one entry per diagnosis."""
    entries = [{"patientDiagnose": diagnosis} for diagnosis in diagnoses]
    return json.dumps({"patientDiagnoses": entries, **fields})


def records(export: exports.Export, *rows: tuple) -> list[dict]:
    return [dict(zip(export.types, row, strict=True)) for row in rows]


def claim(
    claim_id,
    certificate_number,
    occurred_on,
    amount,
    code="A01.1",
    diagnosis="FIEBRE ROJA",
    **overrides
) -> dict:
    return {
        "siniestro": claim_id,
        "numcertificado": certificate_number,
        "fecha_ocurrido": occurred_on,
        "pagos": amount,
        "cie10": code,
        "diagnosis": diagnosis,
        "cve_mes": 202403,
        "mes_cont": "31/03/2024",
        "causa": "DOLENCIA",
        "state": "Norte",
        **overrides,
    }


EDGE_CASE_ROWS = {
    "certificates": records(
        exports.CERTIFICATES,
        (1, "Ana Muñoz-Gil", " ANA@a.example", 44, "Sur", "1980-10-01", 100, "F"),
        (1, "Ana Muñoz-Gil", " ANA@a.example", 44, "Sur", "1980-10-01", 100, "F"),
        (1, "Ana Muñoz-Gil", None, 43, "Este", "1980-10-1", 101, "f"),
        (2, "ANA MUN\u0303OZ GIL ", "sin correo", 47, "Sur", "1980-10-1", 200, "F"),
        (3, "Ana Munoz Gill", "ana@a.example", 999, "Sur", "1980-10-01", 300, "M"),
        (
            4,
            'Luis "Lu", \\ hijo\n(titular)',
            "sin correo",
            -1,
            "",
            "1900-01-01",
            100,
            "",
        ),
        (5, "???", "", -(2**31), "NA", "2023-02-28", None, None),
        (6, "!!!", None, 17, "NA", "2023-02-28", None, "M"),
        (7, "", None, 18, None, "2023-02-29", 700, "M"),
        (LARGEST_ID, None, None, None, None, None, LARGEST_ID, None),
    ),
    "coverage_terms": records(
        exports.TERMS,
        (1, 1, "2023-01-01", "2024-01-01"),
        (1, 1, "2023-1-1", "2024-1-1"),
        (1, 1, "2023-01-01", "2023-06-01"),
        (2, 1, "2024-01-01", "2024-03-01"),
        (3, 1, "2024-03-02", "2024-04-01"),
        (4, 1, "2023-02-01", "2023-03-01"),
        (5, 2, "2023-10-01", "2023-2-1"),
        (6, 2, "2024-01-05", "2024-01-05"),
        (7, 4, "2024-06-01", "2099-12-31"),
        (8, 7, "2024-01-01 ", "2025-01-01"),
        (9, 99, "1000-01-01", "9999-12-31"),
        (10, None, "", None),
    ),
    "consultations": records(
        exports.CONSULTATIONS,
        (1, 1, "2023-12-01", "Piel", closure(20), datetime(2023, 12, 1, 9)),
        (
            1,
            1,
            "2023-12-02",
            "Piel",
            closure(10, "20", 10),
            datetime(2023, 12, 10, 0, 0, 0, 1),
        ),
        (
            1,
            1,
            "2023-12-02",
            "Piel",
            closure(10, "20", 10),
            datetime(2023, 12, 10, 0, 0, 0, 1),
        ),
        (
            2,
            4,
            "2023-12-2",
            " piel",
            closure(None, "x", 77),
            datetime(2023, 12, 9, 23, 59),
        ),
        (3, 2, "2024-01-05", "", closure(10), datetime(2024, 1, 5)),
        (3, 3, "pendiente", None, closure()[:-3], datetime(2024, 1, 6)),
        (4, None, "2024-01-05", "Ojos", "[]", datetime(2024, 1, 5)),
        (5, 99, "", "Ojos", "", datetime(2024, 1, 5)),
        (6, 1, "2024-03-01", "Ojos", None, datetime(2024, 3, 1)),
        (
            7,
            1,
            "2024-03-01",
            None,
            closure(30, 20, 10, dayNote=[]),
            datetime(2024, 3, 1),
        ),
        (
            8,
            2,
            "2024-02-30",
            "Ojos",
            '{"patientDiagnoses": [[], 5, null]}',
            datetime(2024, 3, 1),
        ),
        (
            9,
            2,
            "2024-1-5",
            "Ojos",
            '{"dayNote":"x","patientDiagnoses":{}}',
            datetime(2024, 3, 1),
        ),
        (
            LARGEST_ID,
            LARGEST_ID,
            "2024-01-01",
            "Ojos",
            closure(
                LARGEST_ID,
                LARGEST_ID + 1,
                -5,
                dayNote={
                    "consultationObservation": ' a;"b"\n',
                    "needsPrescriptionOrMedicalOrder": 1,
                },
                patientGoal="",
                pauseConsultations="si",
            ),
            datetime(2024, 1, 1),
        ),
    ),
    "claims": [
        {},
        {},
        dict.fromkeys(exports.CLAIMS.formats, "")
        | {"siniestro": "", "cie10": "", "diagnosis": ""},
        claim(
            "abc-00001",
            100,
            "1/3/2024",
            " 12.300 ",
            fecha_pago="45491",
            ocurrido="-405 ",
        ),
        claim(
            "abc-00001",
            100,
            "29/02/2024",
            "1234,5",
            fecha_pago="1/2/2024",
            cve_mes=202402,
        ),
        claim(
            "ABC-00001",
            100,
            "02/03/2024",
            "0,005",
            mes_cont="31/3/2024",
            causa="PERCANCE",
        ),
        claim(
            "abc-00002",
            101,
            "01/12/2023",
            "12,3,4",
            "a011",
            "FIEBRE ROJAS",
            cve_mes=202413,
        ),
        claim(
            "abc-00003", 200, "05/01/2024", "-0,005", "B02", "RI¿ON (50%)", cve_mes=None
        ),
        claim(
            "abc-00004",
            300,
            "45491",
            "9" * 17,
            "B029",
            "TO¿",
            fecha_primergasto="31/02/2024",
        ),
        claim(
            "abc-00005",
            300,
            "01/01/2024",
            "9" * 16,
            " .",
            "zzz",
            causa=None,
            clasf_prov="Uno",
        ),
        claim(
            "abc-00006",
            700,
            "01/06/2024",
            "+7",
            "Z99",
            "TOS",
            tipo_pago="NA",
            ivarec=" ",
        ),
        claim("abc-00007", 555, "01/06/2024\n", "7\n", None, "TOS SECA"),
        claim(
            "abc-00008",
            LARGEST_ID,
            "01/01/2024",
            "1",
            "A01.1",
            None,
            mes_cont="30/03/2024",
        ),
        claim(
            " ",
            None,
            "5/5/2024",
            "1",
            fecha_primergasto="4/5/2024",
            fecha_pago="3/5/2024",
        ),
        *(
            claim("rep-00001", 100, "01/06/2024", str(n), "C03")
            for n in (-90, *range(10), 99)
        ),
    ],
    "pathologies": records(
        exports.PATHOLOGIES,
        (30, "1.1", "FIEBRE ROJA"),
        (10, "1.1", "FIEBRE ROJA"),
        (20, "2.2", "Riñón (50%)"),
        (40, None, "TOS SECA"),
        (50, "5.5", None),
        (60, "", ""),
        (70, "7.7", "TOS"),
    ),
    "pathologies_next": records(
        exports.NEXT_PATHOLOGIES,
        (30, "1.1", "FIEBRE ROJA"),
        (20, "", "Riñón (50%)"),
        (40, None, "TOS MUY SECA"),
        (35, "3.5", "TOS SECA"),
        (80, "8.8", "zz"),
    ),
    "cie_catalog": records(
        exports.CIE_CATALOG,
        (2, "A011", "FIEBRE ROJA", "I", 2024, None),
        (1, "a01.1", None, "I", 2021, "nota, con\nsalto"),
        (3, "B02", "RIÑON (50%)", "II", 2024, None),
        (4, "B02", "RIÑON (50%)", "II", 2021, None),
        (5, "B03", "TOS", "II", 2024, None),
        (6, "", "TOZ", None, None, None),
        (7, "B04", "TO¿", None, None, None),
        (8, None, "", None, None, None),
    ),
    "rejected_diagnoses": [{"cie_diagnosis": "TOS"}, {"cie_diagnosis": "TOS"}],
    "match_reviews": records(
        exports.MATCH_REVIEWS,
        (1, "FIEBRE ROJA", "FIEBRE ROJA", False),
        (2, "FIEBRE ROJA", "FIEBRE ROJA", True),
        (3, "FIEBRE ROJA", "FIEBRE ROJA", None),
        (4, None, "", False),
        (5, "TOS", "TOS SECA", False),
    ),
    "delivery_lines": records(
        exports.DELIVERY_LINES,
        ("a b+%.csv", 1, "claims", '\ufeff"PAGOS",Siniestro,extra,cve_mes,pagos\r'),
        ("a b+%.csv", 2, "claims", '"1,5", abc ,x,202401,9\r'),
        ("a b+%.csv", 2, "claims", '"1,5", abc ,x,202401,9\r'),
        ("a b+%.csv", 3, "claims", "\r"),
        ("a b+%.csv", 5, "claims", '"","say ""hi""",,99999999999,'),
        ("a b+%.csv", 6, "claims", '1,ab"c,x,1,1'),
        ("a b+%.csv", 7, "claims", "1,2,3"),
        ("a b+%.csv", 8, "claims", "1,a\rb,, 12,\r\r"),
        ("a b+%.csv", 9, "claims", "\ufeff1,kept,,,"),
        ("a b+%.csv", 10**12, "claims", "1,far,,,"),
        ("lost.csv", 2, "claims", "one"),
        ("blank.csv", 1, "claims", ""),
        ("blank.csv", 2, "claims", "one"),
        ("broken.csv", 1, "consultations", 'id;"closure'),
        ("broken.csv", 2, "consultations", "1;{}"),
        ("c.csv", 1, "consultations", "closure;ID"),
        ("c.csv", 2, "consultations", '"{""a"": ""\\""; b\\\\""}";007'),
        ("c.csv", 3, "consultations", '"x"y;8'),
        ("c.csv", 4, "consultations", ";-9"),
        ("other.csv", 1, "unknown", "id"),
    ),
}
