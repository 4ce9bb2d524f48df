"""Schemas, text formats and readers for the insurer's raw exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimloom.functions.formats import AMOUNT, DAYFIRST_DATE, ISO_DATE, TextFormat
from claimloom.operators.cleaning import (
    UnreadableInput,
    empty_cells_to_null,
    parse_columns,
)
from claimloom.session import quoted
from claimloom.sources.csv_files import read_csv_by_name, apply_declared_types
from claimloom.sources.files import Folder

# Set to false if no CSV field contains a line break, so large files can be split across tasks.
MULTILINE_CONF_KEY = "spark.claimloom.csv.multiline"

# Spreadsheet date serial number used as a placeholder for claims with no payment date.
PAYMENT_DATE_SENTINEL = "45491"

CLAIM_DATE_COLUMNS = ("fecha_ocurrido", "fecha_pago", "fecha_primergasto", "mes_cont")
CLAIM_AMOUNT_COLUMNS = ("ocurrido", "pagos", "coaseguro", "ivarec", "deducible")


def is_multiline_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(MULTILINE_CONF_KEY, "true").lower() != "false"


@dataclass(frozen=True, eq=False)
class Export:
    """A raw table in a data directory, read from ``<name>.parquet`` or, if absent, ``<name>.csv``.

    `formats` maps the string columns holding dates or amounts to their formats. `delimiter`
    applies to CSV input. `stamp` names a timestamp column that defaults to the file modification
    time when absent. Reading any other declared column that is missing from the files raises
    `UnreadableInput`.
    """

    name: str
    types: Mapping[str, str]
    formats: Mapping[str, TextFormat] = field(default_factory=dict)
    delimiter: str = ","
    stamp: str | None = None
    with_undeclared: bool = False

    @property
    def whole(self) -> Export:
        """A copy of this export that passes undeclared columns through, after the declared ones."""
        return replace(self, with_undeclared=True)

    @property
    def key(self) -> str:
        """The intended primary key, which is the first column of every export."""
        return next(iter(self.types))

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read all columns present in the files, without checking for missing ones."""
        return self._read(spark, self._path(spark, data_dir))

    def scan(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read `columns` (default: all) exactly as stored."""
        return self.scan_path(spark, self._path(spark, data_dir), *columns)

    def scan_path(self, spark: SparkSession, path: str, *columns: str) -> DataFrame:
        """Read a file or directory as Parquet if `path` ends in ``.parquet``, otherwise as CSV."""
        df, selected_columns = self._read(spark, path), list(columns or self.types)
        if self.stamp and self.stamp not in df.columns:
            modified_at = col("_metadata.file_modification_time")
            df = df.withColumn(self.stamp, modified_at.cast(self.types[self.stamp]))
        if missing_columns := [
            name for name in selected_columns if name not in df.columns
        ]:
            raise UnreadableInput(
                f"{path} lacks the columns {', '.join(missing_columns)}."
            )
        if self.with_undeclared and not columns:
            selected_columns += [name for name in df.columns if name not in self.types]
        return (
            df
            if selected_columns == df.columns
            else df.selectExpr(*map(quoted, selected_columns))
        )

    def raw(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read `columns` (default: all) unparsed, converting empty strings to null."""
        return empty_cells_to_null(self.scan(spark, data_dir, *columns))

    def typed(self, spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
        """Read `columns` (default: all) and parse dates and amounts; invalid values become null."""
        return self.apply_formats(self.scan(spark, data_dir, *columns))

    def apply_formats(self, df: DataFrame, strict: bool = False) -> DataFrame:
        """Parse the date and amount columns present in `df` and convert empty strings to null."""
        formats = {
            name: fmt for name, fmt in self.formats.items() if name in df.columns
        }
        return empty_cells_to_null(parse_columns(df, formats, strict))

    def _path(self, spark: SparkSession, data_dir: str) -> str:
        suffix = (
            "parquet" if Folder(spark, data_dir).has(f"{self.name}.parquet") else "csv"
        )
        return f"{data_dir}/{self.name}.{suffix}"

    def _read(self, spark: SparkSession, path: str) -> DataFrame:
        if path.endswith(".parquet"):
            if Folder(spark, path).parquet_columns() == list(self.types):
                return spark.read.schema(self.schema).parquet(path)
            schema = apply_declared_types(spark.read.parquet(path).schema, self.types)
            return spark.read.schema(schema).parquet(path)
        multiline = is_multiline_enabled(spark)
        return read_csv_by_name(spark, path, self.types, self.delimiter, multiline)


CERTIFICATES = Export(
    "certificates",
    {
        "id": "bigint",
        "nombre": "string",
        "email": "string",
        "edad": "int",
        "ciudad": "string",
        "fecha_nacimiento": "string",
        "numero_certificado": "bigint",
        "sexo": "string",
    },
    {"fecha_nacimiento": ISO_DATE},
)

TERMS = Export(
    "coverage_terms",
    {
        "id": "bigint",
        "certificate_number": "bigint",
        "fecha_inicio_vigencia": "string",
        "fecha_fin_periodo": "string",
    },
    {"fecha_inicio_vigencia": ISO_DATE, "fecha_fin_periodo": ISO_DATE},
)

CONSULTATIONS = Export(
    "consultations",
    {
        "id": "bigint",
        "certificate_number": "bigint",
        "fecha_consulta": "string",
        "specialty": "string",
        "closure": "string",
        "received_at": "timestamp_ntz",
    },
    {"fecha_consulta": ISO_DATE},
    delimiter=";",
    stamp="received_at",
)

CLAIMS = Export(
    "claims",
    {
        "siniestro": "string",
        "state": "string",
        "cie10": "string",
        "diagnosis": "string",
        "fecha_ocurrido": "string",
        "fecha_pago": "string",
        "fecha_primergasto": "string",
        "ocurrido": "string",
        "pagos": "string",
        "coaseguro": "string",
        "ivarec": "string",
        "deducible": "string",
        "causa": "string",
        "cve_mes": "int",
        "mes_cont": "string",
        "tipo_pago": "string",
        "clasf_prov": "string",
        "numcertificado": "bigint",
    },
    {
        **dict.fromkeys(CLAIM_DATE_COLUMNS, DAYFIRST_DATE),
        **dict.fromkeys(CLAIM_AMOUNT_COLUMNS, AMOUNT),
        "fecha_pago": DAYFIRST_DATE.with_null_markers(PAYMENT_DATE_SENTINEL),
    },
)

PATHOLOGIES = Export(
    "pathologies", {"id": "bigint", "code": "string", "name": "string"}
)

NEXT_PATHOLOGIES = replace(PATHOLOGIES, name="pathologies_next")

CIE_CATALOG = Export(
    "cie_catalog",
    {
        "entry_no": "bigint",
        "catalog_key": "string",
        "nombre": "string",
        "capitulo": "string",
        "edicion": "int",
        "nota": "string",
    },
)

REJECTED_DIAGNOSES = Export("rejected_diagnoses", {"cie_diagnosis": "string"})

MATCH_REVIEWS = Export(
    "match_reviews",
    {
        "review_id": "bigint",
        "cie_diagnosis": "string",
        "pathology_name": "string",
        "accepted": "boolean",
    },
)

DELIVERY_LINES = Export(
    "delivery_lines",
    {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line_text": "string",
    },
)

EXPORTS = {
    export.name: export
    for export in (
        *(CERTIFICATES, TERMS, CONSULTATIONS, CLAIMS, DELIVERY_LINES),
        *(
            PATHOLOGIES,
            NEXT_PATHOLOGIES,
            CIE_CATALOG,
            REJECTED_DIAGNOSES,
            MATCH_REVIEWS,
        ),
    )
}
