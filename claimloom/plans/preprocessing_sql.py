"""DuckDB SQL for the expected contents of the CSV exports."""

from claimloom.sources.exports_sql import RAW_CERTIFICATES, TERMS

EXPORTED_CERTIFICATES = f"SELECT * FROM {RAW_CERTIFICATES}"

EXPORTED_TERMS = f"SELECT * FROM {TERMS}"
