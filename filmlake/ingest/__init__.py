"""Jobs that read deliveries and load the five tables."""

from filmlake.ingest.csv_jobs import csv_coerce_values, csv_header_audit, csv_scan
from filmlake.ingest.deliveries import (
    csv_files_to_tables,
    load_or_refuse_delivery,
    read_csv_files,
)

__all__ = [
    "csv_coerce_values",
    "csv_files_to_tables",
    "csv_header_audit",
    "csv_scan",
    "load_or_refuse_delivery",
    "read_csv_files",
]
