"""Readers and writers: Parquet tables, CSV and JSON lines, fixed-width text, HTML pages."""

from cohortclimate.sources.tables import read_table
from cohortclimate.sources.stations import parse_station_lines, station_line_rejects
from cohortclimate.sources.files import (
    read_enriched_json, read_json_directory, read_readings_csv, write_csv, write_json,
)

__all__ = [
    "read_table", "parse_station_lines", "station_line_rejects", "read_enriched_json",
    "read_json_directory", "read_readings_csv", "write_csv", "write_json",
]
