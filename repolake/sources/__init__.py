"""Readers of the lake's input tables and the live listing source."""

from repolake.sources.tables import (
    read_api_pages, read_repo_snapshots, read_request_attempts, read_scan_runs,
    read_table, read_tracked_orgs,
)

__all__ = [
    "read_api_pages", "read_repo_snapshots", "read_request_attempts", "read_scan_runs",
    "read_table", "read_tracked_orgs",
]
