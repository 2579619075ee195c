"""Readers for the project tables, always with a declared schema."""

from pricecast.sources.tables import (
    read_feature_configs,
    read_model_registry,
    read_param_entries,
    read_score_requests,
    read_weekly_reports,
    table_path,
)

__all__ = [
    "read_feature_configs",
    "read_model_registry",
    "read_param_entries",
    "read_score_requests",
    "read_weekly_reports",
    "table_path",
]
