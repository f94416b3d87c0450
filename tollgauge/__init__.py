"""Audit a road toll from taxi trip records with Apache Spark."""

from tollgauge.config import AuditConfig, GhostLimits, PlausibleLimits
from tollgauge.session import build_session
from tollgauge.sources.inputs import open_data

__all__ = [
    "AuditConfig",
    "GhostLimits",
    "PlausibleLimits",
    "build_session",
    "open_data",
]
