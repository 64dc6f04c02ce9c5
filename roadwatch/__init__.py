"""Highway telemetry analytics on Spark: fines, accident alerts and traffic studies.

The detectors and the two end-to-end jobs are exported here. Everything else is organized by topic
under :mod:`roadwatch.plans` and :mod:`roadwatch.streaming`.
"""

from roadwatch.plans.sections.traversals import (
    Section,
    section_speed_fines,
    section_speeds,
)
from roadwatch.plans.sections.visits import section_exit_fines
from roadwatch.plans.speeding.radar import speed_fines
from roadwatch.plans.stops.alerts import accident_alerts
from roadwatch.session import get_session
from roadwatch.sources.tables import read_reports
from roadwatch.sources.text import read_lines

__version__ = "0.1.0"

__all__ = [
    "Section",
    "accident_alerts",
    "get_session",
    "read_lines",
    "read_reports",
    "section_exit_fines",
    "section_speed_fines",
    "section_speeds",
    "speed_fines",
]
