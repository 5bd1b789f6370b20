"""Compute exposure scores for geographic zones from location reports and a street map on Spark."""

from dwellmap.rules import (
    DAILY_SCORES,
    REPAIRED_TAGS,
    ContactRules,
    RatioRules,
    ScoreRules,
    TagLists,
    VisitRules,
)

__all__ = [
    "DAILY_SCORES",
    "REPAIRED_TAGS",
    "ContactRules",
    "RatioRules",
    "ScoreRules",
    "TagLists",
    "VisitRules",
]
