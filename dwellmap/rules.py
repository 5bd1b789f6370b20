"""Tunable domain parameters: tag lists, class weights and stay thresholds."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace


def _words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


@dataclass(frozen=True)
class TagLists:
    """Tag values used to classify map features by exact match.

    The defaults keep three misspellings (picinc, orcahrd, resevoir) on which stored ratios depend;
    ``REPAIRED_TAGS`` adds the intended values.
    """

    # Values of `building` that mark a residential building.
    residential: tuple[str, ...] = _words(
        """house apartment detached semidetached terraced condominium dormitory bungalow chalet
        cabin cottage duplex flat houseboat hut maisonette mansion mews mobile_home
        semidetached_house terraced_house retirement_home town_house villa yurt"""
    )
    # Values of `leisure`, `landuse`, `tourism` and `place` that mark an outdoor area.
    outdoor_leisure: tuple[str, ...] = _words(
        """park beach_resort dog_park fishing garden marina golf_course miniature_golf
        nature_reserve outdoor_seating pitch playground resort slipway sports_centre sports_center
        stadium summer_camp swimming_area track picinc picnic_site"""
    )
    outdoor_landuse: tuple[str, ...] = _words(
        """farmland farmyard flowerbed forest meadow orcahrd vineyard aquaculture basin resevoir
        salt_pond grass plant_nursery recreation_ground religious village_green winter_sports"""
    )
    outdoor_landuse_prefixes: tuple[str, ...] = ("greenfield",)
    outdoor_tourism: tuple[str, ...] = _words(
        "camp_pitch camp_site caravan_site picnic_site theme_park zoo"
    )
    outdoor_places: tuple[str, ...] = ("farm", "square")
    # Values of `place` and `boundary` that mark an administrative division.
    division_places: tuple[str, ...] = ("neighbourhood", "county", "municipality")
    division_boundaries: tuple[str, ...] = ("administrative", "postal_code")
    # A point with a value in any of these columns is a point of interest.
    poi_columns: tuple[str, ...] = _words(
        "amenity shop leisure office tourism sport religion historic"
    )

    def extended(self, **extra: Iterable[str]) -> TagLists:
        """Return a copy with extra values appended to the named lists."""
        updates = {
            name: (*getattr(self, name), *values) for name, values in extra.items()
        }
        return replace(self, **updates)


REPAIRED_TAGS = TagLists().extended(
    residential=["apartments"],
    outdoor_leisure=["picnic"],
    outdoor_landuse=["orchard", "reservoir", "allotments"],
)


@dataclass(frozen=True)
class RatioRules:
    """Parameters for the land-use ratio, the area-weighted mean of three class weights.

    By default each indoor class's area is multiplied by the other indoor class's building count,
    and a zone that lacks a class has no ratio. ``plain_areas`` uses the actual total areas instead.
    """

    outdoor_weight: float = 0.5
    commercial_weight: float = 0.25
    house_weight: float = 0.3
    plain_areas: bool = False
    tags: TagLists = TagLists()


@dataclass(frozen=True)
class ScoreRules:
    """Parameters for computing zone scores from stays.

    A user with n stay reports in a zone has weight ``(n - min_reports) ** exponent + 1``. Weights
    are deduplicated within a zone unless ``per_user`` is set. ``daily`` scores each UTC date
    independently, and ``cap`` is the maximum score.
    """

    min_reports: int = 3
    exponent: float = 0.25
    per_user: bool = False
    daily: bool = False
    cap: float | None = None

    def __post_init__(self) -> None:
        if self.min_reports < 1 or self.exponent <= 0:
            raise ValueError(
                "min_reports must be at least 1 and exponent must be positive"
            )


# The maximum user-facing score, and the threshold at or above which a zone is high risk.
MAX_SCORE = 10.0
HIGH_SCORE_THRESHOLD = 5.0

DAILY_SCORES = ScoreRules(per_user=True, daily=True, cap=MAX_SCORE)


@dataclass(frozen=True)
class VisitRules:
    """Timed stay thresholds: minimum reports from one zone and maximum gap between them."""

    min_reports: int = 3
    max_gap_minutes: int = 60


@dataclass(frozen=True)
class ContactRules:
    """Contact thresholds: minimum report pairs between two users within a time and distance."""

    max_seconds: int = 450
    max_metres: float = 10.0
    min_encounters: int = 3
