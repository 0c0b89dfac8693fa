"""Column names of the census series and the feature rows derived from it."""

from __future__ import annotations

from dataclasses import dataclass

SHELTER = "shelter_id"
DAY = "date_of_census"
TARGET = "total_children_in_shelter"

# The seven census counts, in the order of the raw export and the daily table.
COUNTS = (
    "total_adults_in_shelter",
    "total_children_in_shelter",
    "total_individuals_in_shelter",
    "single_adult_men_in_shelter",
    "single_adult_women_in_shelter",
    "families_with_children_in_shelter",
    "adult_families_in_shelter",
)

# Same-day counts carried into feature rows: the four covariates, then the target.
SAME_DAY = (
    "total_adults_in_shelter",
    "single_adult_men_in_shelter",
    "single_adult_women_in_shelter",
    "families_with_children_in_shelter",
    "total_children_in_shelter",
)

# Covariates that get a one-row lag.
COVARIATES = (
    "total_adults_in_shelter",
    "single_adult_men_in_shelter",
    "single_adult_women_in_shelter",
    "families_with_children_in_shelter",
)

CALENDAR = ("year", "month", "day_of_week", "is_weekend")


@dataclass(frozen=True)
class SeriesSpec:
    """Which columns form a series and which lags are taken.

    ``keys`` may be empty: then the whole table is one series (the citywide
    case), and ordered operators run on one partition, which is bounded by
    the number of calendar days.
    """

    keys: tuple[str, ...] = (SHELTER,)
    date: str = DAY
    target: str = TARGET
    target_lags: tuple[int, ...] = (1, 7)
    covariates: tuple[str, ...] = COVARIATES
    covariate_lag: int = 1

    @property
    def target_lag_names(self) -> list[str]:
        return [f"children_lag_{n}" for n in self.target_lags]

    @property
    def covariate_lag_names(self) -> list[str]:
        return [f"{c}_lag_{self.covariate_lag}" for c in self.covariates]

    @property
    def lag_names(self) -> list[str]:
        return self.target_lag_names + self.covariate_lag_names

    @property
    def max_lag(self) -> int:
        return max((*self.target_lags, self.covariate_lag))


SHELTER_SERIES = SeriesSpec()
CITYWIDE_SERIES = SeriesSpec(keys=())
