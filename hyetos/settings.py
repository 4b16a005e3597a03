"""Analysis settings shared by every job.

Every parameter that changes a result lives in :class:`Settings`. Jobs take a
``Settings`` instance (defaults below) instead of reading files or globals, so a
run is fully described by its settings and its input tables.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field, fields, replace

# Rain durations (hours) for rolling depths, annual maxima and the IDF table.
DURATIONS_HR = (1, 3, 6, 12, 24, 48, 72)
# Return periods (years) of the IDF table.
RETURN_PERIODS_YR = (2, 5, 10, 25, 50, 100)
# Aggregation scales of the scale statistics: label and block width in hours.
SCALES = (("1h", 1), ("3h", 3), ("6h", 6), ("12h", 12), ("1D", 24), ("7D", 168), ("15D", 360))
# Moment orders of the scaling analysis.
MOMENT_ORDERS = (1, 2, 3, 4, 5)
# Analysis stages in run order, with the stage each one needs.
STAGES = ("read", "descriptive", "ams", "gev", "idf", "design_storm", "runoff", "scaling")
STAGE_NEEDS = {
    "read": None,
    "descriptive": "read",
    "ams": "descriptive",
    "gev": "ams",
    "idf": "gev",
    "design_storm": "idf",
    "runoff": "design_storm",
    "scaling": "ams",
}
# Archetype catchments of scenario mode: label, area km2, curve number, tc hours.
SCENARIO_BASINS = (
    ("small_pervious", 10.0, 65.0, 1.5),
    ("mid_mixed", 50.0, 75.0, 3.0),
    ("large_urban", 150.0, 88.0, 6.0),
)
# The one basin of single mode: label, area km2, curve number, tc hours.
SINGLE_BASIN = ("default", 50.0, 75.0, 3.0)

# Dimensionless SCS unit hydrograph shape as (t/Tp, q/Qp) knots; results depend
# on these exact values.
UH_SHAPE = (
    (0.0, 0.0), (0.1, 0.03), (0.2, 0.10), (0.3, 0.19), (0.4, 0.31), (0.5, 0.47),
    (0.6, 0.66), (0.7, 0.82), (0.8, 0.93), (0.9, 0.99), (1.0, 1.00), (1.1, 0.99),
    (1.2, 0.93), (1.3, 0.86), (1.4, 0.78), (1.5, 0.68), (1.6, 0.56), (1.8, 0.39),
    (2.0, 0.22), (2.2, 0.12), (2.4, 0.06), (2.6, 0.036), (2.8, 0.021), (3.0, 0.012),
    (3.5, 0.004), (4.0, 0.001), (4.5, 0.0), (5.0, 0.0),
)

# Columns a station file must provide, found by name.
DAY_FIELDS = ("year", "month", "date")
HOUR_FIELDS = tuple(f"HRF{i:02d}" for i in range(1, 25))
REQUIRED_COLUMNS = DAY_FIELDS + HOUR_FIELDS


def _one_of(default: str, *others: str):
    return field(default=default, metadata={"rule": lambda s, v: v in (default, *others), "says": f"must be one of {(default, *others)}"})


def _checked(default, says: str, rule):
    """A field whose value must satisfy ``rule(settings, value)``."""
    return field(default=default, metadata={"rule": rule, "says": says})


@dataclass(frozen=True)
class Settings:
    """Result-affecting parameters of a run; see the README for their meaning."""

    valid_min: float = 0.0
    max_plausible_hourly_mm: float = 250.0
    min_year_completeness: float = 0.90
    min_window_completeness: float = 0.90
    require_months: tuple[int, ...] = _checked((), "must hold months from 1 to 12", lambda s, v: set(v) <= set(range(1, 13)))
    durations_hr: tuple[int, ...] = _checked(DURATIONS_HR, "must be whole hours above 0", lambda s, v: all(isinstance(d, int) and d > 0 for d in v))
    return_periods_yr: tuple[int, ...] = RETURN_PERIODS_YR
    fit_method: str = _one_of("lmom", "mle")
    min_years: int = 15
    xi_bounds: tuple[float, float] = (-0.5, 0.5)
    storm_duration_hr: int = _checked(24, "must be one of durations_hr", lambda s, v: v in s.durations_hr)
    design_return_period_yr: int = _checked(50, "must be one of return_periods_yr", lambda s, v: v in s.return_periods_yr)
    peak_position: float = _checked(0.5, "must lie between 0 and 1", lambda s, v: 0 <= v <= 1)
    dt_hr: float = _checked(0.25, "must be above 0", lambda s, v: v > 0)
    basin_source: str = _one_of("single", "scenarios", "table")
    amc: str = _one_of("II", "I", "III")
    tc_from_area: bool = False
    tc_area_coeffs: tuple[float, float] = (0.5, 0.38)

    def __post_init__(self) -> None:
        for f in fields(self):
            value = getattr(self, f.name)
            if f.metadata and not f.metadata["rule"](self, value):
                raise ValueError(f"{f.name} {f.metadata['says']}, not {value!r}")

    def with_(self, **changes) -> Settings:
        return replace(self, **changes)

    def config_hash(self) -> str:
        """12 hex digits that identify all parameters and their values."""
        digest = hashlib.sha256()
        for f in fields(self):
            digest.update(f"{f.name} = {getattr(self, f.name)!r}\n".encode())
        return digest.hexdigest()[:12]


DEFAULTS = Settings()
