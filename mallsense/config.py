"""Business constants of the footfall and audience jobs.

Every threshold, code list and box that the jobs use lives here as a default of a
frozen dataclass, so a caller can change one value without touching the job code.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AreaBox:
    """An open longitude/latitude box that names a city area."""

    name: str
    lng_min: float
    lng_max: float
    lat_min: float
    lat_max: float


# City areas, tested in this order; the first box that contains a mall wins.
DEFAULT_AREAS = (
    AreaBox("songbei", 126.457, 126.565, 45.795, 45.837),
    AreaBox("shida", 126.550, 126.605, 45.680, 45.895),
    AreaBox("center", 126.522, 126.707, 45.691, 45.801),
)

# App ids of the three app categories that make up the consumption portrait.
SHOPPING_APPS = ("C874", "C1655", "C65307", "C1006", "C632", "C923", "W142", "C66988")
PAYMENT_APPS = ("C1167", "C65816", "C4518")
FINANCE_APPS = ("C66739", "C222343", "C968")

# Name prefixes of the stores that form the anchor mall's own site.
ANCHOR_NAME_PREFIXES = ("松湾奥特莱斯", "松湾里")

# Age bands of the look-alike segments, as inclusive (low, high) ages; band index from 0.
AGE_BANDS = ((18, 25), (26, 35), (36, 45), (46, 60), (61, 75))


@dataclass(frozen=True)
class Config:
    """Parameters shared by the jobs. Dates are ``yyyyMMdd`` text, months ``yyyyMM``."""

    # Local clock of the city, as hours east of UTC.
    tz_offset_hours: int = 8
    city_code: str = "2301"
    home_region: str = "451"
    # The mall being marketed, the area it sits in, and its own store names.
    anchor_mall: str = "outlets"
    anchor_area: str = "songbei"
    anchor_prefixes: tuple = ANCHOR_NAME_PREFIXES
    # Weekly periods are 7-day blocks counted from this day (not Monday-based weeks).
    period_origin: str = "20230301"
    period_days: int = 7
    # First delivery day of the history jobs; they end with the last day in the data.
    history_start: str = "20230301"
    areas: tuple = DEFAULT_AREAS
    # Cell-to-mall matching: km per degree of longitude and latitude, and radius limits in metres.
    km_per_lng: float = 77.521
    km_per_lat: float = 111.195
    match_radius_m: float = 300.0
    match_mid_radius_m: float = 180.0
    match_near_radius_m: float = 100.0
    match_top_k: int = 5
    # Anchor-mall visit days: opening clock, span and connected-time rules.
    open_clock: str = "09:00:00"
    close_clock: str = "21:59:59"
    anchor_min_span_min: int = 20
    anchor_max_span_min: int = 600
    # All-mall visits: open hours, connection length and visit rules.
    open_hour: int = 9
    close_hour: int = 21
    min_conn_sec: int = 30
    max_conn_sec: int = 7200
    visit_min_span_min: float = 20.0
    visit_max_span_min: float = 360.0
    visit_min_connected_min: float = 10.0
    overlap_gap_sec: int = 1200
    # Loyalty decay: rows at or below this value are dropped.
    loyalty_floor: float = 0.3
    # Apps.
    shopping_apps: tuple = SHOPPING_APPS
    payment_apps: tuple = PAYMENT_APPS
    finance_apps: tuple = FINANCE_APPS
    peak_app_prefix: str = "C"
    app_score_swap_tails: bool = False
    # Social graph.
    busy_dur_factor: float = 60.0
    pagerank_iterations: int = 10
    pagerank_reset: float = 0.15
    pagerank_checkpoint_every: int = 5
    # Look-alike.
    age_bands: tuple = AGE_BANDS
    seed_share: float = 0.6
    seed_min_loyalty: float = 2.0
    sample_salt: str = "mallsense"
    holdout_share: float = 0.2
    prospect_sample_share: float = 0.2
    undersample_share: float = 0.1
    forest_trees: int = 40
    forest_depth: int = 14
    logistic_reg: float = 0.5


DEFAULT = Config()
