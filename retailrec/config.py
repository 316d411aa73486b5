"""Default parameters of the jobs, in one place.

Dates are shop-local times without zone; they are compared against
``timestamp_ntz`` columns.
"""

from __future__ import annotations

from dataclasses import dataclass

# Popularity window: closed on both ends.
POPULARITY_START = "2025-05-01 00:00:00"
POPULARITY_END = "2025-05-31 23:00:00"
# Training lines for the collaborative and content recommenders end (exclusive) here;
# the hold-out week starts at the same instant.
TRAIN_END = "2025-06-01 00:00:00"

# Recommender settings are chosen on the week that starts here.
VALIDATION_START = "2025-05-25 00:00:00"

DECAY_PER_DAY = 0.3
TOP_K = 9
CAMPAIGN_PREFIX = "2411"
TRENDING_DAYS = 7

# Weekly baselines: weeks start on Sunday; the last one is the hold-out week.
FIRST_WEEK = "2025-03-02 00:00:00"
FIRST_WEEK_LAST_YEAR = "2024-03-03 00:00:00"
LAST_YEAR_END = "2024-06-09 00:00:00"
TRENDING_MIN_UNITS = 5.0
LAST_WEEK = "2025-05-25"
HOLDOUT_WEEK = "2025-06-01"
# Backtest: weeks tested from FIRST_WEEK on, and the days of sales behind each decayed list.
BACKTEST_WEEKS = 14
BACKTEST_DAYS = 31
# The trending list of the first tested week compares the two weeks before it.
FIRST_TRENDING_WEEK = "2025-02-16 00:00:00"

# Customer reach: first and last day on which a period may end.
REACH_START = "2025-03-01"
REACH_END = "2025-05-31"
# Campaign uplift: months with complete sales.
CAMPAIGN_FIRST_MONTH = "2024-03-01"
CAMPAIGN_LAST_MONTH = "2025-05-01"

# Tag signature groups for the collaborative recommender.
TAG_THRESHOLD = 50
HISTOGRAM_CAP = 2000
HISTOGRAM_BINS = 100

# Content recommender.
N_CANDIDATES = 500

# Matrix factorisation.
ALS_RANK = 10
ALS_ITERATIONS = 15
ALS_REG = 0.1
ALS_ALPHA = 1.0
ALS_SEED = 42
N_GROUPS = 20
# Tasks that solve the item groups of the factorisation.
ALS_BLOCKS = 16

# Relative standard deviation for the approximate distinct counts.
APPROX_RSD = 0.01


# Product pages offer SKUs that at least this many baskets hold together.
MIN_BASKETS_TOGETHER = 3


@dataclass(frozen=True)
class Options:
    """What a run of the recommenders may vary.

    ``holdout_status_filter`` scores against fulfilled, non-cancelled hold-out
    lines only. ``dedupe_sku`` keeps one product per SKU, the one with the
    smallest handle, so that a SKU on several products counts once.
    """

    train_end: str = TRAIN_END
    popularity_start: str | None = POPULARITY_START
    popularity_end: str | None = POPULARITY_END
    holdout_table: str = "holdout_lines"
    holdout_status_filter: bool = False
    dedupe_sku: bool = False
