"""Domain constants for the e-commerce event log."""

from datetime import timedelta

# Values that clients are expected to send.
EVENT_NAMES = ("view", "click", "add_to_cart", "purchase", "signup")
PLATFORMS = ("web", "ios", "android")
REGIONS = ("msk", "spb", "kzn", "nsk", "ekb")
DEFAULT_CURRENCY = "RUB"

# Traffic segmentation columns, and the default that staging uses for their missing values.
SEGMENT_COLUMNS = ("platform", "region", "source")
UNKNOWN = "unknown"

# Sentinel values for a missing session or item in the deduplication key.
NO_SESSION = "no_session"
NO_ITEM = -1

# Ordered funnel steps, mapped to their columns in the funnel mart.
FUNNEL_COLUMNS = {
    "view": "users_view",
    "click": "users_click",
    "add_to_cart": "users_cart",
    "purchase": "users_purchase",
}
FUNNEL_STEPS = tuple(FUNNEL_COLUMNS)

# Lookback window for the marts, and the maximum event age for the data to count as fresh.
LOOKBACK_DAYS = 30
FRESHNESS_WINDOW = timedelta(minutes=10)
