"""Constants and table schemas shared across the library."""

# Quality tiers, from lowest to highest. A publisher revises each month through them in this order.
REAL_TIME = "RT"
PROVISIONAL = "P"
FINAL = "F"
TIERS = (REAL_TIME, PROVISIONAL, FINAL)

# Sentinel value that publishers use for an hour without a reading.
MISSING_VALUE_SENTINEL = 9999

# A reading strictly below this threshold, in nanotesla, counts as a storm reading.
STORM_THRESHOLD_NT = -50

HOURS_PER_DAY = 24

# Source of a stored row. Rows imported from files or an older store have no source.
SOURCE_FEED = "feed"
SOURCE_PAGE = "page"

# Whether a month file was saved during the month it covers or during the following month.
CURRENT_FILE = "current"
LAST_FILE = "last"

HOUR_KEY = ("series_id", "ts")
MONTH_KEY = ("series_id", "month_start")
PAGE_KEY = ("series_id", "month_start", "tier")

# Fetch times can tie, so the ids, which increase in arrival order, act as tie-breakers.
FETCH_ORDER = ("fetched_at", "fetch_id")
DELIVERY_ORDER = ("fetched_at", "batch_id")

SERIES_SOURCES_SCHEMA = "series_id bigint, series_name string, base_url string"
MONTH_PAGES_SCHEMA = (
    "fetch_id bigint, series_id bigint, month_start date, tier string, url string, "
    "html string, fetched_at timestamp_ntz, fetch_error string"
)
INDEX_PAGES_SCHEMA = (
    "fetch_id bigint, series_id bigint, tier string, url string, "
    "html string, fetched_at timestamp_ntz, fetch_error string"
)
CATALOG_FILE_SCHEMA = (
    "series_id bigint, datatype string, starttime string, endtime string"
)
RANGE_REQUESTS_SCHEMA = (
    "request_id bigint, series_id bigint, starttime string, endtime string, "
    "requested_at timestamp_ntz"
)
HOURLY_STORE_SCHEMA = "series_id bigint, ts timestamp_ntz, value_nt double, tier string, fetched_at timestamp_ntz"
HOURLY_FEED_SCHEMA = f"batch_id bigint, {HOURLY_STORE_SCHEMA}"
YEAR_FILES_SCHEMA = "series_id bigint, file_year int, file_text string"
MONTH_FILES_SCHEMA = "series_id bigint, month_start date, file_kind string, saved_at timestamp_ntz, file_text string"
