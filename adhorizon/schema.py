"""Column names, keys and sentinel values shared by all tables."""

GOOGLE_ADS = "Google Ads"
BING_ADS = "Bing Ads"
META_ADS = "Meta Ads"
CHANNELS = (BING_ADS, GOOGLE_ADS, META_ADS)

MEASURES = ("spend", "revenue", "clicks", "impressions", "conversions", "daily_budget")
ROLES = ("date", "campaign_id", "campaign_name", "campaign_type", *MEASURES)
REQUIRED_ROLES = ("date", "spend", "revenue", "clicks", "impressions")
MICROS_PER_UNIT = 1_000_000

FACT_KEY = ("date", "channel", "campaign_id")
FACT_COLUMNS = (
    "date",
    "campaign_id",
    "channel",
    *MEASURES,
    "campaign_name",
    "campaign_type",
)

LEVELS = ("channel", "campaign_type", "campaign")
SERIES_KEY = ("level", "channel", "series_id")

# Sentinel values for missing IDs or names, and for rolled-up keys.
UNKNOWN = "Unknown"
ALL = "ALL"
ALL_TYPES = "ALL_TYPES"
ALL_CAMPAIGNS = "ALL_CAMPAIGNS"

HORIZON = "forecast_period_days"
HORIZONS = (30, 60, 90)
DEFAULT_HORIZON = 30

PERCENTILES = (10, 50, 90)
REVENUE_RANGE = ("revenue_p10", "revenue_p50", "revenue_p90")
ROAS_RANGE = ("roas_p10", "roas_p50", "roas_p90")
HISTORICAL_ROAS_RANGE = ("hist_roas_p10", "hist_roas_p50", "hist_roas_p90")
FORECAST_VALUES = (*REVENUE_RANGE, *ROAS_RANGE)

SEED = 42
