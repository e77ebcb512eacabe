"""Column names and constant values shared across tables."""

SERIES_KEY = ("plant_id", "sku_id")
SERIES_PERIOD_KEY = (*SERIES_KEY, "period")
FORECAST_KEY = (*SERIES_PERIOD_KEY, "model_type")
EXTENDED_GRAIN = ("plant_id", "sku_group", "customer_id", "market_id")
ORDER_ID_COLUMNS = ("plant_id", "sku_id", "sku_group", "customer_id", "market_id")
HIERARCHY_COLUMNS = ("market_id", "plant_id", "sku_group", "sku_id")

# Demand drivers (order attributes) and signals (external economic indicators).
DRIVER_COLUMNS = ("price_per_ton", "lead_time_days", "promo_flag", "safety_stock_tons")
SIGNAL_COLUMNS = (
    "construction_index",
    "interest_rate",
    "inflation_rate",
    "tariff_rate",
)

# Plan layers, in order; each builds on the previous one.
SYSTEM = "system"
SALES = "sales"
MARKET_ADJUSTED = "market_adjusted"
CONSENSUS = "consensus"

UNKNOWN_MARKET = "UNKNOWN"
UNKNOWN_GROUP = "Unknown"
