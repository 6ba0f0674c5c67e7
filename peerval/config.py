"""Defaults of the valuation pipeline.

Every operator takes these as keyword parameters; the values here are the
ones the published pipeline uses.
"""

from __future__ import annotations

# Fiscal year whose assessments are labelled, and the history years before it.
BASE_YEAR = 2026
HISTORY_YEARS = (2020, 2021, 2022, 2023, 2024, 2025)

# Peer labelling: a value more than 15% above (below) the peer median is
# over- (under-) valued; a peer group needs at least 10 members.
THRESHOLD = 0.15
MIN_GROUP_SIZE = 10

# Peer hierarchy, finest level first. Each level is a list of grouping keys.
PEER_LEVELS = (
    ("boro", "bldg_class", "fintaxclass", "yrbuilt_bin", "resarea_bin", "mktval_bin"),
    ("boro", "bldg_class", "fintaxclass", "yrbuilt_bin", "mktval_bin"),
    ("boro", "bldg_class", "fintaxclass", "mktval_bin"),
    ("boro", "bldg_class", "fintaxclass"),
    ("boro", "bldg_class"),
)

# Labels, in the order reports and confusion matrices use.
LABELS = ("undervalued", "fairly_valued", "overvalued")
UNKNOWN = "unknown"

# Quantile bins: residential-area quintiles and FY2025 market-value ventiles.
RESAREA_LABELS = ("xs", "sm", "md", "lg", "xl")
MKTVAL_QUANTILES = 20

# Sales: the ingest keeps prices above the nominal-transfer floor; the sale
# features use prices of at least the market floor up to the cutoff year.
NOMINAL_PRICE_FLOOR = 10000.0
MARKET_PRICE_FLOOR = 50000.0
SALE_CUTOFF_YEAR = 2025
# Years since the last sale given to a lot with no qualifying sale.
UNSOLD_YEARS_SINCE_SALE = 26

# Clean roll columns and their types, in output order.
ROLL_COLUMNS = (
    ("bbl", "string"),
    ("boro", "bigint"),
    ("block", "bigint"),
    ("lot", "bigint"),
    ("bldg_class", "string"),
    ("finacttot", "double"),
    ("finactland", "double"),
    ("finmkttot", "double"),
    ("pyacttot", "double"),
    ("pyactland", "double"),
    ("gross_sqft", "double"),
    ("land_area", "double"),
    ("num_bldgs", "double"),
    ("yrbuilt", "double"),
    ("bld_story", "double"),
    ("units", "double"),
    ("coop_apts", "double"),
    ("lot_frt", "double"),
    ("lot_dep", "double"),
    ("lot_irreg", "string"),
    ("street_name", "string"),
    ("zip_code", "string"),
    ("zoning", "string"),
    ("fiscal_year", "string"),
    ("tax_year", "string"),
    ("fintaxclass", "string"),
    ("residential_area_gross", "double"),
)

# Roll fields read from each record, by their layout names.
ROLL_FIELDS = {
    "boro": "BORO",
    "block": "BLOCK",
    "lot": "LOT",
    "bldg_class": "BLDG_CLASS",
    "finacttot": "FINACTTOT",
    "finactland": "FINACTLAND",
    "finmkttot": "FINMKTTOT",
    "pyacttot": "PYACTTOT",
    "pyactland": "PYACTLAND",
    "gross_sqft": "GROSS_SQFT",
    "land_area": "LAND_AREA",
    "num_bldgs": "NUM_BLDGS",
    "yrbuilt": "YRBUILT",
    "bld_story": "BLD_STORY",
    "units": "UNITS",
    "coop_apts": "COOP_APTS",
    "lot_frt": "LOT_FRT",
    "lot_dep": "LOT_DEP",
    "lot_irreg": "LOT_IRREG",
    "street_name": "STREET_NAME",
    "zip_code": "ZIP_CODE",
    "zoning": "ZONING",
    "fintaxclass": "FINTAXCLASS",
    "residential_area_gross": "RESIDENTIAL_AREA_GROSS",
}
RECTYPE_FIELD = "RECTYPE"
PROPERTY_RECTYPE = "1"
# A line may carry this many fields beyond its file's first line.
MAX_EXTRA_FIELDS = 20

# History measures carried into the panel.
MEASURES = ("finacttot", "finactland", "finmkttot")

# Sales columns of the clean sales table, keyed by their normalised header.
SALE_COLUMNS = (
    ("BOROUGH", "borough", "bigint"),
    ("NEIGHBORHOOD", "neighborhood", "string"),
    ("BUILDING CLASS CATEGORY", "building_class_category", "string"),
    ("BLOCK", "block", "bigint"),
    ("LOT", "lot", "bigint"),
    ("ADDRESS", "address", "string"),
    ("APARTMENT NUMBER", "apartment_number", "string"),
    ("ZIP CODE", "zip_code", "string"),
    ("RESIDENTIAL UNITS", "residential_units", "double"),
    ("COMMERCIAL UNITS", "commercial_units", "double"),
    ("TOTAL UNITS", "total_units", "double"),
    ("LAND SQUARE FEET", "land_square_feet", "double"),
    ("GROSS SQUARE FEET", "gross_square_feet", "double"),
    ("YEAR BUILT", "year_built", "double"),
    ("TAX CLASS AT TIME OF SALE", "tax_class_at_time_of_sale", "string"),
    ("BUILDING CLASS AT TIME OF SALE", "building_class_at_time_of_sale", "string"),
    ("SALE PRICE", "sale_price", "double"),
    ("SALE DATE", "sale_date", "timestamp_ntz"),
)
# Header scan: the first of this many rows naming both tokens, else the fallback row.
HEADER_TOKENS = ("BOROUGH", "BLOCK")
HEADER_SCAN_ROWS = 10
HEADER_FALLBACK_ROW = 4

# The model features, in model input order (138 names).
FEATURES = (
    "boro_code bldg_class_code zip_code_code zoning_code "
    "log_gross_sqft log_land_area num_bldgs units coop_apts bld_story lot_area sqft_per_unit "
    "coverage_ratio building_age building_era log_assess_per_sqft mkt_to_assess log_mkt_to_assess "
    "assess_trend assess_volatility consistent_overvalued consistent_undervalued consistent_fair "
    "dominant_class assess_at_cap mkt_trend mkt_vs_assess_trend_spread zip_mean_assess "
    "zip_median_assess zip_assess_std assess_vs_zip_median bldg_class_mean_assess "
    "bldg_class_median_assess assess_vs_bldg_class_median age_x_assess_per_sqft "
    "proj_finacttot_fy2026 proj_ratio_finacttot_fy2026 proj_resid_finacttot_fy2026 "
    "proj_finactland_fy2026 proj_ratio_finactland_fy2026 proj_resid_finactland_fy2026 "
    "proj_finmkttot_fy2026 proj_ratio_finmkttot_fy2026 proj_resid_finmkttot_fy2026 "
    "overvalued_2020 undervalued_2020 fairly_valued_2020 overvalued_2021 undervalued_2021 "
    "fairly_valued_2021 overvalued_2022 undervalued_2022 fairly_valued_2022 overvalued_2023 "
    "undervalued_2023 fairly_valued_2023 overvalued_2024 undervalued_2024 fairly_valued_2024 "
    "overvalued_2025 undervalued_2025 fairly_valued_2025 "
    "log_finacttot_fy2020 log_finacttot_fy2021 log_finacttot_fy2022 log_finacttot_fy2023 "
    "log_finacttot_fy2024 log_finacttot_fy2025 log_finactland_fy2020 log_finactland_fy2021 "
    "log_finactland_fy2022 log_finactland_fy2023 log_finactland_fy2024 log_finactland_fy2025 "
    "log_finmkttot_fy2020 log_finmkttot_fy2021 log_finmkttot_fy2022 log_finmkttot_fy2023 "
    "log_finmkttot_fy2024 log_finmkttot_fy2025 "
    "assess_yoy_fy2021 assess_yoy_fy2022 assess_yoy_fy2023 assess_yoy_fy2024 assess_yoy_fy2025 "
    "land_yoy_fy2021 land_yoy_fy2022 land_yoy_fy2023 land_yoy_fy2024 land_yoy_fy2025 "
    "mkt_yoy_fy2021 mkt_yoy_fy2022 mkt_yoy_fy2023 mkt_yoy_fy2024 mkt_yoy_fy2025 "
    "mkt_assess_gap_yoy_fy2021 mkt_assess_gap_yoy_fy2022 mkt_assess_gap_yoy_fy2023 "
    "mkt_assess_gap_yoy_fy2024 mkt_assess_gap_yoy_fy2025 "
    "cumul_growth_fy2021 cumul_growth_fy2022 cumul_growth_fy2023 cumul_growth_fy2024 "
    "cumul_growth_fy2025 cumul_mkt_growth_fy2021 cumul_mkt_growth_fy2022 cumul_mkt_growth_fy2023 "
    "cumul_mkt_growth_fy2024 cumul_mkt_growth_fy2025 "
    "assess_accel_fy2022 assess_accel_fy2023 assess_accel_fy2024 assess_accel_fy2025 "
    "assess_per_sqft_fy2020 assess_per_sqft_fy2021 assess_per_sqft_fy2022 assess_per_sqft_fy2023 "
    "assess_per_sqft_fy2024 assess_per_sqft_fy2025 land_ratio_fy2020 land_ratio_fy2021 "
    "land_ratio_fy2022 land_ratio_fy2023 land_ratio_fy2024 land_ratio_fy2025 "
    "has_recent_sale n_sales last_sale_price log_last_sale_price last_sale_year years_since_sale "
    "max_sale_price median_sale_price sale_price_trend sale_price_per_sqft sale_to_assess_ratio "
    "log_sale_to_assess"
).split()

# The twelve sales features.
SALE_FEATURES = (
    "has_recent_sale", "n_sales", "last_sale_price", "log_last_sale_price", "last_sale_year",
    "years_since_sale", "max_sale_price", "median_sale_price", "sale_price_trend",
    "sale_price_per_sqft", "sale_to_assess_ratio", "log_sale_to_assess",
)

SEED = 42
