"""Names and constants shared by the panel build.

Values here define the published data layout: measure names, column names
and the order of pinned columns.  They are stated once and used everywhere.
"""

from __future__ import annotations

# Entity and time columns of every panel.
ENTITY = "country"
TIME = "year"

# Columns that lead every published panel and codebook, in this order.
PINNED_COLUMNS = ["country", "year", "iso_code", "population", "gdp"]

# Raw delivery measure -> published panel column.
MEASURE_COLUMNS = {
    "fossil_total": "co2",
    "coal": "coal_co2",
    "oil": "oil_co2",
    "gas": "gas_co2",
    "cement": "cement_co2",
    "flaring": "flaring_co2",
    "other_industry": "other_industry_co2",
    "land_use_change": "land_use_change_co2",
    "consumption": "consumption_co2",
    "methane": "methane",
    "nitrous_oxide": "nitrous_oxide",
    "total_ghg": "total_ghg",
    "total_ghg_excl_lucf": "total_ghg_excluding_lucf",
    "temp_co2": "temperature_change_from_co2",
    "temp_ch4": "temperature_change_from_ch4",
    "temp_n2o": "temperature_change_from_n2o",
    "temp_ghg": "temperature_change_from_ghg",
}

# The 17 measure columns of the merged panel, in their published order.
MEASURES = list(MEASURE_COLUMNS.values())

# Units accepted on ingest, and the factor that turns each into the stored unit.
CO2_PER_CARBON = 3.664
UNIT_FACTORS = {
    "MtC": CO2_PER_CARBON,
    "tC": 3.664e-6,
    "MtCO2": 1.0,
    "MtCO2e": 1.0,
    "°C": 1.0,
}
# Stored unit after conversion; units not listed keep their name.
UNIT_RENAMES = {"MtC": "MtCO2", "tC": "MtCO2", "MtCO2": "MtCO2"}
ACCEPTED_UNITS = list(UNIT_FACTORS)

# Years a delivery may carry.
FIRST_YEAR = 1750
LAST_YEAR = 2023

# Location kinds whose rows are summed into group totals.
LEAF_KINDS = ["country", "territory", "special"]
# Location kinds that count as countries in rankings and profiles.
COUNTRY_KINDS = ["country", "territory"]

WORLD = "World"

# Primary-energy providers, in order of precedence.
ENERGY_PROVIDERS = ["Energy Review Board", "Intl Energy Office"]

# The measures that a complete release of each emission provider holds.
EXPECTED_MEASURES = {
    "Carbon Ledger Project": ["coal", "oil", "gas", "cement", "flaring", "other_industry", "land_use_change",
                              "consumption", "fossil_total"],
    "Sector Inventory Lab": ["methane", "nitrous_oxide", "total_ghg", "total_ghg_excl_lucf"],
    "Warming Attribution Group": ["temp_co2", "temp_ch4", "temp_n2o", "temp_ghg"],
}

# Characters trimmed from both ends of a raw location name; the no-break
# space is also turned into a plain space inside the name.
NAME_TRIM = " \t\u00a0"
NO_BREAK_SPACE = "\u00a0"

# Emission columns that must not be negative (net measures are excluded).
NON_NEGATIVE = [
    "co2", "coal_co2", "oil_co2", "gas_co2", "cement_co2", "flaring_co2",
    "other_industry_co2", "consumption_co2", "methane", "nitrous_oxide",
]

# Source columns of the cumulative and share families, with the stem used in
# the output name (cumulative_<stem>, share_global_<stem>, ...).
SHARE_INPUTS = {
    "co2": "co2",
    "coal_co2": "coal_co2",
    "oil_co2": "oil_co2",
    "gas_co2": "gas_co2",
    "cement_co2": "cement_co2",
    "flaring_co2": "flaring_co2",
    "other_industry_co2": "other_co2",
    "land_use_change_co2": "luc_co2",
    "co2_including_luc": "co2_including_luc",
}

# Per-capita outputs: output column -> (input column, scale).
PER_CAPITA = {
    "co2_per_capita": ("co2", 1e6),
    "coal_co2_per_capita": ("coal_co2", 1e6),
    "oil_co2_per_capita": ("oil_co2", 1e6),
    "gas_co2_per_capita": ("gas_co2", 1e6),
    "cement_co2_per_capita": ("cement_co2", 1e6),
    "flaring_co2_per_capita": ("flaring_co2", 1e6),
    "other_co2_per_capita": ("other_industry_co2", 1e6),
    "land_use_change_co2_per_capita": ("land_use_change_co2", 1e6),
    "co2_including_luc_per_capita": ("co2_including_luc", 1e6),
    "consumption_co2_per_capita": ("consumption_co2", 1e6),
    "methane_per_capita": ("methane", 1e6),
    "nitrous_oxide_per_capita": ("nitrous_oxide", 1e6),
    "ghg_per_capita": ("total_ghg", 1e6),
    "ghg_excluding_lucf_per_capita": ("total_ghg_excluding_lucf", 1e6),
    "energy_per_capita": ("primary_energy_consumption", 1e9),
}

# Per-GDP outputs: output column -> input column (scale 1e9 for all).
PER_GDP = {
    "co2_per_gdp": "co2",
    "co2_including_luc_per_gdp": "co2_including_luc",
    "consumption_co2_per_gdp": "consumption_co2",
    "energy_per_gdp": "primary_energy_consumption",
}

# Per-unit-energy outputs: output column -> input column.
PER_UNIT_ENERGY = {
    "co2_per_unit_energy": "co2",
    "co2_including_luc_per_unit_energy": "co2_including_luc",
}

# Growth inputs: input column -> output prefix.
GROWTH_INPUTS = {"co2": "co2", "co2_including_luc": "co2_including_luc"}

# Every column of the published panel: keys, deliveries and what is computed from them.
PUBLISHED_COLUMNS = [
    *PINNED_COLUMNS, *MEASURES, "primary_energy_consumption", "co2_including_luc", "trade_co2", "trade_co2_share",
    "share_of_temperature_change_from_ghg", *PER_CAPITA, *PER_GDP, *PER_UNIT_ENERGY,
    *[f"{stem}_growth_{form}" for stem in GROWTH_INPUTS.values() for form in ("abs", "prct")],
    *[f"{family}_{stem}" for family in ("cumulative", "share_global", "share_global_cumulative")
      for stem in SHARE_INPUTS.values()],
]

# Metadata overrides for the key columns.
DEFAULT_PUBLISHER = "Panel Publisher"
KEY_COLUMN_TEXT = {
    "country": ("Country", "Geographic location."),
    "year": ("Year", "Year of observation."),
}
KEY_ORIGIN_TITLE = "Regions"
