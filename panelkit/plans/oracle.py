"""DuckDB statements that state what a query returns, as independent checks.

Each statement runs over the raw tables registered as DuckDB views under
their own names.  They are written from the definitions of the queries, not
from the Spark code, and share a chain of common table expressions for the
stages that many queries build on.  DuckDB's own semantics differ from Spark's
in places that matter here, and the statements spell them out: division by
zero goes through ``NULLIF``, NaN is tested with ``isnan``, and decimal
literals are cast to ``DOUBLE``.
"""

from __future__ import annotations

from panelkit import config

M = config.MEASURES
TRIM = "' ' || chr(9) || chr(160)"


def _cols(template: str, cols: list[str] = M, sep: str = ", ") -> str:
    return sep.join(template.format(c=c) for c in cols)


def _norm(x: str) -> str:
    return f"replace(trim({x}, {TRIM}), chr(160), ' ')"


_MEASURE_PIVOT = ", ".join(
    f"max(value) FILTER (WHERE measure = '{m}') AS {c}" for m, c in config.MEASURE_COLUMNS.items())

NAMES = f"""
spell AS (
    SELECT provider, location FROM emission_reports
    UNION SELECT provider, location FROM energy_use
),
norm AS (SELECT provider, location, {_norm('location')} AS name FROM spell),
loc_keys AS (SELECT lower(name) AS k, name AS canon FROM locations),
alias_keys AS (
    SELECT provider, lower({_norm('raw_name')}) AS k, min(canonical_name) AS canonical
    FROM name_aliases GROUP BY ALL
),
names AS (
    SELECT n.provider, n.location, n.name,
           coalesce(l.canon, a1.canonical, a2.canonical, n.name) AS country,
           CASE WHEN l.canon IS NOT NULL THEN 'name'
                WHEN a1.canonical IS NOT NULL OR a2.canonical IS NOT NULL THEN 'alias'
                ELSE 'none' END AS via
    FROM norm n
    LEFT JOIN loc_keys l ON l.k = lower(n.name)
    LEFT JOIN alias_keys a1 ON a1.provider = n.provider AND a1.k = lower(n.name)
    LEFT JOIN alias_keys a2 ON a2.provider IS NULL AND a2.k = lower(n.name)
)"""

INGEST = NAMES + f""",
classified AS (
    SELECT r.*, n.country, n.via,
           CASE WHEN n.via = 'none' THEN 'unmatched_name'
                WHEN r.unit NOT IN ('MtC', 'tC', 'MtCO2', 'MtCO2e', '°C') THEN 'unknown_unit'
                WHEN r.year < 1750 OR r.year > 2023 THEN 'year_out_of_range' END AS reason
    FROM emission_reports r JOIN names n USING (provider, location)
),
accepted AS (
    SELECT report_id, provider, release, country, iso_code, year, measure,
           (CASE WHEN isnan(value) THEN NULL ELSE value END)
             * (CASE unit WHEN 'MtC' THEN 3.664::DOUBLE WHEN 'tC' THEN 3.664e-6::DOUBLE
                ELSE 1.0::DOUBLE END) AS value,
           CASE WHEN unit IN ('MtC', 'tC', 'MtCO2') THEN 'MtCO2' ELSE unit END AS unit,
           received_at
    FROM classified WHERE reason IS NULL
)"""

OBSERVATIONS = INGEST + """,
observations AS (
    SELECT provider, country, year, measure, value, unit, release, report_id
    FROM accepted
    QUALIFY row_number() OVER (PARTITION BY provider, country, year, measure
                               ORDER BY release DESC, received_at DESC, report_id DESC) = 1
)"""

PANEL = OBSERVATIONS + f""",
merged AS (SELECT country, year, {_MEASURE_PIVOT} FROM observations GROUP BY country, year),
fold_add AS (
    SELECT f.host_entity AS country, m.year, {_cols('sum(m.{c}) AS {c}')}
    FROM merged m JOIN entity_folds f ON m.country = f.special_entity GROUP BY ALL
),
folded AS (
    SELECT coalesce(p.country, a.country) AS country, coalesce(p.year, a.year) AS year,
           {_cols('CASE WHEN p.{c} IS NULL AND a.{c} IS NULL THEN NULL ELSE coalesce(p.{c}, 0) + coalesce(a.{c}, 0) END AS {c}')}
    FROM merged p FULL JOIN fold_add a ON p.country = a.country AND p.year = a.year
),
leaves AS (
    SELECT * FROM folded
    WHERE country IN (SELECT name FROM locations WHERE kind IN ('country', 'territory', 'special'))
      AND country NOT IN (SELECT special_entity FROM entity_folds)
),
members AS (
    SELECT DISTINCT group_name, group_kind AS gtype, member_name FROM group_members
    WHERE group_kind IN ('continent', 'income')
    UNION
    SELECT DISTINCT e.group_name, 'exclusion', g.member_name
    FROM (SELECT DISTINCT group_name, base_group FROM group_exclusions) e
    JOIN group_members g ON g.group_name = e.base_group
    WHERE NOT EXISTS (SELECT 1 FROM group_exclusions x
                      WHERE x.group_name = e.group_name AND x.excluded_member = g.member_name)
),
member_sums AS (
    SELECT m.group_name AS country, m.gtype, l.year, {_cols('sum(l.{c}) AS {c}')}
    FROM leaves l JOIN members m ON m.member_name = l.country GROUP BY ALL
),
panel_members AS (SELECT DISTINCT group_name, member_name FROM members WHERE group_name <> 'World'),
panel_member_sums AS (
    SELECT m.group_name AS country, 'group' AS gtype, l.year, {_cols('sum(l.{c}) AS {c}')}
    FROM leaves l JOIN panel_members m ON m.member_name = l.country GROUP BY ALL
),
world_years AS (SELECT year FROM leaves UNION SELECT year FROM folded WHERE country = 'World'),
leaf_sums AS (SELECT year, {_cols('sum({c}) AS {c}')} FROM leaves GROUP BY year),
world AS (
    SELECT 'World' AS country, 'world' AS gtype, y.year,
           {_cols('coalesce(w.{c}, s.{c}) AS {c}')}
    FROM world_years y
    LEFT JOIN leaf_sums s ON s.year = y.year
    LEFT JOIN (SELECT * FROM folded WHERE country = 'World') w ON w.year = y.year
),
group_rows AS (SELECT * FROM member_sums UNION ALL SELECT * FROM world),
group_totals AS (
    SELECT country, year, {_cols('{c}')}, false AS is_aggregate FROM folded
    WHERE country <> 'World'
      AND country NOT IN (SELECT group_name FROM group_members UNION SELECT group_name FROM group_exclusions)
    UNION ALL
    SELECT country, year, {_cols('{c}')}, true FROM panel_member_sums
    UNION ALL
    SELECT country, year, {_cols('{c}')}, true FROM world
)"""

DENOMINATED = PANEL + f""",
dens AS (
    SELECT location, year, max(population) AS population,
           max(CASE WHEN isnan(gdp) THEN NULL ELSE gdp END) AS gdp
    FROM denominators GROUP BY ALL
),
energy_rows AS (
    SELECT e.record_id, e.provider, n.country, n.via <> 'none' AS matched, e.year,
           CASE WHEN isnan(e.primary_energy_twh) THEN NULL ELSE e.primary_energy_twh END AS twh,
           e.release
    FROM (SELECT DISTINCT * FROM energy_use) e JOIN names n USING (provider, location)
),
energy_pick AS (
    SELECT country, year,
           arg_max(twh, record_id) FILTER (WHERE provider = 'Energy Review Board' AND twh IS NOT NULL) AS v0,
           arg_max(twh, record_id) FILTER (WHERE provider = 'Intl Energy Office' AND twh IS NOT NULL) AS v1
    FROM energy_rows WHERE matched GROUP BY ALL
),
energy AS (
    SELECT country, year, coalesce(v0, v1) AS primary_energy_consumption,
           CASE WHEN v0 IS NOT NULL THEN 'Energy Review Board'
                WHEN v1 IS NOT NULL THEN 'Intl Energy Office' END AS provider
    FROM energy_pick
),
leaf_dens AS (
    SELECT l.country, l.year, d.population, d.gdp, e.primary_energy_consumption AS pce
    FROM leaves l
    LEFT JOIN dens d ON d.location = l.country AND d.year = l.year
    LEFT JOIN energy e ON e.country = l.country AND e.year = l.year
),
group_dens AS (
    SELECT m.group_name AS country, l.year, sum(l.population) AS population, sum(l.gdp) AS gdp,
           sum(l.pce) AS pce
    FROM leaf_dens l JOIN panel_members m ON m.member_name = l.country GROUP BY ALL
    UNION ALL
    SELECT 'World', year, sum(population), sum(gdp), sum(pce) FROM leaf_dens GROUP BY year
),
denominated AS (
    SELECT g.*, loc.iso_code,
           CASE WHEN g.is_aggregate THEN gd.population ELSE d.population END AS population,
           CASE WHEN g.is_aggregate THEN gd.gdp ELSE d.gdp END AS gdp,
           CASE WHEN g.is_aggregate THEN coalesce(e.primary_energy_consumption, gd.pce)
                ELSE e.primary_energy_consumption END AS primary_energy_consumption
    FROM group_totals g
    LEFT JOIN locations loc ON loc.name = g.country
    LEFT JOIN dens d ON d.location = g.country AND d.year = g.year
    LEFT JOIN energy e ON e.country = g.country AND e.year = g.year
    LEFT JOIN group_dens gd ON gd.country = g.country AND gd.year = g.year
),
base AS (SELECT *, co2 + land_use_change_co2 AS co2_including_luc FROM denominated)"""


def _with(chain: str, select: str) -> str:
    return f"WITH {chain.strip()}\n{select.strip()}\n"


def _div(num: str, den: str, scale: str = "") -> str:
    n = f"({num}){scale}"
    return f"{n} / NULLIF(({den})::DOUBLE, 0)"


HARMONIZE_LOCATION_NAMES_SQL = _with(NAMES, "SELECT provider, location AS raw_name, country, via FROM names")

UNMAPPED_LOCATION_NAMES_SQL = _with(NAMES, """
SELECT 'emission_reports' AS source_table, r.provider, n.name, count(*) AS rows,
       min(r.year) AS first_year, max(r.year) AS last_year
FROM emission_reports r JOIN names n USING (provider, location) WHERE n.via = 'none' GROUP BY ALL
UNION ALL
SELECT 'energy_use', r.provider, n.name, count(*), min(r.year), max(r.year)
FROM energy_use r JOIN names n USING (provider, location) WHERE n.via = 'none' GROUP BY ALL
""")

ACCEPTED_REPORTS_SQL = _with(INGEST, "SELECT * FROM accepted")

QUARANTINED_REPORTS_SQL = _with(INGEST, """
SELECT report_id, provider, location, year, measure, reason FROM classified WHERE reason IS NOT NULL
""")

OBSERVATIONS_SQL = _with(OBSERVATIONS, "SELECT * FROM observations")

OBSERVATIONS_AS_OF_SQL = _with(INGEST, """
SELECT provider, country, year, measure, value, unit, release, report_id
FROM accepted WHERE received_at <= TIMESTAMP '2023-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY provider, country, year, measure
                           ORDER BY release DESC, received_at DESC, report_id DESC) = 1
""")

RELEASE_REVISIONS_SQL = _with(INGEST, """
, per_release AS (
    SELECT provider, country, year, measure, release, value FROM accepted
    QUALIFY row_number() OVER (PARTITION BY provider, country, year, measure, release
                               ORDER BY received_at DESC, report_id DESC) = 1
), paired AS (
    SELECT *, lag(release) OVER w AS previous_release, lag(value) OVER w AS previous_value
    FROM per_release
    WINDOW w AS (PARTITION BY provider, country, year, measure ORDER BY release)
)
SELECT provider, country, year, measure, release, previous_release, previous_value, value,
       value - previous_value AS change
FROM paired WHERE previous_release IS NOT NULL AND value IS DISTINCT FROM previous_value
""")

MERGED_PANEL_SQL = _with(PANEL, "SELECT * FROM merged")
FOLDED_PANEL_SQL = _with(PANEL, "SELECT * FROM folded")

REGION_AGGREGATES_SQL = _with(PANEL, f"""
SELECT country, year, {_cols('{c}')} FROM group_rows WHERE gtype IN ('continent', 'world')
""")
INCOME_GROUP_AGGREGATES_SQL = _with(PANEL, f"""
SELECT country, year, {_cols('{c}')} FROM group_rows WHERE gtype = 'income'
""")
EXCLUSION_AGGREGATES_SQL = _with(PANEL, f"""
SELECT country, year, {_cols('{c}')} FROM group_rows WHERE gtype = 'exclusion'
""")
GROUP_TOTALS_SQL = _with(PANEL, "SELECT * FROM group_totals")

_UNPIVOT_WORLD = " UNION ALL ".join(
    f"SELECT w.year, '{c}' AS measure, w.{c} AS reported, s.{c} AS leaf_sum FROM w JOIN leaf_sums s USING (year)"
    for c in M)

WORLD_TOTAL_RECONCILIATION_SQL = _with(PANEL, f"""
, w AS (SELECT * FROM folded WHERE country = 'World'),
pairs AS ({_UNPIVOT_WORLD})
SELECT year, measure, reported, leaf_sum, reported - leaf_sum AS difference,
       100 * (reported - leaf_sum) / NULLIF(reported, 0) AS pct_difference
FROM pairs WHERE reported IS NOT NULL AND leaf_sum IS NOT NULL
""")

_UNPIVOT_REGION = " UNION ALL ".join(
    f"SELECT s.country, s.year, '{c}' AS measure, s.{c} AS reported, r.{c} AS computed "
    f"FROM sent s LEFT JOIN (SELECT * FROM group_rows WHERE gtype = 'continent') r "
    f"ON r.country = s.country AND r.year = s.year" for c in M)

REGIONAL_TOTAL_RECONCILIATION_SQL = _with(PANEL, f"""
, sent AS (SELECT * FROM folded WHERE country IN
           (SELECT group_name FROM group_members WHERE group_kind = 'continent')),
pairs AS ({_UNPIVOT_REGION})
SELECT country, year, measure, reported, computed, reported - computed AS difference
FROM pairs WHERE reported IS NOT NULL
""")

UNASSIGNED_EMITTERS_SQL = _with(PANEL, """
, emitting AS (SELECT country, count(*) AS years, sum(co2) AS total_co2
               FROM leaves WHERE co2 IS NOT NULL GROUP BY country),
kinds AS (SELECT * FROM (VALUES ('continent'), ('income')) t(group_kind))
SELECT e.country, k.group_kind, e.years, e.total_co2
FROM emitting e CROSS JOIN kinds k
WHERE NOT EXISTS (SELECT 1 FROM group_members g
                  WHERE g.group_kind = k.group_kind AND g.member_name = e.country)
""")

TOP_EMITTERS_BY_YEAR_SQL = _with(PANEL, """
, ranked AS (
    SELECT year, country, co2,
           row_number() OVER (PARTITION BY year ORDER BY co2 DESC, country) AS rank
    FROM folded
    WHERE co2 IS NOT NULL
      AND country IN (SELECT name FROM locations WHERE kind IN ('country', 'territory'))
)
SELECT year, rank::INTEGER AS rank, country, co2, 100 * co2 / NULLIF(sum(co2) OVER (PARTITION BY year), 0) AS share_of_top
FROM ranked WHERE rank <= 10
""")

PROVIDER_COVERAGE_SQL = _with(OBSERVATIONS, """
SELECT provider, measure, count(*) AS cells, count(*) FILTER (WHERE value IS NULL) AS null_cells,
       count(DISTINCT country) FILTER (WHERE value IS NOT NULL) AS locations,
       min(year) FILTER (WHERE value IS NOT NULL) AS first_year,
       max(year) FILTER (WHERE value IS NOT NULL) AS last_year
FROM observations GROUP BY ALL
""")

FIRST_ISO_CODE_SQL = _with(INGEST, """
SELECT country, year AS first_year, iso_code FROM accepted
QUALIFY row_number() OVER (PARTITION BY country ORDER BY year, report_id) = 1
""")

ISO_CODE_GAPS_SQL = _with(INGEST, """
SELECT country, count(*) FILTER (WHERE iso_code IS NULL) AS null_rows,
       count(*) FILTER (WHERE iso_code IS NOT NULL) AS coded_rows,
       min(year) FILTER (WHERE iso_code IS NOT NULL) AS first_coded_year,
       count(DISTINCT iso_code) AS codes
FROM accepted GROUP BY country
HAVING count(*) FILTER (WHERE iso_code IS NULL) > 0 AND count(*) FILTER (WHERE iso_code IS NOT NULL) > 0
""")

DISTINCT_ENTITIES_SQL = _with(PANEL, """
SELECT country, (row_number() OVER (ORDER BY country))::INTEGER AS position
FROM (SELECT DISTINCT country FROM merged)
""")

LATEST_YEAR_SQL = _with(PANEL, "SELECT max(year) AS latest_year, count(*) AS rows FROM merged")

_UNPIVOT_NEG = " UNION ALL ".join(
    f"SELECT country, year, '{c}' AS column, {c} AS value FROM merged WHERE {c} < 0"
    for c in config.NON_NEGATIVE)
NEGATIVE_EMISSIONS_SQL = _with(PANEL, f"SELECT * FROM ({_UNPIVOT_NEG})")

_CHANGES_BEFORE = "TIMESTAMP '2023-01-01 00:00:00'"
_CHANGES_AFTER = "TIMESTAMP '2024-06-30 00:00:00'"
PANEL_CHANGES_BETWEEN_SQL = _with(INGEST, f"""
, obs_b AS (SELECT provider, country, year, measure, value FROM accepted
            WHERE received_at <= {_CHANGES_BEFORE}
            QUALIFY row_number() OVER (PARTITION BY provider, country, year, measure
                                       ORDER BY release DESC, received_at DESC, report_id DESC) = 1),
obs_a AS (SELECT provider, country, year, measure, value FROM accepted
          WHERE received_at <= {_CHANGES_AFTER}
          QUALIFY row_number() OVER (PARTITION BY provider, country, year, measure
                                     ORDER BY release DESC, received_at DESC, report_id DESC) = 1),
pb AS (SELECT country, year, {_MEASURE_PIVOT} FROM obs_b GROUP BY ALL),
pa AS (SELECT country, year, {_MEASURE_PIVOT} FROM obs_a GROUP BY ALL),
j AS (SELECT coalesce(pa.country, pb.country) AS country, coalesce(pa.year, pb.year) AS year,
             {_cols('pb.{c} AS b_{c}, pa.{c} AS a_{c}')}
      FROM pa FULL JOIN pb ON pa.country = pb.country AND pa.year = pb.year),
long AS ({" UNION ALL ".join(f"SELECT country, year, '{c}' AS column, b_{c} AS before, a_{c} AS after FROM j" for c in M)})
SELECT * FROM long WHERE before IS DISTINCT FROM after
""")

COMBINE_ENERGY_PROVIDERS_SQL = _with(DENOMINATED, "SELECT * FROM energy")

ENERGY_PROVIDER_DISAGREEMENT_SQL = _with(DENOMINATED, """
SELECT country, year, v0 AS value_a, v1 AS value_b,
       abs(v0 - v1) / NULLIF(greatest(abs(v0), abs(v1)), 0) AS relative_difference
FROM energy_pick
WHERE v0 IS NOT NULL AND v1 IS NOT NULL
  AND abs(v0 - v1) / NULLIF(greatest(abs(v0), abs(v1)), 0) > 0.05
""")

INGEST_ENERGY_USE_SQL = _with(DENOMINATED, """
SELECT record_id, provider, country, matched, year, twh AS primary_energy_twh, release FROM energy_rows
""")

INGEST_DENOMINATORS_SQL = """
SELECT location, year, max(population) AS population,
       max(CASE WHEN isnan(gdp) THEN NULL ELSE gdp END) AS gdp,
       count(DISTINCT population) > 1
         OR count(DISTINCT CASE WHEN isnan(gdp) THEN NULL ELSE gdp END) > 1 AS conflicting
FROM denominators GROUP BY ALL
"""

DUPLICATE_DENOMINATOR_KEYS_SQL = """
SELECT location, year, count(*) AS rows,
       count(DISTINCT (population, gdp)) AS distinct_values,
       count(DISTINCT (population, gdp)) > 1 AS conflicting
FROM denominators GROUP BY ALL HAVING count(*) > 1
"""

ATTACH_DENOMINATORS_SQL = _with(DENOMINATED, "SELECT * FROM denominated")

EMPTY_PANEL_ROWS_SQL = _with(DENOMINATED, f"""
SELECT country, year FROM denominated
WHERE {_cols('{c} IS NULL', M + ['population', 'gdp', 'primary_energy_consumption'], ' AND ')}
""")

CO2_INCLUDING_LUC_SQL = _with(DENOMINATED, "SELECT country, year, co2_including_luc FROM base")

PER_CAPITA_INDICATORS_SQL = _with(DENOMINATED, "SELECT country, year, " + ", ".join(
    f"{_div(src, 'population', f' * {scale:g}')} AS {out}"
    for out, (src, scale) in config.PER_CAPITA.items()) + " FROM base")

PER_GDP_INDICATORS_SQL = _with(DENOMINATED, "SELECT country, year, " + ", ".join(
    f"{_div(src, 'gdp', ' * 1e9')} AS {out}" for out, src in config.PER_GDP.items()) + " FROM base")

PER_UNIT_ENERGY_SQL = _with(DENOMINATED, "SELECT country, year, " + ", ".join(
    f"{_div(src, 'primary_energy_consumption')} AS {out}"
    for out, src in config.PER_UNIT_ENERGY.items()) + " FROM base")

TRADE_CO2_SQL = _with(DENOMINATED, "SELECT country, year, consumption_co2 - co2 AS trade_co2 FROM base")

TRADE_CO2_SHARE_SQL = _with(DENOMINATED, f"""
SELECT country, year, {_div('consumption_co2 - co2', 'co2', ' * 100')} AS trade_co2_share FROM base
""")

_PREV = """
, prev AS (
    SELECT b.country, b.year, b.co2, b.co2_including_luc,
           p.co2 AS prev_co2, p.co2_including_luc AS prev_luc
    FROM base b LEFT JOIN base p ON p.country = b.country AND p.year = b.year - 1
)"""

CO2_GROWTH_ABS_SQL = _with(DENOMINATED + _PREV, """
SELECT country, year, co2 - prev_co2 AS co2_growth_abs,
       co2_including_luc - prev_luc AS co2_including_luc_growth_abs FROM prev
""")

CO2_GROWTH_PRCT_SQL = _with(DENOMINATED + _PREV, f"""
SELECT country, year, {_div('co2 - prev_co2', 'prev_co2', ' * 100')} AS co2_growth_prct,
       {_div('co2_including_luc - prev_luc', 'prev_luc', ' * 100')} AS co2_including_luc_growth_prct
FROM prev
""")

_CUM = ", ".join(
    f"CASE WHEN {src} IS NULL THEN NULL ELSE sum({src}) OVER w END AS cumulative_{stem}"
    for src, stem in config.SHARE_INPUTS.items())
_CUMULATIVE = f"""
, cum AS (
    SELECT *, {_CUM} FROM base
    WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

CUMULATIVE_EMISSIONS_SQL = _with(DENOMINATED + _CUMULATIVE, "SELECT country, year, " + ", ".join(
    f"cumulative_{stem}" for stem in config.SHARE_INPUTS.values()) + " FROM cum")

SHARE_OF_GLOBAL_SQL = _with(DENOMINATED, "SELECT b.country, b.year, " + ", ".join(
    f"{_div(f'b.{src}', f'w.{src}', ' * 100')} AS share_global_{stem}"
    for src, stem in config.SHARE_INPUTS.items())
    + " FROM base b LEFT JOIN (SELECT * FROM base WHERE country = 'World') w ON w.year = b.year")

SHARE_OF_GLOBAL_CUMULATIVE_SQL = _with(DENOMINATED + _CUMULATIVE, "SELECT b.country, b.year, " + ", ".join(
    f"{_div(f'b.cumulative_{stem}', f'w.cumulative_{stem}', ' * 100')} AS share_global_cumulative_{stem}"
    for stem in config.SHARE_INPUTS.values())
    + " FROM cum b LEFT JOIN (SELECT * FROM cum WHERE country = 'World') w ON w.year = b.year")

SHARE_OF_WARMING_SQL = _with(DENOMINATED, f"""
SELECT b.country, b.year,
       {_div('b.temperature_change_from_ghg', 'w.temperature_change_from_ghg', ' * 100')}
         AS share_of_temperature_change_from_ghg
FROM base b LEFT JOIN (SELECT * FROM base WHERE country = 'World') w ON w.year = b.year
""")

PEAK_EMISSIONS_SQL = _with(PANEL, """
, peak AS (
    SELECT country, year AS peak_year, co2 AS peak_co2 FROM group_totals WHERE co2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY co2 DESC, year) = 1
), latest AS (
    SELECT country, year AS latest_year, co2 AS latest_co2 FROM group_totals WHERE co2 IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1
)
SELECT p.country, peak_year, peak_co2, latest_year, latest_co2,
       100 * (peak_co2 - latest_co2) / NULLIF(peak_co2, 0) AS pct_below_peak
FROM peak p JOIN latest l USING (country)
""")

COUNTRY_LATEST_PROFILE_SQL = _with(DENOMINATED + _CUMULATIVE, f"""
, shares AS (
    SELECT c.*, {_div('c.co2', 'w.co2', ' * 100')} AS share_global_co2,
           {_div('c.co2', 'c.population', ' * 1e6')} AS co2_per_capita
    FROM cum c LEFT JOIN (SELECT * FROM base WHERE country = 'World') w ON w.year = c.year
)
SELECT country, year AS latest_year, co2, co2_per_capita, share_global_co2, cumulative_co2, population
FROM shares
WHERE NOT is_aggregate AND co2 IS NOT NULL
  AND country IN (SELECT name FROM locations WHERE kind IN ('country', 'territory'))
QUALIFY row_number() OVER (PARTITION BY country ORDER BY year DESC) = 1
""")

SELECT_LATEST_DATASET_SQL = """
SELECT name, namespace, channel, version, path, tier FROM dataset_catalog
QUALIFY row_number() OVER (PARTITION BY name, namespace, channel
                           ORDER BY tier, version DESC, path) = 1
"""

DEPRECATED_NAMES_IN_DELIVERIES_SQL = f"""
SELECT 'emission_reports' AS source_table, provider, location, count(*) AS rows
FROM emission_reports WHERE lower(trim(location, {TRIM})) IN (SELECT name FROM deprecated_names)
GROUP BY ALL
UNION ALL
SELECT 'energy_use', provider, location, count(*)
FROM energy_use WHERE lower(trim(location, {TRIM})) IN (SELECT name FROM deprecated_names)
GROUP BY ALL
"""

_UNIQUE_INDICATORS = """
ind AS (SELECT DISTINCT ON (table_name, column_name) * FROM indicators)"""

STRIP_DETAIL_LINKS_SQL = _with(_UNIQUE_INDICATORS, r"""
SELECT table_name, column_name,
       CASE WHEN contains(description_short, '(#dod:')
            THEN replace(replace(regexp_replace(description_short, '\(#dod:[^\n]*\)', '', 'g'), '[', ''), ']', '')
            ELSE description_short END AS stripped
FROM ind
""")

WHITESPACE_COLUMN_NAMES_SQL = _with(_UNIQUE_INDICATORS, r"""
SELECT table_name, column_name FROM ind
WHERE regexp_matches(column_name, '[\s\x{0b}\x{00a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{85}\x{1c}-\x{1f}]')
""")

UPPERCASE_COLUMN_NAMES_SQL = _with(_UNIQUE_INDICATORS, """
SELECT table_name, column_name, lower(column_name) AS lowered FROM ind WHERE column_name <> lower(column_name)
""")

LATEST_YEAR_TEXT = "(SELECT max(year)::VARCHAR FROM merged)"

_OVERRIDDEN = PANEL + "," + _UNIQUE_INDICATORS + f""",
overridden AS (
    SELECT table_name, column_name,
           CASE column_name WHEN 'country' THEN 'Country' WHEN 'year' THEN 'Year' ELSE title END AS title,
           title_public,
           CASE column_name WHEN 'country' THEN 'Geographic location.'
                            WHEN 'year' THEN 'Year of observation.' ELSE description_short END
             AS description_short,
           CASE WHEN column_name IN ('country', 'year', 'population') THEN NULL ELSE description END
             AS description,
           CASE WHEN column_name IN ('country', 'year') THEN '' ELSE unit END AS unit,
           CASE WHEN column_name IN ('country', 'year')
                THEN [{{'producer': 'Panel Publisher', 'title': 'Regions', 'title_snapshot': NULL::VARCHAR,
                        'date_published': {LATEST_YEAR_TEXT}, 'attribution': NULL::VARCHAR,
                        'url_main': NULL::VARCHAR}}]
                ELSE origins END AS origins
    FROM ind
),
labels AS (
    SELECT table_name, column_name, o.pos::INTEGER AS position,
           CASE WHEN nullif(o.origin.url_main, '') IS NULL THEN o.base
                ELSE o.base || ' [' || o.origin.url_main || ']' END AS label
    FROM (
        SELECT table_name, column_name, u.pos, u.origin,
               coalesce(nullif(u.origin.attribution, ''),
                        nullif(u.origin.producer, '') || ' - '
                        || coalesce(nullif(u.origin.title, ''), nullif(u.origin.title_snapshot, ''))
                        || ' (' || split_part(nullif(u.origin.date_published, ''), '-', 1) || ')') AS base
        FROM overridden,
             LATERAL (SELECT unnest(origins) AS origin, generate_subscripts(origins, 1) AS pos) u
    ) o
),
first_labels AS (
    SELECT table_name, column_name, label, min(position) AS first_pos
    FROM labels WHERE label IS NOT NULL GROUP BY ALL
),
sources AS (
    SELECT i.table_name, i.column_name,
           coalesce(string_agg(f.label, '; ' ORDER BY f.first_pos), '') AS source
    FROM overridden i LEFT JOIN first_labels f USING (table_name, column_name) GROUP BY ALL
),
descr AS (
    SELECT table_name, column_name,
           CASE WHEN description_short IS NOT NULL AND description_short <> ''
                THEN CASE WHEN contains(coalesce(title_public, title) || ' - ' || description_short, '(#dod:')
                          THEN replace(replace(regexp_replace(
                                 coalesce(title_public, title) || ' - ' || description_short,
                                 '\\(#dod:[^\\n]*\\)', '', 'g'), '[', ''), ']', '')
                          ELSE coalesce(title_public, title) || ' - ' || description_short END
                ELSE coalesce(title_public, title) END AS description
    FROM overridden
),
complete AS (
    SELECT table_name FROM overridden
    WHERE column_name IN ('country', 'year', 'iso_code', 'population', 'gdp')
    GROUP BY table_name HAVING count(DISTINCT column_name) = 5
),
codebook AS (
    SELECT o.table_name,
           (row_number() OVER (PARTITION BY o.table_name ORDER BY
             CASE o.column_name WHEN 'country' THEN 1 WHEN 'year' THEN 2 WHEN 'iso_code' THEN 3
                                WHEN 'population' THEN 4 WHEN 'gdp' THEN 5 END NULLS LAST,
             o.column_name))::INTEGER AS position,
           o.column_name AS column, d.description, coalesce(o.unit, '') AS unit, s.source
    FROM overridden o
    JOIN descr d USING (table_name, column_name)
    JOIN sources s USING (table_name, column_name)
    WHERE o.table_name IN (SELECT table_name FROM complete)
)"""

DESCRIBE_INDICATORS_SQL = _with(_OVERRIDDEN, "SELECT * FROM descr")
SOURCE_LABELS_SQL = _with(_OVERRIDDEN, "SELECT * FROM labels")
DISTINCT_SOURCES_SQL = _with(_OVERRIDDEN, "SELECT * FROM sources")
BUILD_CODEBOOK_SQL = _with(_OVERRIDDEN, "SELECT * FROM codebook")

EXPORT_CODEBOOK_SQL = _with(_OVERRIDDEN, """
SELECT table_name, position AS line, "column", description, unit, source FROM codebook
""")

METADATA_WARNINGS_SQL = _with(_OVERRIDDEN, """
SELECT table_name, column_name, 'null_unit' AS warning, 1 AS occurrences FROM overridden WHERE unit IS NULL
UNION ALL
SELECT table_name, column_name, 'legacy_description', 1 FROM overridden WHERE description IS NOT NULL
UNION ALL
SELECT table_name, column_name, 'missing_title', 1 FROM overridden WHERE title IS NULL OR title = ''
UNION ALL
SELECT table_name, column_name, 'incomplete_origin', count(*)::INTEGER FROM labels WHERE label IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'nothing_to_clear', 1 FROM ind
WHERE column_name = 'population' AND description IS NULL
""")

_PANEL_COLUMNS = config.PINNED_COLUMNS + sorted(
    c for c in M + ["primary_energy_consumption"] if c not in config.PINNED_COLUMNS)


def _fixed(c: str) -> str:
    return f"coalesce(printf('%.3f', {c}), '')"


EXPORT_PANEL_CSV_SQL = _with(DENOMINATED, "SELECT (row_number() OVER (ORDER BY country, year))::INTEGER AS row_number, "
                             + ", ".join(
                                 "coalesce(country, '') AS country" if c == "country" else
                                 f"coalesce({c}::VARCHAR, '') AS {c}" if c in ("year", "population", "iso_code") else
                                 f"{_fixed(c)} AS {c}"
                                 for c in _PANEL_COLUMNS) + " FROM denominated")

STREAM_RELEASE_LATENESS_SQL = """
SELECT provider, release, count(*) AS rows,
       count(*) FILTER (WHERE received_at > release::TIMESTAMP + INTERVAL 30 DAY) AS late_rows,
       max(received_at) AS last_received_at
FROM emission_reports GROUP BY ALL
"""

STATEMENTS: dict[str, str] = {
    "harmonize_location_names": HARMONIZE_LOCATION_NAMES_SQL,
    "unmapped_location_names": UNMAPPED_LOCATION_NAMES_SQL,
    "ingest_emission_reports": ACCEPTED_REPORTS_SQL,
    "quarantined_reports": QUARANTINED_REPORTS_SQL,
    "upsert_observations": OBSERVATIONS_SQL,
    "stream_observations_latest": OBSERVATIONS_SQL,
    "observations_as_of": OBSERVATIONS_AS_OF_SQL,
    "release_revisions": RELEASE_REVISIONS_SQL,
    "merged_emissions_panel": MERGED_PANEL_SQL,
    "fold_special_entities": FOLDED_PANEL_SQL,
    "region_aggregates": REGION_AGGREGATES_SQL,
    "income_group_aggregates": INCOME_GROUP_AGGREGATES_SQL,
    "exclusion_aggregates": EXCLUSION_AGGREGATES_SQL,
    "group_totals_panel": GROUP_TOTALS_SQL,
    "world_total_reconciliation": WORLD_TOTAL_RECONCILIATION_SQL,
    "regional_total_reconciliation": REGIONAL_TOTAL_RECONCILIATION_SQL,
    "unassigned_emitters": UNASSIGNED_EMITTERS_SQL,
    "top_emitters_by_year": TOP_EMITTERS_BY_YEAR_SQL,
    "provider_coverage": PROVIDER_COVERAGE_SQL,
    "first_iso_code": FIRST_ISO_CODE_SQL,
    "iso_code_gaps": ISO_CODE_GAPS_SQL,
    "distinct_entities": DISTINCT_ENTITIES_SQL,
    "latest_year": LATEST_YEAR_SQL,
    "negative_emissions": NEGATIVE_EMISSIONS_SQL,
    "panel_changes_between": PANEL_CHANGES_BETWEEN_SQL,
    "combine_energy_providers": COMBINE_ENERGY_PROVIDERS_SQL,
    "energy_provider_disagreement": ENERGY_PROVIDER_DISAGREEMENT_SQL,
    "ingest_energy_use": INGEST_ENERGY_USE_SQL,
    "ingest_denominators": INGEST_DENOMINATORS_SQL,
    "duplicate_denominator_keys": DUPLICATE_DENOMINATOR_KEYS_SQL,
    "attach_denominators": ATTACH_DENOMINATORS_SQL,
    "empty_panel_rows": EMPTY_PANEL_ROWS_SQL,
    "co2_including_luc": CO2_INCLUDING_LUC_SQL,
    "per_capita_indicators": PER_CAPITA_INDICATORS_SQL,
    "per_gdp_indicators": PER_GDP_INDICATORS_SQL,
    "per_unit_energy": PER_UNIT_ENERGY_SQL,
    "trade_co2": TRADE_CO2_SQL,
    "trade_co2_share": TRADE_CO2_SHARE_SQL,
    "co2_growth_abs": CO2_GROWTH_ABS_SQL,
    "co2_growth_prct": CO2_GROWTH_PRCT_SQL,
    "cumulative_emissions": CUMULATIVE_EMISSIONS_SQL,
    "share_of_global": SHARE_OF_GLOBAL_SQL,
    "share_of_global_cumulative": SHARE_OF_GLOBAL_CUMULATIVE_SQL,
    "share_of_warming": SHARE_OF_WARMING_SQL,
    "peak_emissions": PEAK_EMISSIONS_SQL,
    "country_latest_profile": COUNTRY_LATEST_PROFILE_SQL,
    "select_latest_dataset": SELECT_LATEST_DATASET_SQL,
    "deprecated_names_in_deliveries": DEPRECATED_NAMES_IN_DELIVERIES_SQL,
    "strip_detail_links": STRIP_DETAIL_LINKS_SQL,
    "whitespace_column_names": WHITESPACE_COLUMN_NAMES_SQL,
    "uppercase_column_names": UPPERCASE_COLUMN_NAMES_SQL,
    "describe_indicators": DESCRIBE_INDICATORS_SQL,
    "source_labels": SOURCE_LABELS_SQL,
    "distinct_sources": DISTINCT_SOURCES_SQL,
    "build_codebook": BUILD_CODEBOOK_SQL,
    "export_codebook": EXPORT_CODEBOOK_SQL,
    "metadata_warnings": METADATA_WARNINGS_SQL,
    "export_panel_csv": EXPORT_PANEL_CSV_SQL,
    "stream_release_lateness": STREAM_RELEASE_LATENESS_SQL,
}


APPLY_METADATA_OVERRIDES_SQL = _with(_OVERRIDDEN, "SELECT * FROM overridden")

PUBLISHED_COLUMNS = config.PINNED_COLUMNS + sorted(set(config.PUBLISHED_COLUMNS) - set(config.PINNED_COLUMNS))

_PUBLISHED_VALUES = ", ".join(f"('{c}', {i + 1})" for i, c in enumerate(PUBLISHED_COLUMNS))

UNDOCUMENTED_COLUMNS_SQL = _with(_OVERRIDDEN, f"""
, published(column_name, position) AS (VALUES {_PUBLISHED_VALUES}),
documented AS (
    SELECT table_name, "column" AS column_name FROM codebook
    UNION SELECT 'published_panel', column_name FROM panel_indicators
    UNION SELECT 'published_panel', column_name FROM indicators
)
SELECT t.table_name, p.column_name
FROM (SELECT table_name FROM codebook UNION SELECT 'published_panel') t CROSS JOIN published p
WHERE NOT EXISTS (SELECT 1 FROM documented d WHERE d.table_name = t.table_name AND d.column_name = p.column_name)
""")

CODEBOOK_ORDER_MISMATCHES_SQL = f"""
WITH published(data_column, position) AS (VALUES {_PUBLISHED_VALUES}),
own AS (
    SELECT data_column AS codebook_column, row_number() OVER (ORDER BY position) AS position FROM published
    WHERE data_column IN (SELECT column_name FROM panel_indicators UNION SELECT column_name FROM indicators)
)
SELECT coalesce(p.position, o.position)::INTEGER AS position, p.data_column, o.codebook_column
FROM published p FULL JOIN own o ON o.position = p.position
WHERE p.data_column IS DISTINCT FROM o.codebook_column
"""

_GROWTH_SQL = ", ".join([
    "c.co2 - p.co2 AS co2_growth_abs",
    f"{_div('c.co2 - p.co2', 'p.co2', ' * 100')} AS co2_growth_prct",
    "c.co2_including_luc - p.co2_including_luc AS co2_including_luc_growth_abs",
    f"{_div('c.co2_including_luc - p.co2_including_luc', 'p.co2_including_luc', ' * 100')}"
    " AS co2_including_luc_growth_prct",
])
_SHARES_SQL = ", ".join(
    [f"{_div(f'c.{src}', f'w.{src}', ' * 100')} AS share_global_{stem}" for src, stem in config.SHARE_INPUTS.items()]
    + [f"{_div(f'c.cumulative_{stem}', f'w.cumulative_{stem}', ' * 100')} AS share_global_cumulative_{stem}"
       for stem in config.SHARE_INPUTS.values()]
    + [f"{_div('c.temperature_change_from_ghg', 'w.temperature_change_from_ghg', ' * 100')}"
       " AS share_of_temperature_change_from_ghg"])
_RATIOS_SQL = ", ".join(
    [f"{_div(f'c.{src}', 'c.population', f' * {scale:g}')} AS {out}" for out, (src, scale) in config.PER_CAPITA.items()]
    + [f"{_div(f'c.{src}', 'c.gdp', ' * 1e9')} AS {out}" for out, src in config.PER_GDP.items()]
    + [f"{_div(f'c.{src}', 'c.primary_energy_consumption')} AS {out}" for out, src in config.PER_UNIT_ENERGY.items()]
    + ["c.consumption_co2 - c.co2 AS trade_co2",
       f"{_div('c.consumption_co2 - c.co2', 'c.co2', ' * 100')} AS trade_co2_share"])

_DERIVED = (
    list(config.PER_CAPITA) + list(config.PER_GDP) + list(config.PER_UNIT_ENERGY)
    + ["trade_co2", "trade_co2_share", "co2_including_luc", "co2_growth_abs", "co2_growth_prct",
       "co2_including_luc_growth_abs", "co2_including_luc_growth_prct"]
    + [f"cumulative_{s}" for s in config.SHARE_INPUTS.values()]
    + [f"share_global_{s}" for s in config.SHARE_INPUTS.values()]
    + [f"share_global_cumulative_{s}" for s in config.SHARE_INPUTS.values()]
    + ["share_of_temperature_change_from_ghg"])
FULL_PANEL_COLUMNS = config.PINNED_COLUMNS + sorted(
    set(M + ["primary_energy_consumption"] + _DERIVED) - set(config.PINNED_COLUMNS))

BUILD_EMISSIONS_PANEL_SQL = _with(DENOMINATED + _CUMULATIVE, f"""
, full_panel AS (
    SELECT c.*, {_GROWTH_SQL}, {_SHARES_SQL}, {_RATIOS_SQL}
    FROM cum c
    LEFT JOIN base p ON p.country = c.country AND p.year = c.year - 1
    LEFT JOIN (SELECT * FROM cum WHERE country = 'World') w ON w.year = c.year
)
SELECT {", ".join(FULL_PANEL_COLUMNS)} FROM full_panel
WHERE NOT ({" AND ".join(f"{c} IS NULL" for c in FULL_PANEL_COLUMNS[3:])})
""")

GROUP_COVERAGE_SQL = _with(PANEL, """
, listed AS (SELECT group_name, gtype, count(*) AS members FROM members GROUP BY ALL),
present AS (
    SELECT m.group_name, m.gtype, l.year, count(*) AS reporting_members, count(l.co2) AS members_with_co2
    FROM leaves l JOIN members m ON m.member_name = l.country GROUP BY ALL
)
SELECT p.group_name, p.gtype AS group_type, p.year, members, reporting_members, members_with_co2,
       100.0 * members_with_co2 / members AS coverage_pct
FROM present p JOIN listed USING (group_name, gtype)
""")

REJECTED_CODEBOOK_TABLES_SQL = _with(_UNIQUE_INDICATORS, """
, required(c) AS (VALUES ('country'), ('year'), ('iso_code'), ('population'), ('gdp')),
documented AS (SELECT DISTINCT table_name FROM ind)
SELECT d.table_name, list_sort(list(r.c)) AS missing_columns
FROM documented d CROSS JOIN required r
WHERE NOT EXISTS (SELECT 1 FROM ind i WHERE i.table_name = d.table_name AND i.column_name = r.c)
GROUP BY d.table_name
""")

_RECORD_ENTRIES = ", ".join(
    f"{{'key': '{c}', 'value': {c}::DOUBLE}}" for c in _PANEL_COLUMNS if c not in ("country", "iso_code"))

EXPORT_ENTITY_JSON_SQL = _with(DENOMINATED, f"""
, records AS (
    SELECT country, year, iso_code,
           map_from_entries(list_filter([{_RECORD_ENTRIES}], lambda e: e.value IS NOT NULL)) AS record
    FROM denominated
)
SELECT country, arg_min_null(iso_code, year) AS iso_code, list(record ORDER BY year) AS data
FROM records GROUP BY country
""")

STATEMENTS.update({
    "rejected_codebook_tables": REJECTED_CODEBOOK_TABLES_SQL,
    "export_entity_json": EXPORT_ENTITY_JSON_SQL,
    "group_coverage": GROUP_COVERAGE_SQL,
    "apply_metadata_overrides": APPLY_METADATA_OVERRIDES_SQL,
    "undocumented_columns": UNDOCUMENTED_COLUMNS_SQL,
    "codebook_order_mismatches": CODEBOOK_ORDER_MISMATCHES_SQL,
    "build_emissions_panel": BUILD_EMISSIONS_PANEL_SQL,
})
