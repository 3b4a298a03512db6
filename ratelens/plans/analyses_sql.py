"""Reference SQL (DuckDB dialect) for the analyses, quality reports and panel queries.

Written the direct way (self-joins, window functions, recursive walks), over
the same tables registered as views under their names. Tests compare the
DataFrame results with these.
"""

from ratelens.plans.monitor_sql import MONITOR_CTES, monitor_ctes, view_ctes

# Leading/trailing white space (Unicode spaces included), in RE2 syntax.
_EDGE_SPACE = r"'^[\s\p{Z}\x{0085}\x{FEFF}]+|[\s\p{Z}\x{0085}\x{FEFF}]+$'"
_INNER_SPACE = r"'[\s\p{Z}\x{0085}\x{FEFF}]+'"


def _with(select: str, ctes: str = MONITOR_CTES) -> str:
    return "WITH " + ctes.strip() + ",\n" + select.strip()


def _real(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


NEGATIVE_REAL_RATE_SPELLS_SQL = _with(
    """
neg AS (
  SELECT entity, date, real_rate_10y,
         (year(date) * 12 + month(date)) - ROW_NUMBER() OVER (PARTITION BY entity ORDER BY date)
           AS grp
  FROM metrics WHERE real_rate_10y < 0
)
SELECT entity, MIN(date) AS start_month, MAX(date) AS end_month,
       CAST(COUNT(*) AS INTEGER) AS months, MIN(real_rate_10y) AS min_real_rate
FROM neg GROUP BY entity, grp
"""
)

ROLLING_REAL_RATE_12M_SQL = _with(
    """
win AS (
  SELECT m.entity, m.date, AVG(x.real_rate_10y) AS avg_12m,
         CAST(COUNT(x.real_rate_10y) AS INTEGER) AS months_used
  FROM metrics m
  JOIN metrics x ON x.entity = m.entity AND x.date <= m.date
                AND x.date > m.date - INTERVAL 12 MONTH
  GROUP BY m.entity, m.date
)
SELECT entity, date, avg_12m, months_used FROM win
"""
)

REAL_RATE_YEARLY_SUMMARY_SQL = _with(
    """
yearly AS (
  SELECT entity, CAST(year(date) AS INTEGER) AS year, CAST(COUNT(*) AS INTEGER) AS months,
         AVG(real_rate_10y) AS avg_real_rate, MIN(real_rate_10y) AS min_real_rate,
         MAX(real_rate_10y) AS max_real_rate, AVG(inflation_yoy) AS avg_inflation,
         CAST(COUNT(CASE WHEN real_rate_10y < 0 THEN 1 END) AS INTEGER) AS negative_months
  FROM metrics GROUP BY entity, year(date)
)
SELECT * FROM yearly
"""
)

QUARTERLY_PANEL_SQL = _with(
    """
q AS (
  SELECT *, CAST(date_trunc('quarter', date) AS DATE) AS quarter_start
  FROM wide
  QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, date_trunc('quarter', date) ORDER BY date DESC) = 1
)
SELECT entity, quarter_start, date, dgs10, cpiaucsl, fedfunds, mortgage30us, mmnrnj FROM q
"""
)

FEDFUNDS_REAL_RATE_SQL = _with(
    """
x AS (SELECT entity, date, fedfunds, inflation_yoy, fedfunds - inflation_yoy AS real_policy_rate
      FROM metrics)
SELECT * FROM x
"""
)

DEPOSIT_LOAN_GAP_HISTORY_SQL = _with(
    """
x AS (SELECT entity, date, mortgage30us, mmnrnj, mortgage30us - mmnrnj AS gap_pct FROM metrics)
SELECT * FROM x
"""
)

DAILY_YIELD_MONTHLY_STATS_SQL = _with(
    f"""
d AS (
  SELECT entity, CAST(date_trunc('month', date) AS DATE) AS month, date,
         CASE WHEN {_real('value')} THEN value END AS v
  FROM sel WHERE series_id = 'DGS10'
)
SELECT entity, month, CAST(COUNT(v) AS INTEGER) AS days, AVG(v) AS mean_value,
       MIN(v) AS min_value, MAX(v) AS max_value,
       arg_max(v, CASE WHEN v IS NOT NULL THEN date END) AS last_value
FROM d GROUP BY entity, month
"""
)

DAILY_YIELD_MEDIAN_BY_MONTH_SQL = _with(
    f"""
d AS (
  SELECT entity, CAST(date_trunc('month', date) AS DATE) AS month, value,
         ROW_NUMBER() OVER (PARTITION BY entity, date_trunc('month', date) ORDER BY value) AS pos,
         COUNT(*) OVER (PARTITION BY entity, date_trunc('month', date)) AS n
  FROM sel WHERE series_id = 'DGS10' AND {_real('value')}
)
SELECT entity, month, CAST(n AS INTEGER) AS days, value AS median_value
FROM d WHERE pos = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT))
"""
)

LOWEST_REAL_RATE_PANELS_SQL = _with(
    f"""
lowest AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY current_real_rate_10y, entity) AS INTEGER) AS rank,
         entity, current_real_rate_10y, last_observation_date
  FROM kpis WHERE {_real('current_real_rate_10y')}
)
SELECT * FROM lowest WHERE rank <= 10
"""
)

INFLATION_QUANTILES_BY_MONTH_SQL = _with(
    f"""
v AS (
  SELECT date, inflation_yoy AS x,
         ROW_NUMBER() OVER (PARTITION BY date ORDER BY inflation_yoy) AS pos,
         COUNT(*) OVER (PARTITION BY date) AS n
  FROM metrics WHERE {_real('inflation_yoy')}
)
SELECT date, n AS panels,
       MAX(CASE WHEN pos = GREATEST(1, CAST(ceil(0.1 * n) AS BIGINT)) THEN x END) AS p10,
       MAX(CASE WHEN pos = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN x END) AS p50,
       MAX(CASE WHEN pos = GREATEST(1, CAST(ceil(0.9 * n) AS BIGINT)) THEN x END) AS p90
FROM v GROUP BY date, n
"""
)

INFLATION_DISPERSION_BY_MONTH_SQL = _with(
    f"""
v AS (SELECT date, CASE WHEN NOT isnan(inflation_yoy) THEN inflation_yoy END AS x FROM metrics)
SELECT date, COUNT(x) AS panels, AVG(x) AS mean_inflation, STDDEV_SAMP(x) AS stddev_inflation,
       MIN(x) AS min_inflation, MAX(x) AS max_inflation
FROM v GROUP BY date
"""
)

DGS10_INFLATION_CORRELATION_SQL = _with(
    f"""
p AS (
  SELECT entity,
         CASE WHEN {_real('dgs10')} AND {_real('inflation_yoy')} THEN dgs10 END AS x,
         CASE WHEN {_real('dgs10')} AND {_real('inflation_yoy')} THEN inflation_yoy END AS y
  FROM metrics
)
SELECT entity, COUNT(x) AS pairs,
       CASE WHEN COUNT(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END
         AS correlation
FROM p GROUP BY entity
"""
)

REAL_RATE_LINEAR_TREND_SQL = _with(
    f"""
p AS (
  SELECT entity,
         CASE WHEN {_real('real_rate_10y')}
              THEN CAST((year(date) - 2010) * 12 + month(date) - 1 AS DOUBLE) END AS t,
         CASE WHEN {_real('real_rate_10y')} THEN real_rate_10y END AS y
  FROM metrics
)
SELECT entity, COUNT(y) AS points,
       CASE WHEN var_pop(t) > 0 THEN 12 * regr_slope(y, t) END AS slope_per_year,
       CASE WHEN var_pop(t) > 0 THEN regr_intercept(y, t) END AS intercept
FROM p GROUP BY entity
"""
)

INFLATION_FORECAST_AR1_SQL = _with(
    f"""
p AS (
  SELECT entity, date, inflation_yoy AS x,
         LEAD(inflation_yoy) OVER (PARTITION BY entity ORDER BY date) AS ny,
         LEAD(date) OVER (PARTITION BY entity ORDER BY date) AS nd
  FROM metrics
),
q AS (
  SELECT entity,
         CASE WHEN nd = date + INTERVAL 1 MONTH AND {_real('x')} AND {_real('ny')} THEN x END AS xx,
         CASE WHEN nd = date + INTERVAL 1 MONTH AND {_real('x')} AND {_real('ny')} THEN ny END AS yy
  FROM p
),
fit AS (
  SELECT entity, COUNT(xx) AS pairs, regr_slope(yy, xx) AS b, regr_intercept(yy, xx) AS a,
         var_pop(xx) AS vx
  FROM q GROUP BY entity
),
last_month AS (
  SELECT entity, date, inflation_yoy FROM metrics
  QUALIFY ROW_NUMBER() OVER (PARTITION BY entity ORDER BY date DESC) = 1
)
SELECT f.entity, f.pairs, f.a, f.b, CAST(l.date + INTERVAL 1 MONTH AS DATE) AS forecast_month,
       CASE WHEN {_real('l.inflation_yoy')} THEN f.a + f.b * l.inflation_yoy END AS forecast
FROM fit f JOIN last_month l ON l.entity = f.entity
WHERE f.pairs >= 3 AND f.vx <> 0
"""
)

OBSERVATION_QUALITY_REPORT_SQL = f"""
WITH {view_ctes().strip()},
norm AS (
  SELECT DISTINCT upper(regexp_replace(series_id, {_EDGE_SPACE}, '', 'g')) AS code FROM series_catalog
),
o AS (
  SELECT o.*,
         o.series_id IN (SELECT series_id FROM cat) AS is_catalog,
         upper(regexp_replace(o.series_id, {_EDGE_SPACE}, '', 'g')) IN (SELECT code FROM norm)
           AS matches_clean
  FROM observations o
),
copies AS (
  SELECT entity, SUM(n - 1) AS exact_copies FROM (
    SELECT entity, date, series_id, value, realtime_start, loaded_at, source, COUNT(*) AS n
    FROM observations GROUP BY ALL
  ) GROUP BY entity
),
revised AS (SELECT entity, COUNT(*) AS revised_keys FROM cur WHERE vintages >= 2 GROUP BY entity)
SELECT o.entity, COUNT(*) AS rows,
       CAST(COALESCE(MAX(c.exact_copies), 0) AS BIGINT) AS exact_copies,
       COUNT(CASE WHEN o.date IS NULL THEN 1 END) AS null_dates,
       COUNT(CASE WHEN o.value IS NULL THEN 1 END) AS null_values,
       COUNT(CASE WHEN isnan(o.value) THEN 1 END) AS nan_values,
       COUNT(CASE WHEN NOT o.is_catalog AND o.matches_clean THEN 1 END) AS damaged_codes,
       COUNT(CASE WHEN NOT o.is_catalog AND NOT o.matches_clean THEN 1 END) AS unknown_codes,
       CAST(COALESCE(MAX(r.revised_keys), 0) AS BIGINT) AS revised_keys,
       COUNT(CASE WHEN o.series_id = 'CPIAUCSL' AND o.value <= 0 THEN 1 END) AS bad_index_levels
FROM o LEFT JOIN copies c ON c.entity = o.entity LEFT JOIN revised r ON r.entity = o.entity
GROUP BY o.entity
"""

DAMAGED_SERIES_CODES_SQL = f"""
WITH codes AS (
  SELECT DISTINCT series_id AS matched_code,
         upper(regexp_replace(series_id, {_EDGE_SPACE}, '', 'g')) AS code
  FROM series_catalog
),
bad AS (
  SELECT series_id AS raw_code, COUNT(*) AS rows, COUNT(DISTINCT entity) AS entities
  FROM observations
  WHERE series_id NOT IN (SELECT series_id FROM series_catalog)
  GROUP BY series_id
)
SELECT b.raw_code, c.matched_code, b.rows, b.entities
FROM bad b LEFT JOIN codes c ON c.code = upper(regexp_replace(b.raw_code, {_EDGE_SPACE}, '', 'g'))
"""

_VIEW = "WITH " + view_ctes().strip() + ",\n"

SERIES_COVERAGE_SQL = (
    _VIEW
    + f"""
cov AS (
  SELECT entity, series_id, MIN(date) AS first_date, MAX(date) AS last_date,
         COUNT(*) AS observations, COUNT(CASE WHEN value IS NULL THEN 1 END) AS null_values,
         MAX(CASE WHEN {_real('value')} THEN date END) AS last_value_date
  FROM cur GROUP BY entity, series_id
)
SELECT * FROM cov
"""
)

SERIES_CADENCE_CHECK_SQL = (
    _VIEW
    + """
g AS (
  SELECT entity, series_id,
         date - LAG(date) OVER (PARTITION BY entity, series_id ORDER BY date) AS gap
  FROM cur
),
c AS (SELECT entity, series_id, gap, COUNT(*) AS n FROM g WHERE gap IS NOT NULL GROUP BY ALL),
m AS (
  SELECT entity, series_id, gap FROM c
  QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, series_id ORDER BY n DESC, gap ASC) = 1
)
SELECT m.entity, m.series_id, s.frequency, CAST(m.gap AS INTEGER) AS modal_gap,
       CASE s.frequency WHEN 'D' THEN m.gap BETWEEN 1 AND 3 WHEN 'W' THEN m.gap = 7
                        WHEN 'M' THEN m.gap BETWEEN 28 AND 31 WHEN 'Q' THEN m.gap BETWEEN 89 AND 92
                        ELSE false END AS matches
FROM m LEFT JOIN series_catalog s ON s.series_id = m.series_id
"""
)

REVISION_HISTORY_SQL = """
WITH cat AS (SELECT DISTINCT series_id FROM series_catalog),
v AS (
  SELECT entity, series_id, date, realtime_start, value FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY entity, series_id, date, realtime_start
      ORDER BY loaded_at DESC, (value IS NOT NULL) DESC, value DESC NULLS LAST) AS rn
    FROM observations
    WHERE date IS NOT NULL AND series_id IN (SELECT series_id FROM cat)
  ) WHERE rn = 1
),
k AS (
  SELECT entity, series_id, date, COUNT(*) AS vintages,
         MIN(realtime_start) AS f, MAX(realtime_start) AS l
  FROM v GROUP BY entity, series_id, date HAVING COUNT(*) >= 2
)
SELECT k.entity, k.series_id, k.date, k.vintages, k.f AS first_realtime_start,
       a.value AS first_value, k.l AS latest_realtime_start, b.value AS latest_value,
       b.value - a.value AS revision
FROM k
JOIN v a ON a.entity = k.entity AND a.series_id = k.series_id AND a.date = k.date
        AND a.realtime_start = k.f
JOIN v b ON b.entity = k.entity AND b.series_id = k.series_id AND b.date = k.date
        AND b.realtime_start = k.l
"""

MOST_REVISED_SERIES_SQL = (
    "WITH hist AS (" + REVISION_HISTORY_SQL.strip() + """),
counts AS (SELECT series_id, COUNT(*) AS revisions FROM hist GROUP BY series_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revisions DESC, series_id) AS INTEGER) AS rank,
       series_id, revisions
FROM counts
QUALIFY rank <= 10
"""
)

NULL_MONTH_END_YIELDS_SQL = _with(
    """
d AS (
  SELECT entity, date, value, CAST(date_trunc('month', date) AS DATE) AS month
  FROM sel WHERE series_id = 'DGS10'
),
last_row AS (
  SELECT entity, month, date AS last_date, value FROM d
  QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, month ORDER BY date DESC) = 1
),
dropped AS (
  SELECT entity, month, value AS dropped_value FROM d WHERE value IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY entity, month ORDER BY date DESC) = 1
)
SELECT l.entity, l.month, l.last_date, dr.dropped_value, w.dgs10 AS filled_value
FROM last_row l
JOIN dropped dr ON dr.entity = l.entity AND dr.month = l.month
JOIN spine s ON s.entity = l.entity AND s.month = l.month
LEFT JOIN wide w ON w.entity = l.entity AND w.date = l.month
WHERE l.value IS NULL
"""
)

CPI_GAP_MONTHS_SQL = _with(
    """
src AS (
  SELECT entity, month,
         last_value(CASE WHEN cpiaucsl IS NOT NULL THEN month END IGNORE NULLS) OVER (
           PARTITION BY entity ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
         ) AS source_month
  FROM wide_raw
)
SELECT s.entity, s.month, w.cpiaucsl, s.source_month,
       EXISTS (SELECT 1 FROM metrics m WHERE m.entity = s.entity AND m.date = s.month)
         AS in_metrics
FROM src s JOIN wide w ON w.entity = s.entity AND w.date = s.month
WHERE s.source_month < s.month
"""
)


def _source_col(c: str) -> str:
    return (
        f"last_value(CASE WHEN {c} IS NOT NULL THEN month END IGNORE NULLS) OVER w AS s_{c}"
    )


_FIVE = ("dgs10", "cpiaucsl", "fedfunds", "mortgage30us", "mmnrnj")
_CODES = dict(zip(_FIVE, ("DGS10", "CPIAUCSL", "FEDFUNDS", "MORTGAGE30US", "MMNRNJ")))

FILL_AGE_SQL = _with(
    "src AS (SELECT entity, month, "
    + ", ".join(_source_col(c) for c in _FIVE)
    + """
  FROM wide_raw
  WINDOW w AS (PARTITION BY entity ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
last_month AS (
  SELECT * FROM src QUALIFY ROW_NUMBER() OVER (PARTITION BY entity ORDER BY month DESC) = 1
),
u AS ("""
    + "\nUNION ALL\n".join(
        f"SELECT entity, '{_CODES[c]}' AS series_id, month AS last_month, s_{c} AS source_month "
        "FROM last_month"
        for c in _FIVE
    )
    + """)
SELECT entity, series_id, last_month, source_month,
       CAST(datediff('month', source_month, last_month) AS INTEGER) AS months_stale
FROM u WHERE source_month IS NOT NULL
"""
)


def _long_fill(ctes: str, selected: str) -> str:
    """Long forward fill over each panel's spine for the series in ``selected``."""
    return (
        "WITH "
        + ctes.strip()
        + f""",
sel_l AS ({selected}),
ml_l AS (
  SELECT entity, CAST(date_trunc('month', date) AS DATE) AS month, series_id, value AS month_value
  FROM sel_l
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY entity, series_id, date_trunc('month', date) ORDER BY date DESC) = 1
),
spine_l AS (
  SELECT entity,
         CAST(unnest(generate_series(DATE '2010-01-01',
                                     CAST(date_trunc('month', MAX(date)) AS DATE),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sel_l GROUP BY entity HAVING MAX(date) >= DATE '2010-01-01'
),
series_set AS (
  SELECT DISTINCT m.entity, m.series_id
  FROM ml_l m JOIN spine_l s ON s.entity = m.entity AND s.month = m.month
  WHERE m.month_value IS NOT NULL
),
grid AS (
  SELECT s.entity, s.month, ss.series_id
  FROM spine_l s JOIN series_set ss ON ss.entity = s.entity
),
g2 AS (
  SELECT g.entity, g.month, g.series_id, m.month_value,
         CASE WHEN m.month_value IS NOT NULL THEN g.month END AS src
  FROM grid g LEFT JOIN ml_l m
    ON m.entity = g.entity AND m.month = g.month AND m.series_id = g.series_id
)
SELECT entity, month, series_id,
       last_value(month_value IGNORE NULLS) OVER w AS value,
       last_value(src IGNORE NULLS) OVER w AS source_month
FROM g2
WINDOW w AS (PARTITION BY entity, series_id ORDER BY month
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
    )


_VIEW_ONLY = view_ctes()

FORWARD_FILL_SQL = _long_fill(
    _VIEW_ONLY,
    "SELECT * FROM cur WHERE series_id IN "
    "('DGS10', 'CPIAUCSL', 'FEDFUNDS', 'MORTGAGE30US', 'MMNRNJ') AND date >= DATE '2010-01-01'",
)

MONTHLY_LONG_PANEL_SQL = _long_fill(
    _VIEW_ONLY, "SELECT * FROM cur WHERE date >= DATE '2010-01-01'"
)

_TWO_DECIMALS = (
    "CASE WHEN {c} IS NULL THEN 'N/A' WHEN isnan({c}) THEN 'nan' "
    "WHEN {c} = 'infinity'::DOUBLE THEN 'inf' WHEN {c} = '-infinity'::DOUBLE THEN '-inf' "
    "ELSE format('{{:.2f}}', {c}) END"
)

KPI_SUMMARY_SQL = _with(
    "s AS (SELECT entity, strftime(last_observation_date, '%Y-%m-%d') AS last_obs, "
    + _TWO_DECIMALS.format(c="current_dgs10")
    + " AS nominal_10y_pct, "
    + _TWO_DECIMALS.format(c="current_inflation_yoy")
    + " AS inflation_yoy_pct, "
    + _TWO_DECIMALS.format(c="current_real_rate_10y")
    + " AS real_rate_10y_pct, "
    + _TWO_DECIMALS.format(c="deposit_loan_gap_pct")
    + " AS deposit_loan_gap_pp FROM kpis)\nSELECT * FROM s"
)

FIRST_RELEASE_METRICS_SQL = (
    "WITH "
    + monitor_ctes(first_release=True).strip()
    + "\nSELECT entity, date, dgs10, inflation_yoy, real_rate_10y FROM metrics"
)

REAL_RATES_AS_OF_SQL = (
    "WITH "
    + monitor_ctes(as_of="2020-12-31").strip()
    + "\nSELECT entity, date, dgs10, inflation_yoy, real_rate_10y FROM metrics"
)

REVISION_IMPACT_ON_INFLATION_SQL = f"""
SELECT a.entity, a.date, a.inflation_yoy AS inflation_first, b.inflation_yoy AS inflation_latest,
       b.inflation_yoy - a.inflation_yoy AS revision
FROM ({FIRST_RELEASE_METRICS_SQL}) a
JOIN (WITH {MONITOR_CTES.strip()}
      SELECT entity, date, inflation_yoy FROM metrics) b
  ON a.entity = b.entity AND a.date = b.date
"""

PARQUET_PATH_SOURCE_SQL = (
    "SELECT entity, date, series_id, value, realtime_start, loaded_at, source FROM observations"
)

OBSERVATION_ARCHIVE_WRITE_SQL = """
SELECT DISTINCT entity, date, series_id, value, realtime_start, loaded_at, source,
       CAST(year(date) AS INTEGER) AS year
FROM observations
"""

DISTINCT_SERIES_PER_PANEL_SQL = """
SELECT entity, COUNT(*) AS rows, CAST(COUNT(DISTINCT series_id) AS DOUBLE) AS distinct_codes
FROM observations GROUP BY entity
"""

ARRIVAL_LAG_QUANTILES_SQL = """
WITH l AS (
  SELECT series_id,
         (epoch_us(loaded_at) - epoch_us(CAST(realtime_start AS TIMESTAMP))) / 3600000000.0 AS h
  FROM observations WHERE series_id IN (SELECT series_id FROM series_catalog)
),
r AS (
  SELECT series_id, h, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY h) AS pos,
         COUNT(*) OVER (PARTITION BY series_id) AS n
  FROM l
)
SELECT series_id, n AS rows,
       MAX(CASE WHEN pos = GREATEST(1, CAST(ceil(0.5 * n) AS BIGINT)) THEN h END) AS p50_hours,
       MAX(CASE WHEN pos = GREATEST(1, CAST(ceil(0.99 * n) AS BIGINT)) THEN h END) AS p99_hours
FROM r GROUP BY series_id, n
"""

ROW_COUNT_SQL = _with(
    """
counts AS (
  SELECT 'selected' AS result, COUNT(*) AS rows FROM sel
  UNION ALL SELECT 'monthly_last', COUNT(*) FROM ml
  UNION ALL SELECT 'month_spine', COUNT(*) FROM spine
  UNION ALL SELECT 'monthly_panel', COUNT(*) FROM wide
  UNION ALL SELECT 'metrics', COUNT(*) FROM metrics
  UNION ALL SELECT 'fisher_gap', COUNT(*) FROM metrics
  UNION ALL SELECT 'deposit_vs_loan', COUNT(*) FROM products
  UNION ALL SELECT 'trend', COUNT(*) FROM averages
  UNION ALL SELECT 'kpis', COUNT(*) FROM kpis
)
SELECT result, CAST(rows AS BIGINT) AS rows FROM counts
"""
)

STREAMING_LATE_ROWS_SQL = """
SELECT entity, series_id, date, realtime_start, loaded_at,
       CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(realtime_start AS TIMESTAMP)))
                  / 86400000000.0) AS INTEGER) AS delay_days
FROM observations
WHERE epoch_us(loaded_at) - epoch_us(CAST(realtime_start AS TIMESTAMP)) > 30 * 86400000000
"""

STREAMING_ARRIVAL_COUNTS_SQL = """
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS day, source, COUNT(*) AS rows,
       COUNT(CASE WHEN value IS NULL THEN 1 END) AS null_values
FROM observations GROUP BY ALL
"""

PANEL_PARAMETERS_SQL = f"""
WITH t AS (
  SELECT entity, start_date, regexp_replace(start_date, {_EDGE_SPACE}, '', 'g') AS s FROM panels
)
SELECT entity,
       CASE WHEN s IS NULL OR s = '' THEN DATE '2010-01-01'
            WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
              THEN CAST(try_strptime(s, '%Y-%m-%d') AS DATE) END AS effective_start,
       CASE WHEN s IS NULL OR s = '' THEN 'default'
            WHEN regexp_full_match(s, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime(s, '%Y-%m-%d') IS NOT NULL THEN 'ok'
            ELSE 'invalid' END AS status,
       start_date AS raw_start
FROM t
"""

PANEL_DIRECTORY_SQL = f"""
WITH params AS ({PANEL_PARAMETERS_SQL})
SELECT p.entity,
       regexp_replace(regexp_replace(p.name, {_EDGE_SPACE}, '', 'g'), {_INNER_SPACE}, ' ', 'g')
         AS display_name,
       p.kind, p.currency, p.parent_entity,
       CASE WHEN p.parent_entity IS NULL THEN 'root'
            WHEN p.parent_entity = p.entity THEN 'self'
            WHEN p.parent_entity IN (SELECT entity FROM panels) THEN 'ok'
            ELSE 'missing' END AS parent_status,
       params.status AS start_status
FROM panels p JOIN params ON params.entity = p.entity
"""

# Walk every chain one parent at a time, remembering the path; a step onto a
# panel already on the path marks a cycle and ends the walk.
_WALK = """
RECURSIVE nxt AS (
  SELECT a.entity, b.entity AS next FROM panels a LEFT JOIN panels b ON b.entity = a.parent_entity
),
walk(start, cur, depth, path, revisit) AS (
  SELECT entity, entity, 0, [entity], false FROM nxt
  UNION ALL
  SELECT w.start, n.next, w.depth + 1, list_append(w.path, n.next), list_contains(w.path, n.next)
  FROM walk w JOIN nxt n ON n.entity = w.cur
  WHERE n.next IS NOT NULL AND NOT w.revisit
),
ancestry AS (
  SELECT start AS entity,
         CASE WHEN bool_or(revisit) THEN NULL ELSE arg_max(cur, depth) END AS root_entity,
         CASE WHEN bool_or(revisit) THEN NULL ELSE CAST(MAX(depth) AS INTEGER) END AS depth
  FROM walk GROUP BY start
)"""

PANEL_ANCESTRY_SQL = "WITH " + _WALK.strip() + "\nSELECT entity, root_entity, depth FROM ancestry"

HIERARCHY_REAL_RATE_ROLLUP_SQL = (
    "WITH "
    + _WALK.strip()
    + ",\n"
    + monitor_ctes().strip()
    + """,
on_cycle AS (SELECT DISTINCT start AS entity FROM walk WHERE revisit AND cur = start),
visits AS (SELECT DISTINCT start, cur FROM walk WHERE NOT revisit),
members AS (
  SELECT p.entity, v.start AS member
  FROM panels p JOIN visits v ON v.cur = p.entity
  WHERE p.entity NOT IN (SELECT entity FROM on_cycle) OR v.start = p.entity
)
SELECT m.entity, COUNT(*) AS subtree_panels, COUNT(k.current_real_rate_10y) AS with_kpis,
       AVG(k.current_real_rate_10y) AS avg_real_rate
FROM members m LEFT JOIN kpis k ON k.entity = m.member
GROUP BY m.entity
"""
)

COUNTRY_KPI_ROLLUP_SQL = (
    "WITH "
    + _WALK.strip()
    + ",\n"
    + monitor_ctes().strip()
    + """
SELECT a.root_entity, COUNT(*) AS members, COUNT(k.entity) AS with_kpis,
       AVG(k.current_real_rate_10y) AS avg_real_rate, MIN(k.current_real_rate_10y) AS min_real_rate,
       MAX(k.current_real_rate_10y) AS max_real_rate, AVG(k.current_inflation_yoy) AS avg_inflation
FROM ancestry a LEFT JOIN kpis k ON k.entity = a.entity
WHERE a.root_entity IS NOT NULL
GROUP BY a.root_entity
"""
)

FISHER_REAL_RATE_SQL = _with(
    """
f AS (
  SELECT entity, date, dgs10, inflation_yoy, real_rate_10y,
         CASE WHEN 1.0 + inflation_yoy / 100.0 > 0
              THEN 100.0 * ((1.0 + dgs10 / 100.0) / (1.0 + inflation_yoy / 100.0) - 1.0) END
           AS fisher_real_rate_10y
  FROM metrics
)
SELECT *, real_rate_10y - fisher_real_rate_10y AS approximation_gap FROM f
"""
)

STALE_SERIES_ALERT_SQL = FILL_AGE_SQL.replace(
    "FROM u WHERE source_month IS NOT NULL",
    "FROM u WHERE source_month IS NOT NULL AND datediff('month', source_month, last_month) > 12",
)

REAL_RATE_BY_CURRENCY_SQL = _with(
    """
c AS (
  SELECT p.currency, k.current_real_rate_10y AS r, k.current_inflation_yoy AS i
  FROM kpis k LEFT JOIN panels p ON p.entity = k.entity
)
SELECT currency, COUNT(*) AS panels, AVG(r) AS avg_real_rate, MIN(r) AS min_real_rate,
       MAX(r) AS max_real_rate, AVG(i) AS avg_inflation
FROM c GROUP BY currency
"""
)
