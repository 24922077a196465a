"""Reference SQL (DuckDB dialect) for queries whose result SQL can state directly.

Each constant computes the same table as the job of the same name over the
landing-zone tables registered as views under their own names, with the same
default parameters (the newest loan release's first pull, the landed run
dates). Tests run both and compare the results; the SQL is a specification,
not an execution path.
"""

from __future__ import annotations

from creditlens.sources.tables import LOAN_CELLS

# newest loan release: greatest as-of date among listed loan files, its first pull
_RELEASE = r"""
loan_pulls AS (
  SELECT DISTINCT
    CAST(regexp_extract(object_key, 'asof=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS "asof",
    CAST(regexp_extract(object_key, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date
  FROM landed_objects
  WHERE object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%'),
rel AS (
  SELECT "asof", min(run_date) AS run_date FROM loan_pulls
  WHERE "asof" = (SELECT max("asof") FROM loan_pulls) GROUP BY "asof"),
snap AS (
  SELECT r.* FROM loan_records r, rel
  WHERE contains(r.object_key, '/asof=' || strftime(rel."asof", '%Y-%m-%d')
                 || '/run_date=' || strftime(rel.run_date, '%Y-%m-%d') || '/'))
"""

_STAGED_COLUMNS = r"""
    object_key, record_no,
    regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
    CAST(regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
    CAST(regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date,
    upper(nullif(trim(program), '')) AS program,
    nullif(trim(borrname), '') AS borrname,
    upper(nullif(trim(borrstate), '')) AS borrstate,
    nullif(trim(borrzip), '') AS borrzip,
    upper(nullif(trim(projectstate), '')) AS projectstate,
    nullif(trim(projectcounty), '') AS projectcounty,
    nullif(trim(naicscode), '') AS naicscode,
    CASE WHEN regexp_full_match(trim(naicscode), '[0-9]{6}') THEN substr(trim(naicscode), 1, 2) END AS sector,
    nullif(trim(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN bank_name ELSE cdc_name END), '') AS lender,
    CASE WHEN regexp_full_match(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', ''),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', '') AS DECIMAL(18,2))
    END AS grossapproval,
    CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(approvaldate), '%m/%d/%Y')
              ELSE try_strptime(trim(approvaldate), '%Y-%m-%d') END AS DATE) AS approvaldate,
    CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(firstdisbursementdate), '%m/%d/%Y')
              ELSE try_strptime(trim(firstdisbursementdate), '%Y-%m-%d') END AS DATE) AS firstdisbursementdate,
    CASE WHEN regexp_full_match(trim(jobssupported), '[+-]?[0-9]+') THEN TRY_CAST(trim(jobssupported) AS BIGINT)
    END AS jobssupported,
    nullif(trim(loanstatus), '') AS loanstatus
"""

_STAGED_RELEASE = "WITH " + _RELEASE + ",\nstaged AS (SELECT " + _STAGED_COLUMNS + " FROM snap)\n"

# ---------------------------------------------------------------- staging

_TYPED_RAW = {
    "grossapproval": r"""CASE WHEN regexp_full_match(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', ''),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', '') AS DECIMAL(18,2)) END""",
    "approvaldate": r"""CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(approvaldate), '%m/%d/%Y')
              ELSE try_strptime(trim(approvaldate), '%Y-%m-%d') END""",
    "firstdisbursementdate": r"""CASE WHEN object_key LIKE 'sba-7a-raw/%'
              THEN try_strptime(trim(firstdisbursementdate), '%m/%d/%Y')
              ELSE try_strptime(trim(firstdisbursementdate), '%Y-%m-%d') END""",
    "jobssupported": r"""CASE WHEN regexp_full_match(trim(jobssupported), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(jobssupported) AS BIGINT) END""",
}
_CAST_ERRORS = "list_filter([" + ", ".join(
    f"CASE WHEN nullif(trim({c}), '') IS NOT NULL AND ({e}) IS NULL THEN '{c}' END" for c, e in _TYPED_RAW.items()
) + "], lambda x: x IS NOT NULL) AS cast_errors"

STAGE_LOANS = "SELECT " + _STAGED_COLUMNS + ", " + _CAST_ERRORS + " FROM loan_records"

LOAN_CSV_SCAN = r"""
SELECT object_key, record_no,
  regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
  CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN '7A' WHEN object_key LIKE 'sba-504-raw/%' THEN '504' END
    AS program_group,
  CAST(nullif(regexp_extract(regexp_extract(object_key, 'dataset=([^/]+)', 1),
                             'fy([0-9]{4})_(fy([0-9]{4})|present)$', 1), '') AS INTEGER) AS fy_first,
  CAST(nullif(regexp_extract(regexp_extract(object_key, 'dataset=([^/]+)', 1),
                             'fy([0-9]{4})_(fy([0-9]{4})|present)$', 3), '') AS INTEGER) AS fy_last,
  CAST(regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
  CAST(regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date,
  borrname, grossapproval
FROM loan_records
"""

# ---------------------------------------------------------------- lending marts

MONTHLY_LENDING_VOLUME = _STAGED_RELEASE + r"""
SELECT program, CAST(date_trunc('month', approvaldate) AS DATE) AS month, count(*) AS n_loans,
       CAST(sum(grossapproval) AS DECIMAL(38,2)) AS amount, avg(CAST(grossapproval AS DOUBLE)) AS mean_amount
FROM staged WHERE approvaldate IS NOT NULL GROUP BY ALL
"""

LOAN_SIZE_HISTOGRAM = _STAGED_RELEASE + r"""
, banded AS (
  SELECT program, grossapproval,
    CASE WHEN grossapproval < 50000 THEN '<50k' WHEN grossapproval < 150000 THEN '50k-150k'
         WHEN grossapproval < 350000 THEN '150k-350k' WHEN grossapproval < 1000000 THEN '350k-1m'
         WHEN grossapproval < 2000000 THEN '1m-2m' ELSE '>=2m' END AS band
  FROM staged WHERE grossapproval IS NOT NULL)
SELECT program, band, count(*) AS n_loans, CAST(sum(grossapproval) AS DECIMAL(38,2)) AS amount,
       count(*) / sum(count(*)) OVER (PARTITION BY program) AS share_of_program
FROM banded GROUP BY program, band
"""

INDUSTRY_REGION_FUNDING = _STAGED_RELEASE + r"""
, regions AS (SELECT state, min(region) AS region FROM geo_areas GROUP BY state),
agg AS (
  SELECT coalesce(r.region, 'UNKNOWN') AS region, coalesce(s.sector, 'UNKNOWN') AS sector, count(*) AS n_loans,
         coalesce(CAST(sum(s.grossapproval) AS DECIMAL(38,2)), 0) AS amount, sum(s.jobssupported) AS jobs
  FROM staged s LEFT JOIN regions r ON s.borrstate = r.state GROUP BY ALL)
SELECT region, sector, n_loans, CAST(amount AS DECIMAL(38,2)) AS amount, CAST(jobs AS BIGINT) AS jobs,
  CASE WHEN sum(amount) OVER (PARTITION BY region) <> 0
       THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region) AS DOUBLE) END AS share_of_region,
  CAST(rank() OVER (PARTITION BY region ORDER BY amount DESC) AS INTEGER) AS rank_in_region
FROM agg
"""

JOBS_SUPPORTED_BY_SECTOR = _STAGED_RELEASE + r"""
SELECT program, coalesce(sector, 'UNKNOWN') AS sector, count(*) AS n_loans,
  CAST(sum(CASE WHEN jobssupported >= 0 THEN jobssupported END) AS BIGINT) AS jobs,
  CAST(sum(grossapproval) AS DECIMAL(38,2)) AS amount,
  CASE WHEN sum(CASE WHEN jobssupported >= 0 AND grossapproval IS NOT NULL THEN jobssupported END) <> 0 THEN
    CAST(sum(CASE WHEN jobssupported >= 0 AND grossapproval IS NOT NULL THEN grossapproval END) AS DOUBLE)
    / sum(CASE WHEN jobssupported >= 0 AND grossapproval IS NOT NULL THEN jobssupported END) END AS amount_per_job
FROM staged GROUP BY ALL
"""

SECTOR_FUNDING_TREND = _STAGED_RELEASE + r"""
, agg AS (
  SELECT coalesce(sector, 'UNKNOWN') AS sector,
         CAST(year(approvaldate) + CASE WHEN month(approvaldate) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
         count(*) AS n_loans, CAST(sum(grossapproval) AS DECIMAL(38,2)) AS amount
  FROM staged WHERE approvaldate IS NOT NULL GROUP BY ALL)
SELECT a.sector, a.fiscal_year, a.n_loans, a.amount,
  CASE WHEN p.amount <> 0 THEN CAST(a.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) - 1 END AS amount_growth
FROM agg a LEFT JOIN agg p ON a.sector = p.sector AND p.fiscal_year = a.fiscal_year - 1
"""

CHARGE_OFF_RATES_BY_VINTAGE = _STAGED_RELEASE + r"""
, lrows AS (
  SELECT s.program,
    CAST(year(s.approvaldate) + CASE WHEN month(s.approvaldate) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    upper(nullif(trim(r.loanstatus), '')) = 'CHGOFF' AS co,
    CASE WHEN regexp_full_match(replace(regexp_replace(trim(r.grosschargeoffamount), '^\$', ''), ',', ''),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(replace(regexp_replace(trim(r.grosschargeoffamount), '^\$', ''), ',', '') AS DECIMAL(18,2))
    END AS gco,
    s.grossapproval AS ga
  FROM staged s JOIN snap r ON s.object_key = r.object_key AND s.record_no = r.record_no)
SELECT program, fiscal_year, count(*) AS n_loans, count(*) FILTER (WHERE co) AS n_chargeoff,
  count(*) FILTER (WHERE co) / count(*) AS chargeoff_rate,
  CASE WHEN sum(ga) <> 0 THEN CAST(coalesce(sum(gco), 0) AS DOUBLE) / CAST(sum(ga) AS DOUBLE) END AS amount_rate
FROM lrows WHERE fiscal_year IS NOT NULL GROUP BY ALL
"""

LENDER_CONCENTRATION_INDEX = _STAGED_RELEASE + r"""
, per AS (
  SELECT projectstate AS state, year(approvaldate) AS year,
         upper(trim(regexp_replace(lender, '\s+', ' ', 'g'))) AS lender, sum(CAST(grossapproval AS DOUBLE)) AS a
  FROM staged
  WHERE lender IS NOT NULL AND projectstate IS NOT NULL AND approvaldate IS NOT NULL AND grossapproval > 0
  GROUP BY ALL)
SELECT state, CAST(year AS INTEGER) AS year, count(*) AS n_lenders,
       10000.0 * sum(a * a) / (sum(a) * sum(a)) AS hhi, max(a) / sum(a) AS top_share
FROM per GROUP BY state, year
"""

LENDER_STATE_FOOTPRINT = _STAGED_RELEASE + r"""
, per AS (
  SELECT upper(trim(regexp_replace(lender, '\s+', ' ', 'g'))) AS lender, projectstate, count(*) AS k,
         sum(grossapproval) AS amt
  FROM staged WHERE lender IS NOT NULL GROUP BY ALL),
top AS (
  SELECT lender, projectstate AS top_state, k AS top_k,
         row_number() OVER (PARTITION BY lender ORDER BY k DESC, projectstate) AS rn
  FROM per WHERE projectstate IS NOT NULL)
SELECT p.lender, sum(p.k) AS n_loans, CAST(sum(p.amt) AS DECIMAL(38,2)) AS amount,
       count(p.projectstate) AS n_states, t.top_state, t.top_k / sum(p.k) AS top_state_share
FROM per p LEFT JOIN top t ON p.lender = t.lender AND t.rn = 1
GROUP BY p.lender, t.top_state, t.top_k
"""

DOMINANT_LENDERS = _STAGED_RELEASE + r"""
, metros AS (SELECT state, upper(county) AS county, metro FROM geo_areas WHERE metro IS NOT NULL),
loans AS (
  SELECT 'metro' AS market_type, m.metro AS market, s.lender, s.grossapproval
  FROM staged s JOIN metros m ON s.projectstate = m.state AND upper(trim(s.projectcounty)) = m.county
  UNION ALL
  SELECT 'sector', sector, lender, grossapproval FROM staged WHERE sector IS NOT NULL),
agg AS (
  SELECT market_type, market, upper(trim(regexp_replace(lender, '\s+', ' ', 'g'))) AS lender, count(*) AS n_loans,
         coalesce(CAST(sum(grossapproval) AS DECIMAL(38,2)), 0) AS amount
  FROM loans WHERE lender IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT market_type, market, lender, n_loans, amount,
         CASE WHEN sum(amount) OVER (PARTITION BY market_type, market) <> 0
              THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY market_type, market) AS DOUBLE) END AS share,
         row_number() OVER (PARTITION BY market_type, market ORDER BY amount DESC, lender) AS rank
  FROM agg)
SELECT market_type, market, CAST(rank AS INTEGER) AS rank, lender, n_loans, CAST(amount AS DECIMAL(38,2)) AS amount, share
FROM ranked WHERE rank <= 5
"""

DISBURSEMENT_LAG_PROFILE = _STAGED_RELEASE + r"""
, lags AS (
  SELECT program, year(approvaldate) AS year, datediff('day', approvaldate, firstdisbursementdate) AS lag
  FROM staged WHERE approvaldate IS NOT NULL AND firstdisbursementdate IS NOT NULL)
SELECT program, CAST(year AS INTEGER) AS year, count(*) AS n_loans,
       CAST(quantile_disc(lag, 0.5) AS INTEGER) AS p50_lag, CAST(quantile_disc(lag, 0.9) AS INTEGER) AS p90_lag,
       count(*) FILTER (WHERE lag < 0) / count(*) AS share_negative
FROM lags GROUP BY program, year
"""

_COUNTY_MATCH = r"""
, loans AS (
  SELECT s.*, upper(trim(s.projectcounty)) AS c1, regexp_replace(upper(trim(s.projectcounty)), ' COUNTY$', '') AS c2
  FROM staged s),
matched AS (
  SELECT l.*, coalesce(g1.county_fips, g2.county_fips) AS county_fips
  FROM loans l
  LEFT JOIN geo_areas g1 ON l.projectstate = g1.state AND l.c1 = g1.county
  LEFT JOIN geo_areas g2 ON l.projectstate = g2.state AND l.c2 = g2.county)
"""

COUNTY_FUNDING_BY_METRO = _STAGED_RELEASE + _COUNTY_MATCH + r"""
, per AS (SELECT county_fips, count(*) AS n_loans, sum(grossapproval) AS amount
          FROM matched WHERE county_fips IS NOT NULL GROUP BY county_fips)
SELECT g.county_fips, g.state, g.county, g.metro, coalesce(p.n_loans, 0) AS n_loans,
       CAST(coalesce(p.amount, 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(p.amount, 0) AS DOUBLE) / g.population AS amount_per_resident
FROM geo_areas g LEFT JOIN per p ON g.county_fips = p.county_fips
"""

GEOGRAPHY_MATCH_QUALITY = _STAGED_RELEASE + _COUNTY_MATCH + r"""
, states AS (SELECT DISTINCT state FROM geo_areas)
SELECT m.dataset, count(*) AS n_records,
  count(*) FILTER (WHERE m.borrstate IN (SELECT state FROM states)) AS n_state_ok,
  count(*) FILTER (WHERE regexp_full_match(m.borrzip, '[0-9]{5}(-[0-9]{4})?')) AS n_zip_ok,
  count(*) FILTER (WHERE m.county_fips IS NOT NULL) AS n_county_ok,
  count(*) FILTER (WHERE m.projectstate = m.borrstate) AS n_same_state
FROM matched m GROUP BY m.dataset
"""

LOAN_COLUMN_CONSTRAINTS = _STAGED_RELEASE + r"""
, checks AS (
  SELECT program, 'not_null_approvaldate' AS rule, true AS applies, approvaldate IS NULL AS bad FROM staged
  UNION ALL SELECT program, 'not_null_grossapproval', true, grossapproval IS NULL FROM staged
  UNION ALL SELECT program, 'not_null_borrstate', true, borrstate IS NULL FROM staged
  UNION ALL SELECT program, 'accepted_loanstatus', loanstatus IS NOT NULL,
                   loanstatus NOT IN ('PIF', 'CHGOFF', 'EXEMPT', 'COMMIT', 'CANCLD') FROM staged
  UNION ALL SELECT program, 'range_grossapproval', grossapproval IS NOT NULL, grossapproval <= 0 FROM staged
  UNION ALL SELECT program, 'range_jobssupported', jobssupported IS NOT NULL,
                   jobssupported NOT BETWEEN 0 AND 5000 FROM staged
  UNION ALL SELECT program, 'pattern_borrzip', borrzip IS NOT NULL,
                   NOT regexp_full_match(borrzip, '[0-9]{5}(-[0-9]{4})?') FROM staged
  UNION ALL SELECT program, 'pattern_naicscode', naicscode IS NOT NULL,
                   NOT regexp_full_match(naicscode, '[0-9]{6}') FROM staged
  UNION ALL SELECT program, 'disbursed_after_approval', approvaldate IS NOT NULL AND firstdisbursementdate IS NOT NULL,
                   firstdisbursementdate < approvaldate FROM staged)
SELECT program, rule, count(*) FILTER (WHERE applies) AS n_checked,
       count(*) FILTER (WHERE applies AND coalesce(bad, false)) AS n_violations
FROM checks GROUP BY program, rule
"""

LOAN_STATUS_MIX = r"""
WITH agg AS (
  SELECT regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
         CAST(regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
         CAST(regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date,
         coalesce(upper(nullif(trim(loanstatus), '')), 'UNKNOWN') AS status, count(*) AS n_records
  FROM loan_records GROUP BY ALL)
SELECT dataset, "asof", run_date, status, n_records,
       n_records / sum(n_records) OVER (PARTITION BY dataset, "asof", run_date) AS share
FROM agg
"""

APPROX_HEAVY_LENDERS = r"""
WITH l AS (
  SELECT coalesce(upper(nullif(trim(bank_name), '')), upper(nullif(trim(cdc_name), ''))) AS lender
  FROM loan_records),
c AS (SELECT lender, count(*) AS est_records FROM l WHERE lender IS NOT NULL GROUP BY lender)
SELECT lender, est_records FROM c WHERE est_records >= 0.01 * (SELECT sum(est_records) FROM c)
"""

# ---------------------------------------------------------------- audits and landing

_SERIES_RUN_DATES = r"""
series_dates AS (
  SELECT DISTINCT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS run_date
  FROM series_docs WHERE regexp_matches(object_key, '^(fred|bls)-data-raw/series_.+_[0-9]{8}\.json$'))
"""

EXPECTED_KEYS = "WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + r"""
, run_dates AS (
  SELECT run_date FROM series_dates
  UNION SELECT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)
        FROM landed_objects WHERE regexp_matches(object_key, '^census-data-raw/.+_[0-9]{8}\.csv$')
  UNION SELECT run_date FROM loan_pulls WHERE "asof" = (SELECT "asof" FROM rel))
SELECT c.source, c.dataset, d.run_date,
  CASE WHEN c.source IN ('fred', 'bls')
         THEN c.prefix || '/series_' || lower(c.dataset) || '_' || strftime(d.run_date, '%Y%m%d') || '.json'
       WHEN c.source = 'census' THEN c.prefix || '/' || c.dataset || '_' || strftime(d.run_date, '%Y%m%d') || '.csv'
       ELSE c.prefix || '/dataset=' || c.dataset || '/asof=' || strftime((SELECT "asof" FROM rel), '%Y-%m-%d')
            || '/run_date=' || strftime(d.run_date, '%Y-%m-%d') || '/' END AS expected_key
FROM dataset_catalog c, run_dates d
WHERE c.source <> 'sba' OR c.prefix IN ('sba-7a-raw', 'sba-504-raw')
"""

LANDING_INVENTORY = r"""
WITH objs AS (
  SELECT object_key, size_bytes AS length FROM landed_objects
  UNION ALL SELECT object_key, octet_length(encode(body)) FROM series_docs)
SELECT object_key,
  CASE WHEN object_key LIKE 'fred-data-raw/%' THEN 'fred' WHEN object_key LIKE 'bls-data-raw/%' THEN 'bls'
       WHEN object_key LIKE 'census-data-raw/%' THEN 'census' WHEN object_key LIKE 'sba-%' THEN 'sba' END AS source,
  coalesce(nullif(regexp_extract(object_key, '^(sba-7a-raw|sba-504-raw)/dataset=([^/]+)/', 2), ''),
           nullif(regexp_extract(object_key, '^(fred|bls)-data-raw/series_(.+)_([0-9]{8})\.json$', 2), ''),
           nullif(regexp_extract(object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1), ''),
           nullif(regexp_extract(object_key, '^sba-data-dictionary/(.+)_asof_([0-9]{6})_pulled_([0-9]{8})\.[A-Za-z]+$', 1), ''))
    AS dataset,
  coalesce(CAST(nullif(regexp_extract(object_key, '^(sba-7a-raw|sba-504-raw)/dataset=[^/]+/asof=([0-9-]{10})/', 2), '') AS DATE),
           CAST(strptime(nullif(regexp_extract(object_key, '_asof_([0-9]{6})_pulled_', 1), ''), '%y%m%d') AS DATE)) AS "asof",
  coalesce(CAST(nullif(regexp_extract(object_key, '/run_date=([0-9-]{10})/', 1), '') AS DATE),
           CAST(strptime(nullif(regexp_extract(object_key, '_([0-9]{8})\.(json|csv)$', 1), ''), '%Y%m%d') AS DATE),
           CAST(strptime(nullif(regexp_extract(object_key, '_pulled_([0-9]{8})\.', 1), ''), '%Y%m%d') AS DATE)) AS run_date,
  coalesce(length, 0) AS length
FROM objs
"""

EXTRACT_LOAD_OUTCOMES = r"""
WITH a AS (
  SELECT p.source, p.run_date, p.dataset, c.position AS cat_position, p.started_at, p.error IS NOT NULL AS failed
  FROM pull_attempts p JOIN dataset_catalog c ON p.dataset = c.dataset),
latest AS (
  SELECT source, run_date, dataset, cat_position, arg_max(failed, started_at) AS failed
  FROM a GROUP BY source, run_date, dataset, cat_position)
SELECT source, run_date, count(*) AS n_datasets, count(*) FILTER (WHERE failed) AS n_failed,
  coalesce(list(dataset ORDER BY cat_position, dataset) FILTER (WHERE failed), []) AS failed_datasets,
  CASE WHEN count(*) FILTER (WHERE failed) > 0 THEN 1 ELSE 0 END AS exit_code
FROM latest GROUP BY source, run_date
"""

CSV_RECORD_COUNTS = r"""
WITH recs AS (
  SELECT object_key, week_id IS NULL AND geo IS NULL AND applications IS NULL AS blank FROM formation_records
  UNION ALL
  SELECT object_key, week_id IS NULL AND week_start IS NULL AND week_end IS NULL FROM formation_weeks),
per AS (SELECT object_key, count(*) FILTER (WHERE NOT blank) AS n_rows FROM recs GROUP BY object_key)
SELECT p.object_key, nullif(regexp_extract(p.object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1), '') AS dataset,
       p.n_rows, p.n_rows >= c.min_rows AS enough
FROM per p LEFT JOIN (SELECT dataset, min_rows FROM dataset_catalog WHERE source = 'census') c
  ON nullif(regexp_extract(p.object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1), '') = c.dataset
"""

FORMATION_CSV_SCAN = r"""
WITH recs AS (
  SELECT object_key, record_no, week_id, geo, applications, NULL::VARCHAR AS week_start, NULL::VARCHAR AS week_end
  FROM formation_records
  UNION ALL
  SELECT object_key, record_no, week_id, NULL, NULL, week_start, week_end FROM formation_weeks)
SELECT nullif(regexp_extract(object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1), '') AS dataset,
       CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
       record_no, week_id, geo, applications, week_start, week_end
FROM recs
WHERE NOT (week_id IS NULL AND geo IS NULL AND applications IS NULL AND week_start IS NULL AND week_end IS NULL)
"""

STAGE_FORMATION_WEEKLY = r"""
WITH weeks AS (
  SELECT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
         trim(week_id) AS week_id,
         min(CAST(coalesce(try_strptime(trim(week_start), '%m/%d/%Y'), try_strptime(trim(week_start), '%Y-%m-%d'))
                  AS DATE)) AS week_start
  FROM formation_weeks WHERE week_id IS NOT NULL GROUP BY ALL),
recs AS (
  SELECT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
    CASE regexp_extract(object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1)
      WHEN 'bfs_us_apps_weekly_nsa' THEN 'us' WHEN 'bfs_region_apps_weekly_nsa' THEN 'region'
      WHEN 'bfs_state_apps_weekly_nsa' THEN 'state' END AS geo_level,
    geo, trim(week_id) AS week_id, applications
  FROM formation_records WHERE NOT (week_id IS NULL AND geo IS NULL AND applications IS NULL))
SELECT r.run_date, r.geo_level,
  CASE WHEN r.geo_level = 'state' THEN upper(nullif(trim(r.geo), ''))
       WHEN r.geo_level = 'region' THEN nullif(trim(r.geo), '') END AS geo,
  r.week_id, w.week_start,
  CASE WHEN regexp_full_match(replace(trim(r.applications), ',', ''), '[0-9]+')
       THEN TRY_CAST(replace(trim(r.applications), ',', '') AS BIGINT) END AS applications
FROM recs r LEFT JOIN weeks w ON r.run_date = w.run_date AND r.week_id = w.week_id
WHERE r.geo_level IS NOT NULL
"""

_CELLS_TEXT = "concat_ws(chr(1), " + ", ".join(LOAN_CELLS) + ")"

NEWLINE_ROW_COUNTS = r"""
WITH parts AS (
  SELECT object_key, size_bytes, regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
         regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS "asof",
         regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS run_date,
         regexp_matches(hex(head), '^(..)*0A') AS has_lf
  FROM landed_objects WHERE object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%'),
lf AS (
  SELECT object_key,
    sum(CASE WHEN contains(eol, chr(10)) THEN 1 ELSE 0 END
        + length(""" + _CELLS_TEXT + r""") - length(replace(""" + _CELLS_TEXT + r""", chr(10), ''))) AS n_lf
  FROM loan_records GROUP BY object_key),
per AS (
  SELECT p.*, CAST(CASE WHEN p.size_bytes = 0 OR NOT p.has_lf THEN 0 ELSE coalesce(lf.n_lf, 0) END AS BIGINT)
           AS n_lf_rows
  FROM parts p LEFT JOIN lf ON p.object_key = lf.object_key)
SELECT per.object_key, per.n_lf_rows,
       sum(per.n_lf_rows) OVER (PARTITION BY per.dataset, per."asof", per.run_date) >= c.min_rows AS enough
FROM per LEFT JOIN dataset_catalog c ON per.dataset = c.dataset
"""


# ---------------------------------------------------------------- series documents

# DuckDB's JSON reader accepts NaN and Infinity; strict JSON does not
_DOCS = r"""
strict AS (
  SELECT object_key, body,
         coalesce(json_valid(body), false)
         AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]\}]') AS valid
  FROM series_docs),
docs AS (
  SELECT object_key, CASE WHEN valid AND regexp_matches(body, '^\s*\{') THEN body END AS body, valid,
         valid AND regexp_matches(body, '^\s*\{') AS is_object
  FROM strict)
"""

FRED_OBSERVATIONS = "WITH " + _DOCS + r"""
, arrs AS (
  SELECT object_key, json_extract(body, '$.observations[*]') AS obs FROM docs
  WHERE is_object AND object_key LIKE 'fred-data-raw/%' AND json_type(body, '$.observations') = 'ARRAY'),
flat AS (SELECT object_key, generate_subscripts(obs, 1) AS obs_no, unnest(obs) AS o FROM arrs)
SELECT object_key, CAST(obs_no AS INTEGER) AS obs_no,
  CASE WHEN regexp_full_match(json_extract_string(o, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       THEN CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE) END AS obs_date,
  json_extract_string(o, '$.value') AS value
FROM flat
"""

BLS_MONTHLY_OBSERVATIONS = "WITH " + _DOCS + r"""
, arrs AS (
  SELECT object_key, json_extract(body, '$.data[*]') AS entries FROM docs
  WHERE is_object AND object_key LIKE 'bls-data-raw/%' AND json_type(body, '$.data') = 'ARRAY'),
flat AS (SELECT object_key, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS e FROM arrs)
SELECT object_key, CAST(entry_no AS INTEGER) AS entry_no,
  make_date(CAST(json_extract_string(e, '$.year') AS INTEGER),
            CAST(substr(json_extract_string(e, '$.period'), 2, 2) AS INTEGER), 1) AS obs_date,
  json_extract_string(e, '$.value') AS value
FROM flat
WHERE regexp_full_match(json_extract_string(e, '$.period'), 'M(0[1-9]|1[0-2])')
  AND regexp_full_match(json_extract_string(e, '$.year'), '[0-9]{1,4}')
  AND CAST(json_extract_string(e, '$.year') AS INTEGER) >= 1
"""

_SERIES_EXPECTED = r"""
, expected AS (
  SELECT c.dataset, c.max_age_days, d.run_date,
         c.prefix || '/series_' || lower(c.dataset) || '_' || strftime(d.run_date, '%Y%m%d') || '.json' AS object_key
  FROM dataset_catalog c, series_dates d WHERE c.source = '{source}')
"""

FRED_DQ_AUDIT = "WITH " + _SERIES_RUN_DATES + ", " + _DOCS + _SERIES_EXPECTED.replace("{source}", "fred") + r"""
, m AS (
  SELECT e.*, d.valid, d.is_object,
    CASE WHEN d.is_object THEN json_type(d.body, '$.observations') END AS obs_type,
    CASE WHEN d.is_object AND json_type(d.body, '$.observations') = 'ARRAY'
         THEN json_array_length(d.body, '$.observations') END AS n_arr,
    CASE WHEN d.is_object THEN json_extract_string(d.body, '$.series_id') END AS embedded_id,
    CASE WHEN d.is_object AND json_type(d.body, '$.observations') = 'ARRAY'
         THEN list_transform(json_extract(d.body, '$.observations[*]'), lambda o: json_extract_string(o, '$.date'))
    END AS dates
  FROM expected e LEFT JOIN docs d ON e.object_key = d.object_key),
f AS (
  SELECT *,
    obs_type IS NOT NULL AND obs_type <> 'NULL' AND (obs_type <> 'ARRAY' OR n_arr > 0) AS obs_present,
    obs_type <> 'ARRAY' OR coalesce(list_bool_or(list_transform(dates, lambda x: x IS NULL
        OR NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(x, '%Y-%m-%d') IS NULL)), false)
      AS bad_date,
    list_max(list_transform(dates, lambda x: CASE WHEN regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                  THEN CAST(try_strptime(x, '%Y-%m-%d') AS DATE) END)) AS latest
  FROM m),
r AS (
  SELECT *, CASE WHEN valid IS NULL THEN 'missing' WHEN NOT valid THEN 'invalid_json'
                 WHEN NOT is_object THEN 'malformed' WHEN NOT obs_present THEN 'no_observations'
                 WHEN embedded_id IS NULL OR embedded_id <> dataset THEN 'id_mismatch'
                 WHEN bad_date THEN 'malformed'
                 WHEN datediff('day', latest, run_date) > max_age_days THEN 'stale' ELSE 'ok' END AS reason
  FROM f)
SELECT dataset, run_date, reason = 'ok' AS passed, reason,
  CASE WHEN reason NOT IN ('missing', 'invalid_json') AND is_object THEN coalesce(n_arr, 0) END AS n_obs,
  CASE WHEN reason IN ('stale', 'ok') THEN latest END AS latest_date,
  CAST(CASE WHEN reason IN ('stale', 'ok') THEN datediff('day', latest, run_date) END AS INTEGER) AS age_days,
  max_age_days
FROM r
"""

BLS_DQ_AUDIT = "WITH " + _SERIES_RUN_DATES + ", " + _DOCS + _SERIES_EXPECTED.replace("{source}", "bls") + r"""
, m AS (
  SELECT e.*, d.valid, d.is_object,
    CASE WHEN d.is_object THEN json_type(d.body, '$.data') END AS data_type,
    CASE WHEN d.is_object AND json_type(d.body, '$.data') = 'ARRAY'
         THEN json_array_length(d.body, '$.data') END AS n_arr,
    CASE WHEN d.is_object THEN json_extract_string(d.body, '$.series_id') END AS embedded_id,
    CASE WHEN d.is_object AND json_type(d.body, '$.data') = 'ARRAY'
         THEN list_transform(json_extract(d.body, '$.data[*]'),
                             lambda e: {'y': json_extract_string(e, '$.year'), 'p': json_extract_string(e, '$.period')})
    END AS entries
  FROM expected e LEFT JOIN docs d ON e.object_key = d.object_key),
f AS (
  SELECT *,
    data_type IS NOT NULL AND data_type <> 'NULL' AND (data_type <> 'ARRAY' OR n_arr > 0) AS obs_present,
    data_type <> 'ARRAY' OR coalesce(list_bool_or(list_transform(entries, lambda x:
        (x.p LIKE 'M%' AND (NOT regexp_full_match(x.p, 'M[0-9]+') OR TRY_CAST(substr(x.p, 2) AS INTEGER) IS NULL
                            OR TRY_CAST(substr(x.p, 2) AS INTEGER) NOT BETWEEN 1 AND 13))
        OR x.y IS NULL OR NOT regexp_full_match(x.y, '[0-9]+'))), false) AS malformed_entry,
    list_transform(list_filter(entries, lambda x: regexp_full_match(x.p, 'M(0[1-9]|1[0-2])')
                                                  AND regexp_full_match(x.y, '[0-9]{1,4}')
                                                  AND TRY_CAST(x.y AS INTEGER) >= 1),
                   lambda x: make_date(CAST(x.y AS INTEGER), CAST(substr(x.p, 2, 2) AS INTEGER), 1)) AS months
  FROM m),
r AS (
  SELECT *, list_max(months) AS latest,
    CASE WHEN valid IS NULL THEN 'missing' WHEN NOT valid THEN 'invalid_json'
         WHEN NOT is_object THEN 'malformed'
         WHEN embedded_id IS NULL OR embedded_id <> dataset THEN 'id_mismatch'
         WHEN NOT obs_present THEN 'no_observations'
         WHEN malformed_entry THEN 'malformed'
         WHEN coalesce(len(months), 0) = 0 THEN 'no_monthly'
         WHEN datediff('day', list_max(months), run_date) > max_age_days THEN 'stale' ELSE 'ok' END AS reason
  FROM f)
SELECT dataset, run_date, reason = 'ok' AS passed, reason,
  CASE WHEN reason NOT IN ('missing', 'invalid_json', 'id_mismatch') AND is_object THEN coalesce(n_arr, 0) END
    AS n_obs,
  CASE WHEN reason IN ('stale', 'ok') THEN latest END AS latest_date,
  CAST(CASE WHEN reason IN ('stale', 'ok') THEN datediff('day', latest, run_date) END AS INTEGER) AS age_days,
  max_age_days
FROM r
"""

DUPLICATE_LOAN_RECORDS = r"""
WITH g AS (
  SELECT regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
         CAST(regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
         CAST(regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date,
         min({'k': object_key, 'r': record_no}) AS first, count(*) AS n_copies
  FROM loan_records
  GROUP BY 1, 2, 3, """ + ", ".join(LOAN_CELLS) + r""")
SELECT dataset, "asof", run_date, first.k AS first_object_key, first.r AS first_record_no, n_copies
FROM g WHERE n_copies >= 2
"""

# ---------------------------------------------------------------- release comparisons

_STABLE_CELLS = [c for c in LOAN_CELLS
                 if c not in ("asofdate", "loanstatus", "paidinfulldate", "chargeoffdate", "grosschargeoffamount")]

_TWO_RELEASES = r"""
loan_pulls AS (
  SELECT DISTINCT
    CAST(regexp_extract(object_key, 'asof=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS "asof",
    CAST(regexp_extract(object_key, 'run_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS run_date
  FROM landed_objects
  WHERE object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%'),
newr AS (SELECT "asof", min(run_date) AS run_date FROM loan_pulls
         WHERE "asof" = (SELECT max("asof") FROM loan_pulls) GROUP BY "asof"),
oldr AS (SELECT "asof", min(run_date) AS run_date FROM loan_pulls
         WHERE "asof" = coalesce((SELECT max("asof") FROM loan_pulls WHERE "asof" < (SELECT "asof" FROM newr)),
                                 (SELECT "asof" FROM newr)) GROUP BY "asof"),
tagged AS (
  SELECT r.*, regexp_extract(r.object_key, 'dataset=([^/]+)', 1) AS dataset,
    CASE WHEN contains(r.object_key, '/asof=' || strftime((SELECT "asof" FROM oldr), '%Y-%m-%d') || '/run_date='
                       || strftime((SELECT run_date FROM oldr), '%Y-%m-%d') || '/') THEN 'old' END AS is_old,
    CASE WHEN contains(r.object_key, '/asof=' || strftime((SELECT "asof" FROM newr), '%Y-%m-%d') || '/run_date='
                       || strftime((SELECT run_date FROM newr), '%Y-%m-%d') || '/') THEN 'new' END AS is_new,
    list_value(""" + ", ".join(_STABLE_CELLS) + r""") AS ident
  FROM loan_records r)
"""

LOAN_SNAPSHOT_CHANGES = "WITH " + _TWO_RELEASES + r"""
, o AS (SELECT dataset, ident, loanstatus,
               row_number() OVER (PARTITION BY dataset, ident ORDER BY object_key, record_no) AS k
        FROM tagged WHERE is_old IS NOT NULL),
n AS (SELECT dataset, ident, loanstatus,
             row_number() OVER (PARTITION BY dataset, ident ORDER BY object_key, record_no) AS k
      FROM tagged WHERE is_new IS NOT NULL),
ca AS (SELECT dataset, ident, count(*) AS a FROM o GROUP BY ALL),
cb AS (SELECT dataset, ident, count(*) AS b FROM n GROUP BY ALL),
c AS (SELECT coalesce(ca.dataset, cb.dataset) AS dataset, coalesce(a, 0) AS a, coalesce(b, 0) AS b
      FROM ca FULL JOIN cb ON ca.dataset = cb.dataset AND ca.ident = cb.ident),
per AS (SELECT dataset, sum(a) AS n_old, sum(b) AS n_new, sum(greatest(b - a, 0)) AS n_added,
               sum(greatest(a - b, 0)) AS n_removed FROM c GROUP BY dataset),
ch AS (SELECT o.dataset, count(*) AS n_status_changed FROM o JOIN n
         ON o.dataset = n.dataset AND o.ident = n.ident AND o.k = n.k
       WHERE o.loanstatus IS DISTINCT FROM n.loanstatus GROUP BY o.dataset)
SELECT per.dataset, CAST(n_old AS BIGINT) AS n_old, CAST(n_new AS BIGINT) AS n_new,
       CAST(n_added AS BIGINT) AS n_added, CAST(n_removed AS BIGINT) AS n_removed,
       CAST(coalesce(n_status_changed, 0) AS BIGINT) AS n_status_changed
FROM per LEFT JOIN ch ON per.dataset = ch.dataset
"""

LATE_REPORTED_LOANS = "WITH " + _TWO_RELEASES + r"""
, ca AS (SELECT dataset, ident, count(*) AS a FROM tagged WHERE is_old IS NOT NULL GROUP BY ALL),
cb AS (SELECT dataset, ident, count(*) AS b,
              any_value(CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(approvaldate), '%m/%d/%Y')
                                  ELSE try_strptime(trim(approvaldate), '%Y-%m-%d') END AS DATE)) AS appr,
              any_value(CASE WHEN regexp_full_match(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', ''),
                                                    '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                             THEN TRY_CAST(replace(regexp_replace(trim(grossapproval), '^\$', ''), ',', '')
                                           AS DECIMAL(18,2)) END) AS amt
       FROM tagged WHERE is_new IS NOT NULL GROUP BY dataset, ident),
j AS (SELECT cb.dataset, greatest(b - coalesce(a, 0), 0) AS added, appr, amt,
             coalesce(appr <= (SELECT "asof" FROM oldr), false) AS late
      FROM cb LEFT JOIN ca ON ca.dataset = cb.dataset AND ca.ident = cb.ident)
SELECT dataset, CAST(year(appr) + CASE WHEN month(appr) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
       CAST(sum(added) AS BIGINT) AS n_added,
       CAST(sum(CASE WHEN late THEN added ELSE 0 END) AS BIGINT) AS n_late,
       CAST(sum(CASE WHEN late THEN amt * added END) AS DECIMAL(38,2)) AS late_amount
FROM j WHERE added > 0 AND dataset IN (SELECT dataset FROM ca) GROUP BY ALL
"""

CENSUS_DQ_AUDIT = r"""
WITH run_dates AS (
  SELECT DISTINCT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date
  FROM landed_objects WHERE regexp_matches(object_key, '^census-data-raw/.+_[0-9]{8}\.csv$')),
expected AS (
  SELECT c.dataset, c.min_rows, d.run_date,
         c.prefix || '/' || c.dataset || '_' || strftime(d.run_date, '%Y%m%d') || '.csv' AS object_key
  FROM dataset_catalog c, run_dates d WHERE c.source = 'census'),
recs AS (
  SELECT object_key, week_id IS NULL AND geo IS NULL AND applications IS NULL AS blank,
         concat_ws('', week_id, geo, applications) AS txt FROM formation_records
  UNION ALL
  SELECT object_key, week_id IS NULL AND week_start IS NULL AND week_end IS NULL,
         concat_ws('', week_id, week_start, week_end) FROM formation_weeks),
per AS (SELECT object_key, count(*) FILTER (WHERE NOT blank) AS n_rows,
               sum(octet_length(encode(txt)) - length(txt)) AS excess FROM recs GROUP BY object_key),
objs AS (
  SELECT object_key, size_bytes,
         split_part(decode(head), chr(10), 1) AS first_line
  FROM landed_objects WHERE object_key LIKE 'census-data-raw/%'),
files AS (
  SELECT o.object_key,
    o.size_bytes - (octet_length(encode(o.first_line)) - length(o.first_line)) - coalesce(p.excess, 0) AS n_chars,
    coalesce(p.n_rows, 0) AS n_rows,
    regexp_replace(regexp_replace(o.first_line, '^\x{FEFF}', ''), '^\s+|\s+$', '', 'g') AS line
  FROM objs o LEFT JOIN per p ON o.object_key = p.object_key),
r AS (
  SELECT e.*, f.n_chars, f.n_rows, f.line,
    CASE WHEN f.n_chars IS NULL THEN 'missing' WHEN f.n_chars < 100 THEN 'too_small'
         WHEN f.line = '' THEN 'parse_error' WHEN f.n_rows = 0 THEN 'no_data_rows'
         WHEN f.n_rows < e.min_rows THEN 'too_few_rows' ELSE 'ok' END AS reason
  FROM expected e LEFT JOIN files f ON e.object_key = f.object_key)
SELECT dataset, run_date, reason = 'ok' AS passed, reason, CAST(n_chars AS BIGINT) AS n_chars,
  CAST(CASE WHEN reason IN ('no_data_rows', 'too_few_rows', 'ok') THEN n_rows END AS BIGINT) AS n_rows,
  CAST(CASE WHEN reason IN ('no_data_rows', 'too_few_rows', 'ok')
            THEN len(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1)) END AS INTEGER) AS n_columns,
  min_rows
FROM r
"""

# ---------------------------------------------------------------- more series and landing queries

def _cte(name: str, sql: str) -> str:
    """A complete query as one named CTE of a larger query."""
    return f"{name} AS (\n{sql}\n)"


_AUDIT_DATES = r"""
audit_dates AS (
  SELECT run_date FROM series_dates
  UNION SELECT CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE)
        FROM landed_objects WHERE regexp_matches(object_key, '^census-data-raw/.+_[0-9]{8}\.csv$')
  UNION SELECT run_date FROM loan_pulls WHERE "asof" = (SELECT "asof" FROM rel))
"""

SNAPSHOT_FOR_DATE = ("WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + ",\n" + _AUDIT_DATES + ",\n"
                     + _cte("inv", LANDING_INVENTORY) + r"""
SELECT object_key, source, dataset, run_date, length FROM inv
WHERE run_date IN (SELECT run_date FROM audit_dates)
  AND (NOT (object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%') OR "asof" = (SELECT "asof" FROM rel))
""")

MISSING_SNAPSHOTS = ("WITH " + _cte("inv", LANDING_INVENTORY) + ",\n" + _cte("exp", EXPECTED_KEYS) + r"""
, listing AS (
  SELECT DISTINCT CASE WHEN (object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%')
                        AND regexp_extract(object_key, '^(.*/run_date=[^/]+/)', 1) <> ''
                       THEN regexp_extract(object_key, '^(.*/run_date=[^/]+/)', 1) ELSE object_key END AS expected_key
  FROM inv)
SELECT source, dataset, run_date, expected_key FROM exp
WHERE expected_key NOT IN (SELECT expected_key FROM listing)
""")

PAYLOAD_CHECKS = "WITH " + _DOCS + r"""
, d AS (
  SELECT object_key, valid, is_object, body,
         regexp_extract(object_key, '^(fred|bls)-data-raw/series_(.+)_([0-9]{8})\.json$', 2) AS key_id,
         CASE WHEN object_key LIKE 'fred-data-raw/%' THEN '$.observations' ELSE '$.data' END AS path
  FROM docs),
c AS (SELECT lower(dataset) AS key_id, dataset FROM dataset_catalog WHERE source IN ('fred', 'bls'))
SELECT d.object_key, d.valid AS valid_json,
  coalesce(d.is_object AND json_type(d.body, d.path) = 'ARRAY' AND json_array_length(d.body, d.path) > 0, false)
    AS has_observations,
  coalesce(d.is_object AND json_extract_string(d.body, '$.series_id') = coalesce(c.dataset, upper(d.key_id)), false)
    AS id_matches
FROM d LEFT JOIN c ON d.key_id = c.key_id
"""

SERIES_FRESHNESS = (
    "WITH " + _cte("fo", FRED_OBSERVATIONS) + ",\n" + _cte("bm", BLS_MONTHLY_OBSERVATIONS) + ",\n" + _DOCS + r"""
, counts AS (
  SELECT object_key,
    CASE WHEN object_key LIKE 'fred-data-raw/%' THEN coalesce(json_array_length(body, '$.observations'), 0)
         ELSE coalesce(json_array_length(body, '$.data'), 0) END AS n_obs
  FROM docs WHERE is_object),
latest AS (SELECT object_key, max(obs_date) AS latest_date FROM fo GROUP BY object_key
           UNION ALL SELECT object_key, max(obs_date) FROM bm GROUP BY object_key),
cat AS (SELECT lower(dataset) AS key_id, dataset, source, max_age_days FROM dataset_catalog
        WHERE source IN ('fred', 'bls'))
SELECT l.object_key, c.dataset,
  CAST(strptime(regexp_extract(l.object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS run_date,
  n.n_obs, l.latest_date,
  CAST(datediff('day', l.latest_date, CAST(strptime(regexp_extract(l.object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d')
                                          AS DATE)) AS INTEGER) AS age_days,
  datediff('day', l.latest_date, CAST(strptime(regexp_extract(l.object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d')
                                      AS DATE)) > c.max_age_days AS stale
FROM latest l JOIN counts n ON l.object_key = n.object_key
JOIN cat c ON c.key_id = regexp_extract(l.object_key, '^(fred|bls)-data-raw/series_(.+)_([0-9]{8})\.json$', 2)
          AND c.source = regexp_extract(l.object_key, '^(fred|bls)-', 1)
WHERE l.latest_date IS NOT NULL
""")

_STAGE_SERIES_ROWS = (
    _cte("fo", FRED_OBSERVATIONS) + ",\n" + _cte("bm", BLS_MONTHLY_OBSERVATIONS) + r"""
, obs AS (SELECT object_key, obs_no AS entry_no, obs_date, value FROM fo
          UNION ALL SELECT object_key, entry_no, obs_date, value FROM bm),
cat AS (SELECT lower(dataset) AS key_id, dataset, source FROM dataset_catalog WHERE source IN ('fred', 'bls')),
stage AS (
  SELECT c.source, c.dataset AS series_id, o.obs_date,
    CASE WHEN regexp_full_match(trim(o.value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
         THEN TRY_CAST(trim(o.value) AS DOUBLE) END AS value,
    CAST(strptime(regexp_extract(o.object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE) AS run_date,
    o.object_key, o.entry_no
  FROM obs o JOIN cat c
    ON c.key_id = regexp_extract(o.object_key, '^(fred|bls)-data-raw/series_(.+)_([0-9]{8})\.json$', 2)
   AND c.source = regexp_extract(o.object_key, '^(fred|bls)-', 1)
  WHERE o.obs_date IS NOT NULL)
""")

STAGE_SERIES = "WITH " + _STAGE_SERIES_ROWS + "SELECT source, series_id, obs_date, value, run_date FROM stage\n"

SERIES_REVISIONS = "WITH " + _STAGE_SERIES_ROWS + r"""
, last_entry AS (SELECT series_id, run_date, obs_date, arg_max(value, entry_no) AS value
                 FROM stage GROUP BY series_id, run_date, obs_date),
pulls AS (SELECT DISTINCT series_id, run_date FROM last_entry),
prev AS (SELECT series_id, run_date, lag(run_date) OVER (PARTITION BY series_id ORDER BY run_date) AS prev_run_date
         FROM pulls)
SELECT c.series_id, c.obs_date, c.run_date, p.prev_run_date, o.value AS old_value, c.value AS new_value
FROM last_entry c JOIN prev p ON c.series_id = p.series_id AND c.run_date = p.run_date
JOIN last_entry o ON o.series_id = c.series_id AND o.run_date = p.prev_run_date AND o.obs_date = c.obs_date
WHERE c.value IS DISTINCT FROM o.value
"""

_STATE_FORMATION = (
    _cte("sfw", STAGE_FORMATION_WEEKLY) + r"""
, latest_state AS (
  SELECT geo AS state, week_id, applications, min(week_start) AS week_start
  FROM sfw WHERE geo_level = 'state' AND week_start IS NOT NULL AND run_date = (SELECT max(run_date) FROM sfw)
  GROUP BY geo, week_id, applications)
""")

FORMATION_VS_LENDING = (_STAGED_RELEASE + ", " + _STATE_FORMATION + r"""
, apps AS (SELECT state, year(week_start) AS year, sum(applications) AS applications FROM latest_state GROUP BY ALL),
loans AS (SELECT borrstate AS state, year(approvaldate) AS year, count(*) AS n_loans, sum(grossapproval) AS amount
          FROM staged WHERE borrstate IS NOT NULL AND approvaldate IS NOT NULL GROUP BY ALL),
j AS (SELECT coalesce(a.state, l.state) AS state, CAST(coalesce(a.year, l.year) AS INTEGER) AS year,
             CAST(coalesce(a.applications, 0) AS BIGINT) AS applications,
             CAST(coalesce(l.n_loans, 0) AS BIGINT) AS n_loans,
             CAST(coalesce(l.amount, 0) AS DECIMAL(38,2)) AS amount
      FROM apps a FULL JOIN loans l ON a.state = l.state AND a.year = l.year),
s AS (SELECT *, CASE WHEN sum(n_loans) OVER (PARTITION BY year) <> 0
                     THEN n_loans / sum(n_loans) OVER (PARTITION BY year) END AS ls,
                CASE WHEN sum(applications) OVER (PARTITION BY year) <> 0
                     THEN applications / sum(applications) OVER (PARTITION BY year) END AS aps
      FROM j)
SELECT state, year, applications, n_loans, amount,
  CASE WHEN applications <> 0 THEN n_loans * 1000.0 / applications END AS loans_per_1000_apps,
  CASE WHEN aps <> 0 THEN ls / aps END AS share_ratio
FROM s
""")

FORMATION_GROWTH_YOY = "WITH " + _STATE_FORMATION + r"""
, w AS (SELECT state, week_start, sum(applications) AS applications FROM latest_state GROUP BY ALL)
SELECT a.state, a.week_start, CAST(a.applications AS BIGINT) AS applications,
  avg(a.applications) OVER (PARTITION BY a.state ORDER BY a.week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
    AS ma4,
  CASE WHEN p.applications <> 0 THEN a.applications / p.applications - 1 END AS yoy
FROM w a LEFT JOIN w p ON a.state = p.state AND p.week_start = a.week_start - INTERVAL 364 DAY
"""

_BLS_RESPONSES = r"""
bls AS (
  SELECT request_id, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS run_date, body,
    coalesce(json_valid(body), false) AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]\}]')
      AND regexp_matches(body, '^\s*\{') AS strict,
    http_status
  FROM api_responses WHERE source = 'bls'),
acc AS (
  SELECT *, strict AND http_status = 200
            AND coalesce(json_extract_string(CASE WHEN strict THEN body END, '$.status') = 'REQUEST_SUCCEEDED', false)
            AS accepted
  FROM bls),
series AS (
  SELECT request_id, requested_at, run_date, generate_subscripts(s, 1) AS pos, unnest(s) AS e
  FROM (SELECT request_id, requested_at, run_date, json_extract(body, '$.Results.series[*]') AS s
        FROM acc WHERE accepted AND json_type(body, '$.Results.series') = 'ARRAY')),
last_copy AS (
  SELECT request_id, any_value(requested_at) AS requested_at, any_value(run_date) AS run_date,
         json_extract_string(e, '$.seriesID') AS series_id,
         arg_max(CASE WHEN json_type(e, '$.data') = 'ARRAY' THEN json_array_length(e, '$.data') ELSE 0 END, pos)
           AS n_entries
  FROM series WHERE json_extract_string(e, '$.seriesID') IS NOT NULL
  GROUP BY request_id, json_extract_string(e, '$.seriesID'))
"""

BLS_SPLIT_SERIES = "WITH " + _BLS_RESPONSES + r"""
SELECT request_id, series_id, timezone('UTC', requested_at) AS extracted_at, CAST(n_entries AS BIGINT) AS n_entries
FROM last_copy
"""

BLS_RESPONSE_GATE = "WITH " + _BLS_RESPONSES + r"""
, msgs AS (
  SELECT request_id, accepted,
         CASE WHEN strict AND json_type(body, '$.message') = 'ARRAY'
              THEN CAST(json_extract(body, '$.message') AS VARCHAR[]) END AS m
  FROM acc)
SELECT request_id, accepted, CAST(generate_subscripts(m, 1) AS INTEGER) AS message_no, unnest(m) AS message
FROM msgs WHERE len(m) > 0
UNION ALL
SELECT request_id, accepted, 0, NULL FROM msgs WHERE m IS NULL OR len(m) = 0
"""

SERIES_COVERAGE = "WITH " + _BLS_RESPONSES + r"""
, days AS (SELECT DISTINCT run_date FROM bls),
exp AS (SELECT d.run_date, c.dataset AS series_id FROM days d, dataset_catalog c WHERE c.source = 'bls'),
ret AS (SELECT DISTINCT run_date, series_id FROM last_copy)
SELECT coalesce(e.run_date, r.run_date) AS run_date, coalesce(e.series_id, r.series_id) AS series_id,
  CASE WHEN e.series_id IS NOT NULL AND r.series_id IS NOT NULL THEN 'landed'
       WHEN e.series_id IS NOT NULL THEN 'missing' ELSE 'dropped' END AS status
FROM exp e FULL JOIN ret r ON e.run_date = r.run_date AND e.series_id = r.series_id
"""

FRED_PAYLOADS = r"""
WITH f AS (
  SELECT request_id, requested_ids[1] AS series_id, requested_at, body
  FROM api_responses
  WHERE source = 'fred' AND http_status = 200 AND coalesce(json_valid(body), false)
    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]\}]') AND regexp_matches(body, '^\s*\{')),
d AS (
  SELECT *, CASE WHEN json_type(body, '$.observations') = 'ARRAY'
                 THEN list_transform(json_extract(body, '$.observations[*]'),
                                     lambda o: CAST(try_strptime(json_extract_string(o, '$.date'), '%Y-%m-%d') AS DATE))
            END AS dates
  FROM f)
SELECT request_id, series_id, timezone('UTC', requested_at) AS requested_at,
  CAST(CASE WHEN json_type(body, '$.observations') = 'ARRAY' THEN json_array_length(body, '$.observations') ELSE 0 END
       AS BIGINT) AS n_observations,
  list_min(dates) AS first_date, list_max(dates) AS last_date
FROM d
"""

# ---------------------------------------------------------------- file headers and the loan-file audit

_CELL_RE = r"""'(?:^|,)("(?:[^"]|"")*"|[^,]*)'"""

_HEADERS = r"""
heads AS (
  SELECT object_key, size_bytes, regexp_matches(hex(head), '^(..)*0A') AS has_lf,
         regexp_replace(regexp_replace(split_part(decode(head), chr(10), 1), '^\x{FEFF}', ''),
                        '^\s+|\s+$', '', 'g') AS line
  FROM landed_objects WHERE object_key LIKE '%.csv'),
headers AS (
  SELECT object_key, size_bytes, has_lf, line, NOT has_lf OR line <> '' AS readable,
    CASE WHEN NOT has_lf THEN []::VARCHAR[]
         WHEN line <> '' THEN list_transform(regexp_extract_all(line, """ + _CELL_RE + r""", 1),
              lambda c: CASE WHEN c LIKE '"%"' AND length(c) >= 2 THEN replace(substr(c, 2, length(c) - 2), '""', '"')
                             ELSE c END) END AS header
  FROM heads)
"""

_REQUIRED = "['asofdate', 'program', 'borrname', 'borrstate', 'borrzip', 'grossapproval', 'approvaldate', " \
            "'firstdisbursementdate', 'naicscode', 'naicsdescription', 'projectstate', 'projectcounty', " \
            "'businesstype', 'loanstatus', 'jobssupported']"

CSV_HEADERS = "WITH " + _HEADERS + r"""
SELECT object_key, readable, header, CAST(CASE WHEN header IS NOT NULL THEN len(header) END AS INTEGER) AS n_columns
FROM headers
"""

MISSING_COLUMNS = "WITH " + _HEADERS + r"""
SELECT object_key, list_filter(""" + _REQUIRED + r""", lambda r: NOT list_contains(header, r)) AS missing,
       len(list_filter(""" + _REQUIRED + r""", lambda r: NOT list_contains(header, r))) = 0 AS schema_ok
FROM headers
WHERE (object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%') AND readable
"""

LOAN_FILE_AUDIT = "WITH " + _RELEASE + ", " + _HEADERS + r"""
, cat AS (SELECT dataset, min_rows, min_mib, max_mib FROM dataset_catalog
          WHERE source = 'sba' AND prefix IN ('sba-7a-raw', 'sba-504-raw')),
pulls AS (SELECT "asof", run_date FROM loan_pulls WHERE "asof" = (SELECT "asof" FROM rel)),
expected AS (SELECT c.*, p."asof", p.run_date FROM cat c, pulls p),
lf AS (
  SELECT object_key,
    sum(CASE WHEN contains(eol, chr(10)) THEN 1 ELSE 0 END
        + length(""" + "concat_ws(chr(1), " + ", ".join(LOAN_CELLS) + ")" + r""")
        - length(replace(""" + "concat_ws(chr(1), " + ", ".join(LOAN_CELLS) + ")" + r""", chr(10), ''))) AS n_lf
  FROM loan_records GROUP BY object_key),
parts AS (
  SELECT h.object_key, h.size_bytes, h.size_bytes = 0 AS empty, h.has_lf AND h.line = '' AS blank_first,
    regexp_extract(h.object_key, 'dataset=([^/]+)', 1) AS dataset,
    CAST(regexp_extract(h.object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
    CAST(regexp_extract(h.object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date,
    CASE WHEN h.size_bytes = 0 OR NOT h.has_lf THEN 0 ELSE coalesce(lf.n_lf, 0) END AS n_lf,
    len(h.header) AS n_cols,
    list_filter(""" + _REQUIRED + r""", lambda r: NOT coalesce(list_contains(h.header, r), false)) AS missing
  FROM headers h LEFT JOIN lf ON h.object_key = lf.object_key
  WHERE h.object_key LIKE 'sba-7a-raw/%' OR h.object_key LIKE 'sba-504-raw/%'),
part_totals AS (
  SELECT dataset, "asof", run_date, count(*) AS n_parts, sum(size_bytes) AS size_bytes,
    bool_or(NOT empty AND blank_first) AS any_blank, sum(n_lf) AS n_rows,
    min(n_cols) FILTER (WHERE NOT empty) AS n_cols_nonempty, bool_and(empty) AS all_empty,
    flatten(list(missing) FILTER (WHERE NOT empty)) AS missing_any
  FROM parts GROUP BY ALL),
j AS (
  SELECT e.dataset, e.run_date, e.min_rows, e.min_mib, e.max_mib,
    coalesce(s.n_parts, 0) > 0 AS present,
    CASE WHEN coalesce(s.n_parts, 0) > 0 THEN s.size_bytes / 1048576.0 END AS size_mib,
    coalesce(s.n_parts, 0) > 0 AND NOT s.any_blank AS readable,
    s.n_rows, s.all_empty, s.n_cols_nonempty,
    CASE WHEN s.all_empty THEN """ + _REQUIRED + r"""
         ELSE list_filter(""" + _REQUIRED + r""", lambda r: list_contains(s.missing_any, r)) END AS miss
  FROM expected e LEFT JOIN part_totals s ON e.dataset = s.dataset AND e."asof" = s."asof" AND e.run_date = s.run_date),
checks AS (
  SELECT j.*, unnest([
    {'o': 1, 'n': 'file_exists', 'p': present},
    {'o': 2, 'n': 'file_size', 'p': coalesce(size_mib BETWEEN min_mib AND max_mib, false)},
    {'o': 3, 'n': 'readable', 'p': readable},
    {'o': 4, 'n': 'row_count', 'p': coalesce(readable AND n_rows >= min_rows, false)},
    {'o': 5, 'n': 'schema', 'p': coalesce(readable AND len(miss) = 0, false)}]) AS c
  FROM j)
SELECT dataset, run_date, CAST(c.o AS INTEGER) AS check_order, c.n AS check_name, c.p AS passed, size_mib,
  CAST(CASE WHEN readable THEN n_rows END AS BIGINT) AS n_rows,
  CAST(CASE WHEN readable THEN CASE WHEN all_empty THEN 0 ELSE n_cols_nonempty END END AS INTEGER) AS n_columns,
  CASE WHEN readable THEN miss END AS missing_columns
FROM checks
WHERE c.o <= CASE WHEN NOT present THEN 1 WHEN NOT readable THEN 3 ELSE 5 END
"""

CHECK_ROLLUP = "WITH " + _cte("audit", LOAN_FILE_AUDIT) + r"""
SELECT dataset, run_date, CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS n_passed,
       CAST(count(*) AS INTEGER) AS n_run,
       CASE WHEN count(*) FILTER (WHERE passed) = count(*) THEN 'PASS' ELSE 'FAIL' END AS status
FROM audit GROUP BY dataset, run_date
"""

SIZE_CHECKS = ("WITH " + _cte("inv", LANDING_INVENTORY) + r"""
, loans AS (
  SELECT i.dataset, i.run_date, sum(i.length) / 1048576.0 AS size_mib, NULL::BIGINT AS n_chars,
         coalesce(sum(i.length) / 1048576.0 BETWEEN any_value(c.min_mib) AND any_value(c.max_mib), false) AS size_ok
  FROM inv i JOIN dataset_catalog c ON i.dataset = c.dataset
  WHERE i.object_key LIKE 'sba-7a-raw/%' OR i.object_key LIKE 'sba-504-raw/%'
  GROUP BY i.dataset, i."asof", i.run_date),
recs AS (
  SELECT object_key, concat_ws('', week_id, geo, applications) AS txt FROM formation_records
  UNION ALL SELECT object_key, concat_ws('', week_id, week_start, week_end) FROM formation_weeks),
per AS (SELECT object_key, sum(octet_length(encode(txt)) - length(txt)) AS excess FROM recs GROUP BY object_key),
objs AS (SELECT object_key, size_bytes, split_part(decode(head), chr(10), 1) AS first_line
         FROM landed_objects WHERE object_key LIKE 'census-data-raw/%'),
form AS (
  SELECT nullif(regexp_extract(o.object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1), '') AS dataset,
    CAST(strptime(regexp_extract(o.object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
    o.size_bytes / 1048576.0 AS size_mib,
    CAST(o.size_bytes - (octet_length(encode(o.first_line)) - length(o.first_line)) - coalesce(p.excess, 0)
         AS BIGINT) AS n_chars
  FROM objs o LEFT JOIN per p ON o.object_key = p.object_key)
SELECT dataset, run_date, size_mib, n_chars, size_ok FROM loans
UNION ALL
SELECT f.dataset, f.run_date, f.size_mib, f.n_chars, f.n_chars >= 100 FROM form f
WHERE f.dataset IN (SELECT dataset FROM dataset_catalog)
""")

UNDERSERVED_MARKETS = "WITH " + _cte("fvl", FORMATION_VS_LENDING) + r"""
, g AS (
  SELECT a.state, a.year,
    CASE WHEN p.applications <> 0 THEN a.applications / p.applications - 1 END AS app_growth,
    CASE WHEN p.n_loans <> 0 THEN a.n_loans / p.n_loans - 1 END AS loan_growth
  FROM fvl a LEFT JOIN fvl p ON a.state = p.state AND p.year = a.year - 1)
SELECT state, year, app_growth, loan_growth, app_growth - loan_growth AS gap,
  coalesce(app_growth - loan_growth > 0, false) AS underserved,
  CAST(CASE WHEN app_growth - loan_growth IS NOT NULL THEN
    rank() OVER (PARTITION BY year, app_growth - loan_growth IS NULL ORDER BY app_growth - loan_growth DESC) END
    AS INTEGER) AS rank_in_year
FROM g
"""

BLS_YEAR_WINDOW = "WITH " + _DOCS + r"""
, arrs AS (
  SELECT object_key, json_extract(body, '$.data[*]') AS entries,
         year(CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.json$', 1), '%Y%m%d') AS DATE)) AS run_year
  FROM docs WHERE is_object AND object_key LIKE 'bls-data-raw/%' AND json_type(body, '$.data') = 'ARRAY'),
flat AS (SELECT object_key, run_year, generate_subscripts(entries, 1) AS entry_no, unnest(entries) AS e FROM arrs)
SELECT object_key, CAST(entry_no AS INTEGER) AS entry_no,
       CAST(json_extract_string(e, '$.year') AS INTEGER) AS year,
       json_extract_string(e, '$.period') AS period, json_extract_string(e, '$.value') AS value
FROM flat
WHERE regexp_full_match(json_extract_string(e, '$.year'), '[0-9]{1,9}')
  AND CAST(json_extract_string(e, '$.year') AS INTEGER) BETWEEN run_year - 19 AND run_year
"""

SERIES_VALUE_QUALITY = ("WITH " + _cte("fo", FRED_OBSERVATIONS) + ",\n" + _cte("bw", BLS_YEAR_WINDOW) + r"""
, entries AS (
  SELECT object_key, value, coalesce(CAST(obs_date AS VARCHAR), chr(0) || 'null') AS date_key FROM fo
  UNION ALL SELECT object_key, value, CAST(year AS VARCHAR) || '|' || coalesce(period, chr(0) || 'null') FROM bw),
per AS (
  SELECT object_key, date_key, count(*) AS k,
         count(*) FILTER (WHERE value IN ('.', '-')) AS m,
         count(*) FILTER (WHERE value IS NULL OR (value NOT IN ('.', '-')
           AND NOT regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) AS nn
  FROM entries GROUP BY object_key, date_key)
SELECT object_key, sum(k) AS n_entries, sum(m) AS n_missing_marker, sum(nn) AS n_non_numeric,
       sum(k - 1) AS n_repeated_dates
FROM per GROUP BY object_key
""")

CATALOG_LANDING_DRIFT = ("WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + ",\n" + _AUDIT_DATES + ",\n"
                         + _cte("inv", LANDING_INVENTORY) + r"""
, landed AS (
  SELECT source, CASE WHEN source IN ('fred', 'bls') THEN lower(dataset) ELSE dataset END AS m,
         min(dataset) AS landed_dataset, count(*) AS n_objects
  FROM inv WHERE run_date BETWEEN (SELECT min(run_date) FROM audit_dates) AND (SELECT max(run_date) FROM audit_dates)
  GROUP BY ALL),
cat AS (SELECT source, dataset, CASE WHEN source IN ('fred', 'bls') THEN lower(dataset) ELSE dataset END AS m
        FROM dataset_catalog)
SELECT coalesce(c.source, l.source) AS source, coalesce(c.dataset, l.landed_dataset) AS dataset,
  CASE WHEN c.dataset IS NULL THEN 'uncatalogued' ELSE 'never_landed' END AS kind,
  CAST(coalesce(l.n_objects, 0) AS BIGINT) AS n_objects
FROM landed l FULL JOIN cat c ON l.source = c.source AND l.m = c.m
WHERE c.dataset IS NULL OR l.landed_dataset IS NULL
""")

INCREMENTAL_SERIES_LOAD = ("WITH " + _STAGE_SERIES_ROWS + ",\n" + _cte("fa", FRED_DQ_AUDIT) + ",\n"
                           + _cte("ba", BLS_DQ_AUDIT) + r"""
, passed AS (SELECT dataset AS series_id, run_date FROM fa WHERE passed
             UNION ALL SELECT dataset, run_date FROM ba WHERE passed),
last_entry AS (SELECT series_id, run_date, obs_date, arg_max(value, entry_no) AS value
               FROM stage GROUP BY series_id, run_date, obs_date),
ok AS (SELECT l.* FROM last_entry l JOIN passed p ON l.series_id = p.series_id AND l.run_date = p.run_date)
SELECT series_id, obs_date, arg_max(value, run_date) AS value, max(run_date) AS run_date
FROM ok GROUP BY series_id, obs_date
""")

SERIES_LATEST_VALUES = "WITH " + _cte("cur", INCREMENTAL_SERIES_LOAD) + r"""
, v AS (SELECT * FROM cur WHERE value IS NOT NULL),
latest AS (SELECT series_id, max(obs_date) AS obs_date FROM v GROUP BY series_id),
l AS (SELECT v.* FROM v JOIN latest USING (series_id, obs_date)),
p AS (SELECT v.series_id, arg_max(v.value, v.obs_date) AS prev_value FROM v JOIN latest t
        ON v.series_id = t.series_id AND v.obs_date < t.obs_date GROUP BY v.series_id)
SELECT l.series_id, l.obs_date, l.value, p.prev_value, l.value - p.prev_value AS change, l.run_date
FROM l LEFT JOIN p ON l.series_id = p.series_id
"""

# ---------------------------------------------------------------- run reports over all four sources

def _over_dates(dates: str) -> dict:
    """The four audits with their run dates taken from the outer CTE ``dates`` (column run_date)."""
    fred = FRED_DQ_AUDIT.replace("FROM dataset_catalog c, series_dates d", f"FROM dataset_catalog c, {dates} d")
    bls = BLS_DQ_AUDIT.replace("FROM dataset_catalog c, series_dates d", f"FROM dataset_catalog c, {dates} d")
    census = CENSUS_DQ_AUDIT.replace("FROM dataset_catalog c, run_dates d", f"FROM dataset_catalog c, {dates} d")
    loans = LOAN_FILE_AUDIT.replace(
        'pulls AS (SELECT "asof", run_date FROM loan_pulls WHERE "asof" = (SELECT "asof" FROM rel))',
        f'pulls AS (SELECT (SELECT "asof" FROM rel) AS "asof", run_date FROM {dates})')
    assert fred != FRED_DQ_AUDIT and bls != BLS_DQ_AUDIT and census != CENSUS_DQ_AUDIT and loans != LOAN_FILE_AUDIT
    return {"fa": fred, "ba": bls, "ca": census, "la": loans}


def _verdicts(dates: str) -> str:
    audits = _over_dates(dates)
    return ",\n".join(_cte(k, v) for k, v in audits.items()) + r"""
, loan_verdicts AS (
  SELECT dataset, run_date, bool_and(passed) AS passed,
         coalesce(arg_min(check_name, check_order) FILTER (WHERE NOT passed), 'ok') AS reason
  FROM la GROUP BY dataset, run_date),
verdicts AS (
  SELECT 'fred' AS source, dataset, run_date, passed, reason FROM fa
  UNION ALL SELECT 'bls', dataset, run_date, passed, reason FROM ba
  UNION ALL SELECT 'census', dataset, run_date, passed, reason FROM ca
  UNION ALL SELECT 'sba', dataset, run_date, passed, reason FROM loan_verdicts)
"""


DQ_RUN_SUMMARY = ("WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + ",\n" + _AUDIT_DATES + ",\n"
                  + _verdicts("audit_dates") + r"""
SELECT source, run_date, count(*) FILTER (WHERE passed) AS n_passed, count(*) AS n_total,
       bool_and(passed) AS all_passed, CASE WHEN bool_and(passed) THEN 0 ELSE 1 END AS exit_code
FROM verdicts GROUP BY source, run_date
""")

_ALL_DAYS = r"""
all_days AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(run_date) FROM audit_dates) AS TIMESTAMP),
                                     CAST((SELECT max(run_date) FROM audit_dates) AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS run_date)
"""

DQ_ALL_SOURCES = ("WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + ",\n" + _AUDIT_DATES + ",\n" + _ALL_DAYS + ",\n"
                  + _verdicts("all_days") + r"""
SELECT v.source, v.dataset, c.position, v.run_date, v.passed, v.reason
FROM verdicts v JOIN dataset_catalog c ON v.dataset = c.dataset
""")

DQ_FAILURE_STREAKS = ("WITH " + _RELEASE + ",\n" + _SERIES_RUN_DATES + ",\n" + _AUDIT_DATES + ",\n" + _ALL_DAYS
                      + ",\n" + _verdicts("all_days") + r"""
, fails AS (
  SELECT dataset, run_date, reason,
         datediff('day', DATE '1970-01-01', run_date)
           - row_number() OVER (PARTITION BY dataset ORDER BY run_date) AS island
  FROM verdicts WHERE NOT passed),
streaks AS (SELECT dataset, max(n) AS longest FROM (SELECT dataset, island, count(*) AS n FROM fails GROUP BY ALL)
            GROUP BY dataset),
top AS (SELECT dataset, reason AS top_reason FROM (
          SELECT dataset, reason, row_number() OVER (PARTITION BY dataset ORDER BY k DESC, reason) AS rn
          FROM (SELECT dataset, reason, count(*) AS k FROM fails GROUP BY ALL)) WHERE rn = 1),
days AS (
  SELECT dataset, CAST(count(DISTINCT run_date) AS INTEGER) AS n_days,
         CAST(count(*) FILTER (WHERE passed) AS INTEGER) AS n_passed,
         CAST(count(*) FILTER (WHERE NOT passed) AS INTEGER) AS n_failed,
         max(run_date) FILTER (WHERE NOT passed) AS last_failed_date
  FROM verdicts GROUP BY dataset)
SELECT d.dataset, d.n_days, d.n_passed, d.n_failed, CAST(coalesce(s.longest, 0) AS INTEGER) AS longest_fail_streak,
       d.last_failed_date, t.top_reason
FROM days d LEFT JOIN streaks s ON d.dataset = s.dataset LEFT JOIN top t ON d.dataset = t.dataset
""")

# ---------------------------------------------------------------- series marts, quarantine, landing manifests

MACRO_MONTHLY_PANEL = ("WITH " + _RELEASE + ",\n" + _cte("cur", INCREMENTAL_SERIES_LOAD) + r"""
, v AS (SELECT series_id, obs_date, value FROM cur WHERE value IS NOT NULL),
months AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT date_trunc('month', min(obs_date)) FROM v) AS TIMESTAMP),
                                     CAST(date_trunc('month', (SELECT "asof" FROM rel)) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (SELECT m.month, last_day(m.month) AS month_end, s.series_id
         FROM months m, (SELECT DISTINCT series_id FROM v) s)
SELECT g.month, g.series_id, v.value, v.obs_date
FROM grid g ASOF LEFT JOIN v ON g.series_id = v.series_id AND g.month_end >= v.obs_date
""")

LENDING_BY_REGIME = (_STAGED_RELEASE + ", " + _cte("cur", INCREMENTAL_SERIES_LOAD) + r"""
, v AS (
  SELECT series_id, obs_date, value, lag(value) OVER (PARTITION BY series_id ORDER BY obs_date) AS prev
  FROM cur WHERE value IS NOT NULL AND series_id IN ('FEDFUNDS', 'UNRATE', 'RECPROUSM156N')),
rate AS (SELECT * FROM v WHERE series_id = 'FEDFUNDS'),
unemp AS (SELECT * FROM v WHERE series_id = 'UNRATE'),
rec AS (SELECT * FROM v WHERE series_id = 'RECPROUSM156N'),
l AS (SELECT approvaldate, grossapproval FROM staged WHERE approvaldate IS NOT NULL),
j AS (
  SELECT l.grossapproval,
    CASE WHEN r.value IS NULL OR r.prev IS NULL THEN 'UNKNOWN' WHEN r.value > r.prev THEN 'rising'
         WHEN r.value < r.prev THEN 'falling' ELSE 'flat' END AS rate_regime,
    CASE WHEN u.value IS NULL OR u.prev IS NULL THEN 'UNKNOWN' WHEN u.value > u.prev THEN 'rising'
         WHEN u.value < u.prev THEN 'falling' ELSE 'flat' END AS unemployment_regime,
    CASE WHEN c.value IS NULL THEN 'UNKNOWN' WHEN c.value >= 50 THEN 'yes' ELSE 'no' END AS recession
  FROM l ASOF LEFT JOIN rate r ON l.approvaldate >= r.obs_date
         ASOF LEFT JOIN unemp u ON l.approvaldate >= u.obs_date
         ASOF LEFT JOIN rec c ON l.approvaldate >= c.obs_date)
SELECT rate_regime, unemployment_regime, recession, count(*) AS n_loans,
       CAST(sum(grossapproval) AS DECIMAL(38,2)) AS amount,
       CAST(sum(grossapproval) AS DOUBLE) / count(grossapproval) AS mean_amount
FROM j GROUP BY ALL
""")

RATE_VOLUME_CORRELATION = (_STAGED_RELEASE + ", " + _cte("cur", INCREMENTAL_SERIES_LOAD) + r"""
, rates AS (SELECT CAST(date_trunc('month', obs_date) AS DATE) AS month, avg(value) AS mean
            FROM cur WHERE series_id = 'FEDFUNDS' AND value IS NOT NULL GROUP BY ALL),
chg AS (SELECT a.month, a.mean - b.mean AS change FROM rates a JOIN rates b ON b.month = a.month - INTERVAL 1 MONTH),
lm AS (SELECT CAST(date_trunc('month', approvaldate) AS DATE) AS month, count(*) AS cnt, sum(grossapproval) AS amt
       FROM staged WHERE approvaldate IS NOT NULL GROUP BY ALL),
spine AS (
  SELECT CAST(unnest(generate_series(CAST((SELECT min(month) FROM lm) AS TIMESTAMP),
                                     CAST(date_trunc('month', (SELECT "asof" FROM rel)) AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month),
vol AS (SELECT s.month, CAST(coalesce(lm.cnt, 0) AS DOUBLE) AS count, CAST(coalesce(lm.amt, 0) AS DOUBLE) AS amount
        FROM spine s LEFT JOIN lm ON s.month = lm.month),
lags AS (SELECT unnest([0, 1, 3, 6]) AS lag_months),
pairs AS (
  SELECT g.lag_months, c.change, v.count, v.amount
  FROM chg c, lags g JOIN vol v ON v.month = c.month + to_months(g.lag_months)),
long AS (SELECT lag_months, 'count' AS measure, change, count AS y FROM pairs
         UNION ALL SELECT lag_months, 'amount', change, amount FROM pairs),
agg AS (SELECT lag_months, measure, count(*) AS n_months, covar_samp(change, y) AS cov,
               stddev_samp(change) AS sx, stddev_samp(y) AS sy FROM long GROUP BY ALL)
SELECT CAST(lag_months AS INTEGER) AS lag_months, measure, CAST(n_months AS BIGINT) AS n_months,
  CASE WHEN n_months >= 3 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS correlation
FROM agg
""")

SERIES_OBSERVATION_GAPS = "WITH " + _STAGE_SERIES_ROWS + r"""
, latest AS (SELECT series_id, max(run_date) AS run_date FROM stage GROUP BY series_id),
latest_obs AS (SELECT s.* FROM stage s JOIN latest l ON s.series_id = l.series_id AND s.run_date = l.run_date),
per_date AS (SELECT series_id, run_date, obs_date, count(value) AS n_valued FROM latest_obs GROUP BY ALL),
bounds AS (
  SELECT p.series_id, p.run_date, min(obs_date) AS d0, max(obs_date) AS d1, any_value(c.frequency) AS frequency
  FROM per_date p JOIN dataset_catalog c ON c.dataset = p.series_id GROUP BY p.series_id, p.run_date),
expected AS (
  SELECT series_id, run_date, frequency, d0, CAST(unnest(generate_series(
      CAST(CASE frequency WHEN 'monthly' THEN date_trunc('month', d0)
                          WHEN 'quarterly' THEN make_date(year(d0), ((month(d0) - 1) // 3) * 3 + 1, 1)
                          ELSE d0 END AS TIMESTAMP),
      CAST(d1 AS TIMESTAMP),
      CASE frequency WHEN 'monthly' THEN INTERVAL 1 MONTH WHEN 'quarterly' THEN INTERVAL 3 MONTH
                     ELSE INTERVAL 1 DAY END)) AS DATE) AS missing_date
  FROM bounds WHERE frequency IN ('daily', 'monthly', 'quarterly'))
SELECT e.series_id, e.run_date, e.missing_date,
       CASE WHEN p.n_valued IS NULL THEN 'absent' ELSE 'null_value' END AS kind
FROM expected e LEFT JOIN per_date p
  ON e.series_id = p.series_id AND e.run_date = p.run_date AND e.missing_date = p.obs_date
WHERE e.missing_date >= e.d0 AND (e.frequency <> 'daily' OR isodow(e.missing_date) <= 5)
  AND (p.n_valued IS NULL OR p.n_valued = 0)
"""

LOAN_QUARANTINE = "WITH " + _RELEASE + r""",
staged AS (SELECT """ + _STAGED_COLUMNS + ", " + _CAST_ERRORS + r""" FROM snap),
r AS (
  SELECT object_key, record_no,
    list_concat(list_transform(cast_errors, lambda c: 'cast_' || c), list_filter([
      CASE WHEN approvaldate IS NULL THEN 'not_null_approvaldate' END,
      CASE WHEN grossapproval IS NULL THEN 'not_null_grossapproval' END,
      CASE WHEN borrstate IS NULL THEN 'not_null_borrstate' END,
      CASE WHEN loanstatus NOT IN ('PIF', 'CHGOFF', 'EXEMPT', 'COMMIT', 'CANCLD') THEN 'accepted_loanstatus' END,
      CASE WHEN grossapproval <= 0 THEN 'range_grossapproval' END,
      CASE WHEN jobssupported NOT BETWEEN 0 AND 5000 THEN 'range_jobssupported' END,
      CASE WHEN NOT regexp_full_match(borrzip, '[0-9]{5}(-[0-9]{4})?') THEN 'pattern_borrzip' END,
      CASE WHEN NOT regexp_full_match(naicscode, '[0-9]{6}') THEN 'pattern_naicscode' END,
      CASE WHEN firstdisbursementdate < approvaldate THEN 'disbursed_after_approval' END],
      lambda x: x IS NOT NULL)) AS reasons
  FROM staged)
SELECT object_key, record_no, reasons FROM r WHERE len(reasons) > 0
"""

CENSUS_LAND_SNAPSHOTS = r"""
WITH recs AS (
  SELECT object_key FROM formation_records UNION ALL SELECT object_key FROM formation_weeks),
files AS (
  SELECT regexp_extract(object_key, '^census-data-raw/(.+)_([0-9]{8})\.csv$', 1) AS dataset,
         CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE) AS run_date,
         count(*) AS n_records
  FROM recs GROUP BY ALL)
SELECT f.dataset, f.run_date, f.n_records, true AS landed
FROM files f JOIN dataset_catalog c ON c.dataset = f.dataset AND c.source = 'census'
WHERE f.run_date = (SELECT max(CAST(strptime(regexp_extract(object_key, '_([0-9]{8})\.csv$', 1), '%Y%m%d') AS DATE))
                    FROM landed_objects WHERE regexp_matches(object_key, '^census-data-raw/.+_[0-9]{8}\.csv$'))
"""

LOAN_LAND_SNAPSHOTS = "WITH " + _RELEASE + r"""
SELECT regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
       regexp_extract(object_key, '^(sba-7a-raw|sba-504-raw)/', 1) AS prefix,
       (SELECT "asof" FROM rel) AS "asof", (SELECT run_date FROM rel) AS run_date, count(*) AS n_records
FROM snap GROUP BY ALL
"""

WEEKLY_FORMATION_REFRESH = ("WITH " + _cte("sfw", STAGE_FORMATION_WEEKLY) + ",\n"
                            + _cte("audit", CENSUS_DQ_AUDIT) + r"""
, day AS (SELECT max(run_date) AS run_date FROM audit),
levels AS (SELECT * FROM (VALUES ('bfs_us_apps_weekly_nsa', 'us'), ('bfs_region_apps_weekly_nsa', 'region'),
                                 ('bfs_state_apps_weekly_nsa', 'state')) t(dataset, geo_level)),
a AS (SELECT * FROM audit WHERE run_date = (SELECT run_date FROM day)),
staged AS (
  SELECT l.dataset, count(*) AS n_staged, count(DISTINCT CASE WHEN s.week_start IS NULL THEN s.week_id END)
           AS n_unmatched_weeks
  FROM sfw s JOIN levels l ON s.geo_level = l.geo_level
  WHERE s.run_date = (SELECT run_date FROM day)
    AND l.dataset IN (SELECT dataset FROM a WHERE passed)
  GROUP BY l.dataset)
SELECT a.dataset, a.passed, a.reason, CAST(coalesce(s.n_staged, 0) AS BIGINT) AS n_staged,
       CAST(coalesce(s.n_unmatched_weeks, 0) AS BIGINT) AS n_unmatched_weeks
FROM a LEFT JOIN staged s ON a.dataset = s.dataset
""")

FRED_EXTRACT_LAND = r"""
WITH f AS (
  SELECT request_id, requested_ids[1] AS series_id, requested_at, CAST(timezone('UTC', requested_at) AS DATE) AS run_date,
         body
  FROM api_responses
  WHERE source = 'fred' AND http_status = 200 AND coalesce(json_valid(body), false)
    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]\}]') AND regexp_matches(body, '^\s*\{')),
w AS (SELECT series_id, run_date, arg_max(body, (requested_at, request_id)) AS body FROM f GROUP BY ALL)
SELECT c.prefix || '/series_' || lower(c.dataset) || '_' || strftime(w.run_date, '%Y%m%d') || '.json' AS object_key,
       w.series_id, w.run_date,
       CAST(CASE WHEN json_type(w.body, '$.observations') = 'ARRAY' THEN json_array_length(w.body, '$.observations')
                 ELSE 0 END AS BIGINT) AS n_observations
FROM w JOIN dataset_catalog c ON c.dataset = w.series_id AND c.source = 'fred'
"""

BLS_EXTRACT_LAND = "WITH " + _BLS_RESPONSES + r"""
, copies AS (
  SELECT request_id, requested_at, run_date, json_extract_string(e, '$.seriesID') AS series_id,
         arg_max(CASE WHEN json_type(e, '$.data') = 'ARRAY' THEN json_extract(e, '$.data[*]') ELSE [] END, pos) AS data
  FROM series WHERE json_extract_string(e, '$.seriesID') IS NOT NULL
  GROUP BY request_id, requested_at, run_date, json_extract_string(e, '$.seriesID')),
w AS (SELECT series_id, run_date, arg_max(data, (requested_at, request_id)) AS data FROM copies GROUP BY ALL)
SELECT c.prefix || '/series_' || lower(c.dataset) || '_' || strftime(w.run_date, '%Y%m%d') || '.json' AS object_key,
       w.series_id, w.run_date,
       CAST(len(list_filter(w.data, lambda d: TRY_CAST(json_extract_string(d, '$.year') AS INTEGER)
                                              BETWEEN year(w.run_date) - 19 AND year(w.run_date))) AS BIGINT)
         AS n_entries
FROM w JOIN dataset_catalog c ON c.dataset = w.series_id AND c.source = 'bls'
"""

# ---------------------------------------------------------------- current loan table

def _loan_checks_over(pulls_sql: str) -> str:
    """The loan-file audit over the pulls selected by ``pulls_sql`` (columns asof, run_date), keeping asof."""
    sql = LOAN_FILE_AUDIT.replace(
        'pulls AS (SELECT "asof", run_date FROM loan_pulls WHERE "asof" = (SELECT "asof" FROM rel))',
        f'pulls AS ({pulls_sql})')
    sql = sql.replace("SELECT e.dataset, e.run_date, e.min_rows", 'SELECT e.dataset, e."asof", e.run_date, e.min_rows')
    sql = sql.replace("SELECT dataset, run_date, CAST(c.o AS INTEGER) AS check_order",
                      'SELECT dataset, "asof", run_date, CAST(c.o AS INTEGER) AS check_order')
    assert sql.count('"asof", run_date, CAST(c.o') == 1
    return sql


_CURRENT_LOANS = r"""
, verdicts AS (SELECT dataset, "asof", run_date, bool_and(passed) AS passed FROM checks_all GROUP BY ALL),
newest AS (SELECT dataset, max(("asof", run_date)) AS s FROM verdicts WHERE passed GROUP BY dataset),
counts AS (
  SELECT regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset,
         CAST(regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS DATE) AS "asof",
         CAST(regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS DATE) AS run_date, count(*) AS n_records
  FROM loan_records GROUP BY ALL),
cur AS (
  SELECT n.dataset, n.s[1] AS "asof", n.s[2] AS run_date, c.n_records
  FROM newest n JOIN counts c ON c.dataset = n.dataset AND c."asof" = n.s[1] AND c.run_date = n.s[2])
"""

INCREMENTAL_LOAN_LOAD = ("WITH " + _cte("checks_all", _loan_checks_over(
    'SELECT DISTINCT "asof", run_date FROM loan_pulls')) + _CURRENT_LOANS + r"""
SELECT dataset, "asof", run_date, CAST(n_records AS BIGINT) AS n_records FROM cur
""")

QUARTERLY_LOAN_REFRESH = ("WITH " + _RELEASE + ",\n" + _cte("checks_all", _loan_checks_over(
    'SELECT DISTINCT "asof", run_date FROM loan_pulls WHERE ("asof", run_date) <= '
    '((SELECT "asof" FROM rel), (SELECT run_date FROM rel))')) + _CURRENT_LOANS + r"""
, rollup AS (
  SELECT dataset, CASE WHEN bool_and(passed) THEN 'PASS' ELSE 'FAIL' END AS audit_status
  FROM checks_all WHERE "asof" = (SELECT "asof" FROM rel) AND run_date = (SELECT run_date FROM rel)
  GROUP BY dataset)
SELECT c.dataset, r.audit_status,
  coalesce(r.audit_status = 'PASS' AND cur."asof" = (SELECT "asof" FROM rel)
           AND cur.run_date = (SELECT run_date FROM rel), false) AS loaded,
  cur."asof" AS current_asof, cur.run_date AS current_run_date, CAST(cur.n_records AS BIGINT) AS n_records
FROM dataset_catalog c LEFT JOIN rollup r ON c.dataset = r.dataset LEFT JOIN cur ON c.dataset = cur.dataset
WHERE c.source = 'sba' AND c.prefix IN ('sba-7a-raw', 'sba-504-raw')
""")

# ---------------------------------------------------------------- daily entry point

DAILY_SERIES_REFRESH = (r"""
WITH day AS (SELECT max(CAST(timezone('UTC', requested_at) AS DATE)) AS run_date FROM api_responses
             WHERE source IN ('fred', 'bls')),
""" + _BLS_RESPONSES + r"""
, fred_usable AS (
  SELECT request_id, requested_ids[1] AS series_id, requested_at, body
  FROM api_responses
  WHERE source = 'fred' AND http_status = 200 AND coalesce(json_valid(body), false)
    AND NOT regexp_matches(body, '[:\[,]\s*-?(NaN|Infinity)\s*[,\]\}]') AND regexp_matches(body, '^\s*\{')
    AND CAST(timezone('UTC', requested_at) AS DATE) = (SELECT run_date FROM day)),
fred_new AS (
  SELECT c.prefix || '/series_' || lower(c.dataset) || '_' || strftime((SELECT run_date FROM day), '%Y%m%d')
           || '.json' AS object_key,
         CAST(json_merge_patch(arg_max(f.body, (f.requested_at, f.request_id)),
                               json_object('series_id', f.series_id)) AS VARCHAR) AS body
  FROM fred_usable f JOIN dataset_catalog c ON c.dataset = f.series_id AND c.source = 'fred'
  GROUP BY c.prefix, c.dataset, f.series_id),
bls_copies AS (
  SELECT request_id, requested_at, run_date, json_extract_string(e, '$.seriesID') AS series_id,
         arg_max(CASE WHEN json_type(e, '$.data') = 'ARRAY' THEN json_extract(e, '$.data[*]') ELSE [] END, pos) AS data
  FROM series WHERE json_extract_string(e, '$.seriesID') IS NOT NULL AND run_date = (SELECT run_date FROM day)
  GROUP BY request_id, requested_at, run_date, json_extract_string(e, '$.seriesID')),
bls_win AS (SELECT series_id, run_date, arg_max(data, (requested_at, request_id)) AS data FROM bls_copies GROUP BY ALL),
bls_new AS (
  SELECT c.prefix || '/series_' || lower(c.dataset) || '_' || strftime(w.run_date, '%Y%m%d') || '.json' AS object_key,
         CAST(json_object('series_id', w.series_id, 'data',
              to_json(list_filter(w.data, lambda d: TRY_CAST(json_extract_string(d, '$.year') AS INTEGER)
                                                   BETWEEN year(w.run_date) - 19 AND year(w.run_date))))
              AS VARCHAR) AS body
  FROM bls_win w JOIN dataset_catalog c ON c.dataset = w.series_id AND c.source = 'bls'),
new_docs AS (SELECT * FROM fred_new UNION ALL SELECT * FROM bls_new),
store AS (
  SELECT object_key, body FROM series_docs WHERE object_key NOT IN (SELECT object_key FROM new_docs)
  UNION ALL SELECT object_key, body FROM new_docs),
""" + ",\n".join([
    _cte("fa", FRED_DQ_AUDIT.replace("FROM series_docs", "FROM store")
         .replace("FROM dataset_catalog c, series_dates d", "FROM dataset_catalog c, day d")),
    _cte("ba", BLS_DQ_AUDIT.replace("FROM series_docs", "FROM store")
         .replace("FROM dataset_catalog c, series_dates d", "FROM dataset_catalog c, day d")),
]) + r"""
, verdicts AS (SELECT 'fred' AS source, run_date, passed FROM fa UNION ALL SELECT 'bls', run_date, passed FROM ba)
SELECT source, run_date, count(*) FILTER (WHERE passed) AS n_passed, count(*) AS n_total,
       bool_and(passed) AS all_passed, CASE WHEN bool_and(passed) THEN 0 ELSE 1 END AS exit_code
FROM verdicts GROUP BY source, run_date
""")

# ---------------------------------------------------------------- stream results and seasonal adjustment

STREAMING_FILE_AUDIT = "WITH " + _HEADERS + r"""
SELECT object_key, size_bytes AS length, readable,
  CAST(CASE WHEN header IS NOT NULL THEN len(header) END AS INTEGER) AS n_columns,
  CASE WHEN (object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%') AND readable
       THEN list_filter(""" + _REQUIRED + r""", lambda r: NOT list_contains(header, r)) END AS missing,
  CASE WHEN (object_key LIKE 'sba-7a-raw/%' OR object_key LIKE 'sba-504-raw/%') AND readable
       THEN len(list_filter(""" + _REQUIRED + r""", lambda r: NOT list_contains(header, r))) = 0 END AS schema_ok
FROM headers
"""

STREAMING_SERIES_LATEST = "WITH " + _cte("sf", SERIES_FRESHNESS) + r"""
, ranked AS (SELECT dataset, latest_date, run_date, max(latest_date) OVER (PARTITION BY dataset) AS top FROM sf)
SELECT dataset AS series_id, max(latest_date) AS latest_date,
       min(run_date) FILTER (WHERE latest_date = top) AS first_seen_run_date, count(*) AS n_documents
FROM ranked GROUP BY dataset
"""

SEASONALLY_ADJUSTED_FORMATION = "WITH " + _STATE_FORMATION + r"""
, w AS (SELECT state, week_start, sum(applications) AS applications FROM latest_state GROUP BY ALL),
r AS (
  SELECT state, week_start, applications, weekofyear(week_start) AS woy,
    CASE WHEN count(applications) OVER win = 52 THEN avg(applications) OVER win END AS trend
  FROM w WHERE applications IS NOT NULL
  WINDOW win AS (PARTITION BY state ORDER BY week_start ROWS BETWEEN 26 PRECEDING AND 25 FOLLOWING)),
raw AS (SELECT state, woy, avg(applications / trend) AS raw FROM r GROUP BY state, woy),
f AS (SELECT state, woy, raw / avg(raw) OVER (PARTITION BY state) AS factor FROM raw)
SELECT r.state, r.week_start, CAST(r.applications AS BIGINT) AS applications, f.factor AS seasonal_factor,
       r.applications / f.factor AS adjusted
FROM r LEFT JOIN f ON r.state = f.state AND r.woy = f.woy
"""

# ---------------------------------------------------------------- vintage curves

LOAN_PAYOFF_CURVES = "WITH " + _RELEASE + r"""
, d AS (
  SELECT upper(nullif(trim(program), '')) AS program,
    CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(approvaldate), '%m/%d/%Y')
              ELSE try_strptime(trim(approvaldate), '%Y-%m-%d') END AS DATE) AS appr,
    CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(paidinfulldate), '%m/%d/%Y')
              ELSE try_strptime(trim(paidinfulldate), '%Y-%m-%d') END AS DATE) AS pif,
    CAST(CASE WHEN object_key LIKE 'sba-7a-raw/%' THEN try_strptime(trim(chargeoffdate), '%m/%d/%Y')
              ELSE try_strptime(trim(chargeoffdate), '%Y-%m-%d') END AS DATE) AS co
  FROM snap),
v AS (
  SELECT program, CAST(year(appr) + CASE WHEN month(appr) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS fiscal_year,
    CASE WHEN pif >= appr THEN year(pif) - year(appr)
      - CASE WHEN (month(pif), day(pif)) < (month(appr), day(appr)) THEN 1 ELSE 0 END END AS k_pif,
    CASE WHEN co >= appr THEN year(co) - year(appr)
      - CASE WHEN (month(co), day(co)) < (month(appr), day(appr)) THEN 1 ELSE 0 END END AS k_co
  FROM d WHERE appr IS NOT NULL),
totals AS (SELECT program, fiscal_year, count(*) AS n_loans FROM v GROUP BY ALL),
grid AS (SELECT program, fiscal_year, n_loans,
                unnest(range(0, greatest(year((SELECT "asof" FROM rel)) - fiscal_year + 1, 0) + 1)) AS k
         FROM totals)
SELECT g.program, g.fiscal_year, CAST(g.k AS INTEGER) AS years_since_approval, g.n_loans,
  (SELECT count(*) FROM v WHERE v.program IS NOT DISTINCT FROM g.program AND v.fiscal_year = g.fiscal_year
                             AND v.k_pif <= g.k) / g.n_loans AS share_paid_in_full,
  (SELECT count(*) FROM v WHERE v.program IS NOT DISTINCT FROM g.program AND v.fiscal_year = g.fiscal_year
                             AND v.k_co <= g.k) / g.n_loans AS share_charged_off
FROM grid g WHERE make_date(CAST(g.fiscal_year + g.k + 1 AS INTEGER), 9, 30) <= (SELECT "asof" FROM rel)
"""

LOAN_STATUS_HISTORY = f"""
WITH recs AS (
  SELECT object_key, record_no, regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset, loanstatus,
    CAST(regexp_extract(object_key, 'asof=([0-9-]{{10}})', 1) AS DATE) AS "asof",
    CAST(regexp_extract(object_key, 'run_date=([0-9-]{{10}})', 1) AS DATE) AS run_date,
    row({", ".join(_STABLE_CELLS)}) AS identity,
    row(loanstatus, paidinfulldate, chargeoffdate, grosschargeoffamount) AS outcome
  FROM (SELECT DISTINCT * FROM loan_records)),
snaps AS (
  SELECT *, row_number() OVER w AS position, lead(run_date) OVER w AS next_pull
  FROM (SELECT DISTINCT dataset, "asof", run_date FROM recs) WINDOW w AS (PARTITION BY dataset ORDER BY "asof", run_date)),
numbered AS (
  SELECT r.*, s.position, s.next_pull,
    row_number() OVER (PARTITION BY r.dataset, s.position, r.identity ORDER BY r.object_key, r.record_no) AS copy
  FROM recs r JOIN snaps s USING (dataset, "asof", run_date)),
marked AS (
  SELECT *, CASE WHEN lag(position) OVER w = position - 1 AND lag(outcome) OVER w IS NOT DISTINCT FROM outcome
                 THEN 0 ELSE 1 END AS begins
  FROM numbered WINDOW w AS (PARTITION BY dataset, identity, copy ORDER BY position)),
runs AS (
  SELECT *, sum(begins) OVER (PARTITION BY dataset, identity, copy ORDER BY position) AS run FROM marked)
SELECT arg_min(object_key, position) AS object_key, arg_min(record_no, position) AS record_no, dataset,
  first(loanstatus ORDER BY position) AS loanstatus, arg_min(run_date, position) AS valid_from,
  last(next_pull ORDER BY position) AS valid_to
FROM runs GROUP BY dataset, identity, copy, run
"""

_SHARED = r"""
  SELECT c.place, c.area, c.week_id, c.applications,
    coalesce(CAST(c.applications AS DOUBLE),
             CASE WHEN t.total - coalesce(sum(c.applications) OVER a, 0) >= 0 AND sum(c.usual) OVER a > 0
                   AND count(*) FILTER (c.applications IS NULL AND c.usual IS NULL) OVER a = 0
                  THEN (t.total - coalesce(sum(c.applications) OVER a, 0)) * c.usual / sum(c.usual) OVER a END) AS completed
  FROM (SELECT *, CASE WHEN applications IS NULL THEN CAST(coalesce(
          last_value(applications IGNORE NULLS) OVER (PARTITION BY place ORDER BY week_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
          first_value(applications IGNORE NULLS) OVER (PARTITION BY place ORDER BY week_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
        ) AS DOUBLE) END AS usual FROM cells) c
  LEFT JOIN totals t ON t.area = c.area AND t.week_id = c.week_id
  WINDOW a AS (PARTITION BY c.area, c.week_id)
"""

COMPLETED_FORMATION_COUNTS = r"""
WITH recs AS (
  SELECT regexp_extract(object_key, 'bfs_(us|region|state)_apps', 1) AS geo_level, upper(trim(geo)) AS place,
    CASE WHEN regexp_full_match(trim(week_id), '[0-9]+') THEN TRY_CAST(trim(week_id) AS BIGINT) END AS week_id, record_no,
    CASE WHEN regexp_full_match(replace(trim(applications), ',', ''), '[0-9]+')
         THEN TRY_CAST(replace(trim(applications), ',', '') AS BIGINT) END AS applications
  FROM formation_records
  WHERE right(object_key, 12) = (SELECT max(right(object_key, 12)) FROM formation_records)),
counts AS (
  SELECT geo_level, CASE WHEN geo_level = 'us' THEN 'US' ELSE place END AS place, week_id,
    arg_max(applications, record_no) FILTER (applications IS NOT NULL) AS applications
  FROM recs WHERE week_id IS NOT NULL AND geo_level <> '' GROUP BY 1, 2, 3),
weeks AS (SELECT week_id, bool_or(geo_level = 'state') AS in_state_file FROM counts GROUP BY 1),
areas AS (SELECT upper(trim(state)) AS state, min(upper(trim(region))) AS region FROM geo_areas GROUP BY 1),
regions AS (
  WITH cells AS (
    SELECT r.region AS place, 'US' AS area, w.week_id, c.applications
    FROM (SELECT DISTINCT region FROM areas) r CROSS JOIN weeks w
    LEFT JOIN counts c ON c.geo_level = 'region' AND c.place = r.region AND c.week_id = w.week_id),
  totals AS (SELECT place AS area, week_id, applications AS total FROM counts WHERE geo_level = 'us')
""" + _SHARED + r"""),
states AS (
  WITH cells AS (
    SELECT r.state AS place, r.region AS area, w.week_id, c.applications
    FROM areas r CROSS JOIN weeks w
    LEFT JOIN counts c ON c.geo_level = 'state' AND c.place = r.state AND c.week_id = w.week_id
    WHERE w.in_state_file),
  totals AS (SELECT place AS area, week_id, completed AS total FROM regions)
""" + _SHARED + r""")
SELECT place AS state, week_id, completed AS applications,
  CASE WHEN applications IS NOT NULL THEN 'reported' WHEN completed IS NOT NULL THEN 'completed' ELSE 'unresolved' END AS status
FROM states
"""

OVERDUE_SNAPSHOTS = r"""
WITH objects AS (
  SELECT object_key, CAST(last_modified AS DATE) AS day FROM series_docs
  UNION ALL SELECT object_key, CAST(last_modified AS DATE) FROM landed_objects),
landings AS (
  SELECT DISTINCT c.source, c.dataset, o.day, CASE WHEN c.source = 'sba' THEN 92 ELSE 7 END AS gap
  FROM objects o JOIN dataset_catalog c ON
    lower(regexp_extract(o.object_key, '^(fred|bls)-data-raw/series_(.+)_[0-9]{8}\.json$', 2)) = lower(c.dataset)
      AND starts_with(o.object_key, c.source) AND c.source IN ('fred', 'bls')
    OR regexp_extract(o.object_key, '^census-data-raw/(.+)_[0-9]{8}\.csv$', 1) = c.dataset AND c.source = 'census'
    OR regexp_extract(o.object_key, '^sba-(7a|504)-raw/dataset=([^/]+)/', 2) = c.dataset AND c.source = 'sba'),
cases AS (
  SELECT *, day + CAST(gap AS INTEGER) AS due_date, lead(day) OVER (PARTITION BY source, dataset ORDER BY day) AS again
  FROM landings)
SELECT source, dataset, day AS last_landed, due_date, again AS landed_again
FROM cases WHERE (again IS NULL OR again > due_date) AND (SELECT max(day) FROM objects) > due_date
"""

LOAN_OUTCOME_INCIDENCE = r"""
WITH keyed AS (
  SELECT *, regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset, regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS a,
    regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS p, starts_with(object_key, 'sba-7a') AS is7a,
    upper(trim(loanstatus)) AS status FROM loan_records),
newest AS (SELECT dataset, max((a, p)) AS s FROM keyed GROUP BY dataset),
dated AS (
  SELECT nullif(upper(trim(program)), '') AS program,
    CASE WHEN regexp_full_match(trim(naicscode), '[0-9]{6}') THEN substr(trim(naicscode), 1, 2) END AS sector, status,
    CASE WHEN is7a THEN TRY_STRPTIME(trim(approvaldate), '%m/%d/%Y') ELSE TRY_STRPTIME(trim(approvaldate), '%Y-%m-%d') END AS approved,
    CASE status WHEN 'CHGOFF' THEN CASE WHEN is7a THEN TRY_STRPTIME(trim(chargeoffdate), '%m/%d/%Y') ELSE TRY_STRPTIME(trim(chargeoffdate), '%Y-%m-%d') END
      WHEN 'PIF' THEN CASE WHEN is7a THEN TRY_STRPTIME(trim(paidinfulldate), '%m/%d/%Y') ELSE TRY_STRPTIME(trim(paidinfulldate), '%Y-%m-%d') END
      WHEN 'EXEMPT' THEN CAST(a AS TIMESTAMP) WHEN 'COMMIT' THEN CAST(a AS TIMESTAMP) END AS last_day
  FROM keyed JOIN newest USING (dataset) WHERE (a, p) = s),
loans AS (
  SELECT program, sector, status, 12 * (year(last_day) - year(approved)) + month(last_day) - month(approved) AS age
  FROM dated WHERE last_day >= approved),
grid AS (SELECT program, sector, unnest(range(CAST(max(age) + 1 AS BIGINT))) AS age FROM loans GROUP BY program, sector),
counts AS (
  SELECT g.program, g.sector, g.age, count(l.age) AS n, count(*) FILTER (l.status = 'CHGOFF') AS co, count(*) FILTER (l.status = 'PIF') AS po
  FROM grid g LEFT JOIN loans l ON g.program IS NOT DISTINCT FROM l.program AND g.sector IS NOT DISTINCT FROM l.sector AND g.age = l.age
  GROUP BY 1, 2, 3),
risk AS (
  SELECT *, sum(n) OVER (PARTITION BY program, sector ORDER BY age DESC) AS at_risk FROM counts),
surviving AS (
  SELECT *, coalesce(product(1 - (co + po) / at_risk) OVER
    (PARTITION BY program, sector ORDER BY age ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS surviving FROM risk)
SELECT program, sector, CAST(age AS INTEGER) AS age_months, CAST(at_risk AS BIGINT) AS n_at_risk, co AS n_charged_off, po AS n_paid_off,
  sum(surviving * co / at_risk) OVER w AS charge_off_incidence, sum(surviving * po / at_risk) OVER w AS pay_off_incidence
FROM surviving WINDOW w AS (PARTITION BY program, sector ORDER BY age)
"""

LOAN_FEATURES_AT_APPROVAL = r"""
WITH keyed AS (
  SELECT *, regexp_extract(object_key, 'dataset=([^/]+)', 1) AS dataset, regexp_extract(object_key, 'asof=([0-9-]{10})', 1) AS a,
    regexp_extract(object_key, 'run_date=([0-9-]{10})', 1) AS p, starts_with(object_key, 'sba-7a') AS is7a FROM loan_records),
newest AS (SELECT dataset, max((a, p)) AS s FROM keyed GROUP BY dataset),
loans AS (
  SELECT object_key, record_no, row_number() OVER () AS row_id,
    CASE upper(trim(loanstatus)) WHEN 'CHGOFF' THEN 1 WHEN 'PIF' THEN 0 END AS label,
    CASE WHEN is7a THEN TRY_STRPTIME(trim(approvaldate), '%m/%d/%Y') ELSE TRY_STRPTIME(trim(approvaldate), '%Y-%m-%d') END AS approved,
    CASE WHEN is7a THEN TRY_STRPTIME(trim(chargeoffdate), '%m/%d/%Y') ELSE TRY_STRPTIME(trim(chargeoffdate), '%Y-%m-%d') END AS charged,
    nullif(upper(trim(regexp_replace(CASE WHEN is7a THEN bank_name ELSE cdc_name END, '\s+', ' ', 'g'))), '') AS lender,
    nullif(upper(trim(regexp_replace(borrname, '\s+', ' ', 'g'))), '') || '|' || nullif(substr(trim(borrzip), 1, 5), '') AS borrower,
    nullif(upper(trim(borrstate)), '') || '|' || CASE WHEN regexp_full_match(trim(naicscode), '[0-9]{6}') THEN substr(trim(naicscode), 1, 2) END AS market
  FROM keyed JOIN newest USING (dataset) WHERE (a, p) = s),
subjects AS (
  SELECT row_id, label, approved, charged, unnest(['lender', 'borrower', 'market']) AS kind, unnest([lender, borrower, market]) AS name FROM loans),
earlier AS (
  SELECT row_id, kind, count(*) OVER (PARTITION BY kind, name ORDER BY approved
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS n FROM subjects WHERE name IS NOT NULL AND approved IS NOT NULL),
lost AS (
  SELECT s.row_id, s.kind, count(*) AS n FROM subjects s JOIN subjects c
    ON s.kind = c.kind AND s.name = c.name AND c.label = 1 AND c.approved < s.approved AND c.charged < s.approved GROUP BY ALL),
counts AS (
  SELECT e.row_id, e.kind, e.n AS n_loans, coalesce(l.n, 0) AS n_lost FROM earlier e LEFT JOIN lost l USING (row_id, kind))
SELECT object_key, record_no, CAST(label AS INTEGER) AS label,
  any_value(n_loans) FILTER (kind = 'lender') AS lender_loans, any_value(n_lost) FILTER (kind = 'lender') AS lender_charge_offs,
  any_value(n_loans) FILTER (kind = 'borrower') AS borrower_loans, any_value(n_lost) FILTER (kind = 'borrower') AS borrower_charge_offs,
  any_value(n_loans) FILTER (kind = 'market') AS market_loans, any_value(n_lost) FILTER (kind = 'market') AS market_charge_offs
FROM loans LEFT JOIN counts USING (row_id) GROUP BY row_id, object_key, record_no, label
"""

FUNDING_CUBE = _STAGED_RELEASE + r"""
, regions AS (SELECT state, min(region) AS region FROM geo_areas GROUP BY state),
loans AS (
  SELECT coalesce(r.region, 'UNKNOWN') AS region, coalesce(s.borrstate, 'UNKNOWN') AS state, coalesce(s.sector, 'UNKNOWN') AS sector,
    coalesce(s.program, 'UNKNOWN') AS program,
    coalesce(CAST(year(s.approvaldate) + CASE WHEN month(s.approvaldate) >= 10 THEN 1 ELSE 0 END AS VARCHAR), 'UNKNOWN') AS fiscal_year,
    s.grossapproval, upper(regexp_replace(trim(s.lender), '\s+', ' ', 'g')) AS lender,
    upper(regexp_replace(trim(s.borrname), '\s+', ' ', 'g')) || '|' || coalesce(substr(trim(s.borrzip), 1, 5), '') AS borrower
  FROM staged s LEFT JOIN regions r ON s.borrstate = r.state)
SELECT CASE WHEN grouping(region) = 1 THEN 'ALL' ELSE region END AS region, CASE WHEN grouping(state) = 1 THEN 'ALL' ELSE state END AS state,
  CASE WHEN grouping(sector) = 1 THEN 'ALL' ELSE sector END AS sector, CASE WHEN grouping(program) = 1 THEN 'ALL' ELSE program END AS program,
  CASE WHEN grouping(fiscal_year) = 1 THEN 'ALL' ELSE fiscal_year END AS fiscal_year,
  count(*) AS n_loans, CAST(coalesce(sum(grossapproval), 0) AS DECIMAL(38,2)) AS amount,
  count(DISTINCT lender) AS n_lenders, count(DISTINCT borrower) AS n_borrowers
FROM loans GROUP BY ROLLUP (region, state), CUBE (sector, program, fiscal_year)
"""

PEER_COUNTIES = _STAGED_RELEASE + _COUNTY_MATCH + r"""
, funding AS (
  SELECT g.county_fips, g.state, g.county, coalesce(CAST(sum(m.grossapproval) AS DOUBLE), 0) / g.population AS amount_per_resident
  FROM geo_areas g LEFT JOIN matched m ON g.county_fips = m.county_fips GROUP BY g.county_fips, g.state, g.county, g.population),
mixes AS (
  SELECT county_fips, sector, count(*) AS n FROM matched WHERE county_fips IS NOT NULL AND sector IS NOT NULL GROUP BY 1, 2),
norms AS (SELECT county_fips, sqrt(sum(n * n)) AS norm FROM mixes GROUP BY 1),
dots AS (
  SELECT a.county_fips AS own, b.county_fips AS peer, sum(a.n * b.n) AS dot
  FROM mixes a JOIN mixes b ON a.sector = b.sector AND a.county_fips <> b.county_fips GROUP BY 1, 2),
ranked AS (
  SELECT a.county_fips AS own, b.county_fips AS peer, row_number() OVER (
    PARTITION BY a.county_fips ORDER BY round(coalesce(d.dot, 0) / (a.norm * b.norm), 9) DESC, b.county_fips) AS place
  FROM norms a JOIN norms b ON a.county_fips <> b.county_fips LEFT JOIN dots d ON d.own = a.county_fips AND d.peer = b.county_fips),
medians AS (
  SELECT r.own, median(f.amount_per_resident) AS peer_amount
  FROM ranked r JOIN funding f ON f.county_fips = r.peer WHERE r.place <= 10 GROUP BY r.own),
gaps AS (
  SELECT f.*, m.peer_amount, CASE WHEN m.peer_amount <> 0 THEN f.amount_per_resident / m.peer_amount - 1 END AS gap
  FROM funding f JOIN norms n USING (county_fips) LEFT JOIN medians m ON m.own = f.county_fips)
SELECT county_fips, state, county, amount_per_resident, peer_amount, gap,
  CASE WHEN gap IS NOT NULL THEN CAST(rank() OVER (ORDER BY gap NULLS LAST) AS INTEGER) END AS shortfall_rank
FROM gaps
"""

REFERENCE_SQL = {
    "stage_loans": STAGE_LOANS,
    "loan_csv_scan": LOAN_CSV_SCAN,
    "monthly_lending_volume": MONTHLY_LENDING_VOLUME,
    "loan_size_histogram": LOAN_SIZE_HISTOGRAM,
    "industry_region_funding": INDUSTRY_REGION_FUNDING,
    "jobs_supported_by_sector": JOBS_SUPPORTED_BY_SECTOR,
    "sector_funding_trend": SECTOR_FUNDING_TREND,
    "charge_off_rates_by_vintage": CHARGE_OFF_RATES_BY_VINTAGE,
    "lender_concentration_index": LENDER_CONCENTRATION_INDEX,
    "lender_state_footprint": LENDER_STATE_FOOTPRINT,
    "dominant_lenders": DOMINANT_LENDERS,
    "disbursement_lag_profile": DISBURSEMENT_LAG_PROFILE,
    "county_funding_by_metro": COUNTY_FUNDING_BY_METRO,
    "geography_match_quality": GEOGRAPHY_MATCH_QUALITY,
    "loan_column_constraints": LOAN_COLUMN_CONSTRAINTS,
    "loan_status_mix": LOAN_STATUS_MIX,
    "approx_heavy_lenders": APPROX_HEAVY_LENDERS,
    "expected_keys": EXPECTED_KEYS,
    "landing_inventory": LANDING_INVENTORY,
    "csv_record_counts": CSV_RECORD_COUNTS,
    "formation_csv_scan": FORMATION_CSV_SCAN,
    "stage_formation_weekly": STAGE_FORMATION_WEEKLY,
    "newline_row_counts": NEWLINE_ROW_COUNTS,
    "fred_observations": FRED_OBSERVATIONS,
    "bls_monthly_observations": BLS_MONTHLY_OBSERVATIONS,
    "fred_dq_audit": FRED_DQ_AUDIT,
    "bls_dq_audit": BLS_DQ_AUDIT,
    "duplicate_loan_records": DUPLICATE_LOAN_RECORDS,
    "loan_snapshot_changes": LOAN_SNAPSHOT_CHANGES,
    "late_reported_loans": LATE_REPORTED_LOANS,
    "census_dq_audit": CENSUS_DQ_AUDIT,
    "snapshot_for_date": SNAPSHOT_FOR_DATE,
    "missing_snapshots": MISSING_SNAPSHOTS,
    "payload_checks": PAYLOAD_CHECKS,
    "series_freshness": SERIES_FRESHNESS,
    "stage_series": STAGE_SERIES,
    "series_revisions": SERIES_REVISIONS,
    "formation_vs_lending": FORMATION_VS_LENDING,
    "formation_growth_yoy": FORMATION_GROWTH_YOY,
    "csv_headers": CSV_HEADERS,
    "missing_columns": MISSING_COLUMNS,
    "loan_file_audit": LOAN_FILE_AUDIT,
    "check_rollup": CHECK_ROLLUP,
    "size_checks": SIZE_CHECKS,
    "underserved_markets": UNDERSERVED_MARKETS,
    "bls_year_window": BLS_YEAR_WINDOW,
    "series_value_quality": SERIES_VALUE_QUALITY,
    "catalog_landing_drift": CATALOG_LANDING_DRIFT,
    "incremental_series_load": INCREMENTAL_SERIES_LOAD,
    "series_latest_values": SERIES_LATEST_VALUES,
    "dq_run_summary": DQ_RUN_SUMMARY,
    "dq_all_sources": DQ_ALL_SOURCES,
    "dq_failure_streaks": DQ_FAILURE_STREAKS,
    "macro_monthly_panel": MACRO_MONTHLY_PANEL,
    "lending_by_regime": LENDING_BY_REGIME,
    "rate_volume_correlation": RATE_VOLUME_CORRELATION,
    "series_observation_gaps": SERIES_OBSERVATION_GAPS,
    "loan_quarantine": LOAN_QUARANTINE,
    "weekly_formation_refresh": WEEKLY_FORMATION_REFRESH,
    "incremental_loan_load": INCREMENTAL_LOAN_LOAD,
    "quarterly_loan_refresh": QUARTERLY_LOAN_REFRESH,
    "streaming_file_audit": STREAMING_FILE_AUDIT,
    "streaming_series_latest": STREAMING_SERIES_LATEST,
    "seasonally_adjusted_formation": SEASONALLY_ADJUSTED_FORMATION,
    "loan_payoff_curves": LOAN_PAYOFF_CURVES,
    "loan_status_history": LOAN_STATUS_HISTORY,
    "overdue_snapshots": OVERDUE_SNAPSHOTS,
    "loan_outcome_incidence": LOAN_OUTCOME_INCIDENCE,
    "loan_features_at_approval": LOAN_FEATURES_AT_APPROVAL,
    "funding_cube": FUNDING_CUBE,
    "peer_counties": PEER_COUNTIES,
    "completed_formation_counts": COMPLETED_FORMATION_COUNTS,
}
