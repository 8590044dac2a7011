"""Plain SQL statements of the closed-form forecasting jobs in ``forecasting.py``, written for
DuckDB over the raw tables. The random forest and the pooled model have no SQL form."""

from __future__ import annotations

from parcelflow.plans.batch_sql import FACT_CTE, _with

SPLIT_CTE = (
    FACT_CTE
    + """,
gold AS (
  SELECT 'quarter' AS grain, CAST(date_trunc('quarter', booking_timestamp) AS DATE) AS period_start, service_tier,
         CAST(COALESCE(SUM(credit_liability), 0) AS DOUBLE) AS actual
  FROM fact WHERE service_tier IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'month', CAST(date_trunc('month', booking_timestamp) AS DATE), service_tier,
         CAST(COALESCE(SUM(credit_liability), 0) AS DOUBLE)
  FROM fact WHERE service_tier IS NOT NULL GROUP BY ALL
),
open_p AS (
  SELECT CAST(date_trunc('quarter', max(booking_timestamp)) AS DATE) AS oq,
         CAST(date_trunc('month', max(booking_timestamp)) AS DATE) AS om FROM fact
),
closed AS (
  SELECT g.* FROM gold g, open_p
  WHERE g.period_start <> CASE WHEN g.grain = 'quarter' THEN oq ELSE om END
),
pidx AS (
  SELECT grain, period_start, CAST(row_number() OVER (PARTITION BY grain ORDER BY period_start) - 1 AS INTEGER) AS seq
  FROM (SELECT DISTINCT grain, period_start FROM closed)
),
split AS (
  SELECT c.*, p.seq,
         CASE WHEN p.seq > m.max_seq - CASE WHEN c.grain = 'quarter' THEN 4 ELSE 12 END THEN 'test' ELSE 'train' END AS split,
         CASE WHEN c.grain = 'quarter' THEN quarter(c.period_start) ELSE month(c.period_start) END AS season
  FROM closed c JOIN pidx p USING (grain, period_start)
  JOIN (SELECT grain, max(seq) AS max_seq FROM pidx GROUP BY 1) m USING (grain)
),
naive AS (
  SELECT t.grain, t.service_tier, t.period_start, 'Naive Baseline' AS model, t.actual, r.actual AS prediction
  FROM split t LEFT JOIN split r
    ON r.split = 'train' AND r.grain = t.grain AND r.service_tier = t.service_tier
   AND r.period_start = CAST(t.period_start - INTERVAL 12 MONTH AS DATE)
  WHERE t.split = 'test'
),
tfit AS (
  SELECT grain, service_tier, regr_slope(actual, seq) AS b, regr_intercept(actual, seq) AS a, count(DISTINCT seq) AS n
  FROM split WHERE split = 'train' GROUP BY ALL
),
trend AS (
  SELECT t.grain, t.service_tier, t.period_start, 'Trend-Only Regression' AS model, t.actual,
         CASE WHEN f.n >= 2 THEN f.a + f.b * t.seq END AS prediction
  FROM split t LEFT JOIN tfit f USING (grain, service_tier) WHERE t.split = 'test'
),
sfit AS (
  SELECT grain, service_tier, season, avg(actual) AS my, avg(seq) AS mx,
         COALESCE(regr_sxy(actual, seq), 0) AS sxy, COALESCE(regr_sxx(actual, seq), 0) AS sxx
  FROM split WHERE split = 'train' GROUP BY ALL
),
slope AS (
  SELECT grain, service_tier, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM sfit GROUP BY ALL
),
strend AS (
  SELECT t.grain, t.service_tier, t.period_start, 'Trend + Seasonality Regression' AS model, t.actual,
         s.my + sl.b * (t.seq - s.mx) AS prediction
  FROM split t LEFT JOIN sfit s USING (grain, service_tier, season) LEFT JOIN slope sl USING (grain, service_tier)
  WHERE t.split = 'test'
),
results AS (
  SELECT *, CASE WHEN actual <> 0 AND prediction IS NOT NULL THEN abs(actual - prediction) / actual END AS ape
  FROM (SELECT * FROM naive UNION ALL SELECT * FROM trend UNION ALL SELECT * FROM strend)
)"""
)

PERIOD_INDEX_SQL = _with(SPLIT_CTE, "SELECT * FROM pidx")

HOLDOUT_SPLIT_SQL = _with(
    SPLIT_CTE, "SELECT grain, period_start, service_tier, actual AS total_credit_liability, seq, split FROM split"
)

SEASONAL_NAIVE_FORECAST_SQL = _with(SPLIT_CTE, "SELECT * FROM naive")
TREND_FORECAST_SQL = _with(SPLIT_CTE, "SELECT * FROM trend")
SEASONAL_TREND_FORECAST_SQL = _with(SPLIT_CTE, "SELECT * FROM strend")

FORECAST_MAPE_SQL = _with(
    SPLIT_CTE,
    """SELECT grain, model, avg(ape) AS mape, count(ape) AS scored, count(*) - count(ape) AS skipped
FROM results GROUP BY ALL""",
)

MONTHLY_TO_QUARTERLY_ERRORS_SQL = _with(
    SPLIT_CTE,
    """SELECT model, service_tier, quarter_start, actual, prediction,
       CASE WHEN actual <> 0 AND prediction IS NOT NULL THEN abs(actual - prediction) / actual END AS ape
FROM (
  SELECT model, service_tier, CAST(date_trunc('quarter', period_start) AS DATE) AS quarter_start,
         sum(actual) AS actual, sum(prediction) AS prediction
  FROM results WHERE grain = 'month' GROUP BY ALL)""",
)

RATE_LAG_FEATURES_SQL = _with(
    FACT_CTE,
    """, q AS (
  SELECT CAST(date_trunc('quarter', booking_timestamp) AS DATE) AS quarter_start, service_tier,
         CAST(COALESCE(SUM(credit_liability), 0) AS DECIMAL(22,3)) AS total_credit_liability,
         count(*) AS total_shipments, avg(CAST(fda AS DOUBLE)) AS fda,
         avg(CASE WHEN COALESCE(is_breached, false) THEN 1.0 ELSE 0.0 END) AS br,
         avg(CASE WHEN is_guaranteed THEN 1.0 ELSE 0.0 END) AS gr
  FROM fact WHERE service_tier IS NOT NULL GROUP BY ALL
)
SELECT quarter_start, service_tier, total_credit_liability, total_shipments,
       lag(fda) OVER w AS fda_rate_lag1, lag(br) OVER w AS breach_rate_lag1, lag(gr) OVER w AS guarantee_rate_lag1
FROM q
WHERE quarter_start <> (SELECT CAST(date_trunc('quarter', max(booking_timestamp)) AS DATE) FROM fact)
WINDOW w AS (PARTITION BY service_tier ORDER BY quarter_start)""",
).replace("\n, q AS", ",\nq AS")

FILL_MONTH_GAPS_SQL = _with(
    FACT_CTE,
    """, m AS (
  SELECT CAST(date_trunc('month', booking_timestamp) AS DATE) AS month_start, service_tier,
         CAST(COALESCE(SUM(credit_liability), 0) AS DOUBLE) AS v
  FROM fact WHERE service_tier IS NOT NULL GROUP BY ALL
),
cal AS (
  SELECT CAST(d AS DATE) AS month_start
  FROM (SELECT min(month_start) AS lo, max(month_start) AS hi FROM m), generate_series(lo, hi, INTERVAL 1 MONTH) AS g(d)
)
SELECT c.month_start, t.service_tier, COALESCE(m.v, 0.0) AS total_credit_liability, m.v IS NULL AS filled
FROM cal c CROSS JOIN (SELECT DISTINCT service_tier FROM m) t
LEFT JOIN m ON m.month_start = c.month_start AND m.service_tier = t.service_tier""",
).replace("\n, m AS", ",\nm AS")

SEASON_DUMMIES_SQL = _with(
    SPLIT_CTE,
    """SELECT grain, period_start, service_tier, CAST(season AS INTEGER) AS season,
       list_transform(range(1, CASE WHEN grain = 'quarter' THEN 5 ELSE 13 END),
                      lambda i: CAST(CASE WHEN i = season THEN 1 ELSE 0 END AS INTEGER)) AS dummies
FROM split""",
)

PERIOD_COVERAGE_SQL = _with(
    SPLIT_CTE,
    """SELECT grain, split, min(period_start) AS first_period, max(period_start) AS last_period,
       count(*) AS row_count, count(DISTINCT period_start) AS distinct_periods,
       list_sort(list_distinct(list(period_start))) AS periods
FROM split GROUP BY ALL""",
)

CREDIT_FEATURE_CORRELATION_SQL = (
    "WITH lags AS ("
    + RATE_LAG_FEATURES_SQL
    + """),
long AS (
  SELECT service_tier, CAST(total_credit_liability AS DOUBLE) AS y, 'fda_rate_lag1' AS feature, fda_rate_lag1 AS x FROM lags
  UNION ALL SELECT service_tier, CAST(total_credit_liability AS DOUBLE), 'breach_rate_lag1', breach_rate_lag1 FROM lags
  UNION ALL SELECT service_tier, CAST(total_credit_liability AS DOUBLE), 'guarantee_rate_lag1', guarantee_rate_lag1 FROM lags
  UNION ALL SELECT service_tier, CAST(total_credit_liability AS DOUBLE), 'total_shipments', CAST(total_shipments AS DOUBLE) FROM lags
)
SELECT service_tier, feature, regr_count(y, x) AS pairs,
       CASE WHEN regr_count(y, x) >= 2 AND regr_sxx(y, x) > 0 AND regr_syy(y, x) > 0
            THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END AS correlation
FROM long GROUP BY ALL
"""
)

FORECAST_NEXT_PERIOD_SQL = _with(
    SPLIT_CTE,
    """, hist AS (SELECT * FROM closed JOIN pidx USING (grain, period_start) WHERE grain = 'quarter'),
last AS (SELECT max(period_start) AS lp, max(seq) AS ls FROM hist),
ahead AS (
  SELECT t.service_tier, CAST(last.lp + INTERVAL (3 * s) MONTH AS DATE) AS quarter_start, CAST(last.ls + s AS INTEGER) AS seq,
         quarter(CAST(last.lp + INTERVAL (3 * s) MONTH AS DATE)) AS season
  FROM (SELECT DISTINCT service_tier FROM hist) t, last, range(1, 5) AS r(s)
),
tf AS (SELECT service_tier, regr_slope(actual, seq) AS b, regr_intercept(actual, seq) AS a, count(DISTINCT seq) AS n FROM hist GROUP BY 1),
sf AS (
  SELECT service_tier, quarter(period_start) AS season, avg(actual) AS my, avg(seq) AS mx,
         COALESCE(regr_sxy(actual, seq), 0) AS sxy, COALESCE(regr_sxx(actual, seq), 0) AS sxx
  FROM hist GROUP BY ALL
),
sl AS (SELECT service_tier, CASE WHEN sum(sxx) <> 0 THEN sum(sxy) / sum(sxx) END AS b FROM sf GROUP BY 1)
SELECT 'Trend-Only Regression' AS model, a.service_tier, a.quarter_start, a.seq,
       CASE WHEN tf.n >= 2 THEN tf.a + tf.b * a.seq END AS prediction
FROM ahead a LEFT JOIN tf USING (service_tier)
UNION ALL
SELECT 'Trend + Seasonality Regression', a.service_tier, a.quarter_start, a.seq, sf.my + sl.b * (a.seq - sf.mx)
FROM ahead a LEFT JOIN sf USING (service_tier, season) LEFT JOIN sl USING (service_tier)""",
).replace("\n, hist AS", ",\nhist AS")

CREDIT_FORECAST_BY_REGION_TIER_SQL = _with(
    FACT_CTE,
    """, s AS (
  SELECT CAST(date_trunc('month', booking_timestamp) AS DATE) AS month_start, region, service_tier,
         CAST(COALESCE(SUM(credit_liability), 0) AS DOUBLE) AS actual
  FROM fact WHERE region IS NOT NULL AND service_tier IS NOT NULL GROUP BY ALL
),
c AS (SELECT * FROM s WHERE month_start <> (SELECT CAST(date_trunc('month', max(booking_timestamp)) AS DATE) FROM fact)),
p AS (SELECT month_start, CAST(row_number() OVER (ORDER BY month_start) - 1 AS INTEGER) AS seq FROM (SELECT DISTINCT month_start FROM c)),
sp AS (SELECT c.*, p.seq, p.seq > (SELECT max(seq) FROM p) - 12 AS is_test FROM c JOIN p USING (month_start)),
f AS (
  SELECT region, service_tier, regr_slope(actual, seq) AS b, regr_intercept(actual, seq) AS a, count(DISTINCT seq) AS n
  FROM sp WHERE NOT is_test GROUP BY ALL
)
SELECT t.region, t.service_tier, t.month_start, t.actual, CASE WHEN f.n >= 2 THEN f.a + f.b * t.seq END AS prediction
FROM sp t LEFT JOIN f USING (region, service_tier) WHERE t.is_test""",
).replace("\n, s AS", ",\ns AS")

PACK_SERIES_SQL = (
    "WITH dense AS ("
    + FILL_MONTH_GAPS_SQL
    + """)
SELECT service_tier, min(month_start) AS start, list(total_credit_liability ORDER BY month_start) AS target,
       [CAST(dense_rank() OVER (ORDER BY service_tier) - 1 AS INTEGER)] AS cat
FROM dense GROUP BY service_tier
"""
)

FORECAST_SERIES_EXPORT_SQL = (
    "WITH packed AS ("
    + PACK_SERIES_SQL
    + """)
SELECT 'test' AS split, service_tier, start, target, cat FROM packed
UNION ALL
SELECT 'train', service_tier, start, target[1:greatest(len(target) - 12, 0)], cat FROM packed
"""
)
