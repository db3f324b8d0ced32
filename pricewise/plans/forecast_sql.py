"""Reference SQL (DuckDB dialect) for the linear regression jobs, used by tests."""

from pricewise.plans.bars_sql import NEWEST_BARS_CTE


def samples_cte(period: int = 90, training: int = 90, feature: str = "close", lag: int = 0) -> str:
    """CTE ``smp(ticker, rn, date, split, label, x)`` over usable tickers."""
    depth = period + training + 1
    return NEWEST_BARS_CTE + f"""
, reg_ok AS (
  SELECT ticker FROM bars WHERE rn <= {depth} GROUP BY ticker
  HAVING max(n_bars) >= {depth}
     AND count(*) FILTER (WHERE rn BETWEEN 2 AND {depth} AND (open IS NULL OR close IS NULL)) = 0
), rb AS (
  SELECT b.*, lead({feature}, {lag}) OVER (PARTITION BY b.ticker ORDER BY b.rn) AS x
  FROM bars b JOIN reg_ok USING (ticker) WHERE b.rn <= {depth}
), smp AS (
  SELECT ticker, CAST(rn AS INTEGER) AS rn, date,
         CASE WHEN rn BETWEEN {period + 2} AND {period + training} THEN 'train' ELSE 'score' END AS split,
         (open + close) / 2 AS label, x
  FROM rb WHERE rn BETWEEN {period + 2} AND {period + training} OR rn BETWEEN 2 AND {period}
), fit AS (
  SELECT ticker, CASE WHEN sum(x * x) <> 0 THEN sum(x * label) / sum(x * x) END AS slope
  FROM smp WHERE split = 'train' GROUP BY ticker
)"""


# Training and scoring samples: mid-price label and same-bar close feature.
TRAINING_SAMPLES_SQL = samples_cte() + """
SELECT ticker, rn, date, split, label, [x] AS features FROM smp
"""

# No-intercept slope of mid price on close, its training RMSE and row count.
LINEAR_FITS_SQL = samples_cte() + """
SELECT s.ticker, f.slope, sqrt(avg((s.label - f.slope * s.x) ^ 2)) AS rmse, count(*) AS n
FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'train' GROUP BY s.ticker, f.slope
"""


def linear_forecast_sql(period: int = 90, training: int = 90, feature: str = "close", lag: int = 0,
                        with_error: bool = True) -> str:
    """Scoring rows of the linear forecast."""
    err = ", f.slope * s.x - s.label AS error" if with_error else ""
    return samples_cte(period, training, feature, lag) + f"""
SELECT s.ticker, s.rn, s.date, s.label AS trueprice, f.slope * s.x AS predictprice{err}
FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'score'
"""


# Out-of-sample error of the linear forecast beside the training RMSE.
HOLDOUT_ERROR_SQL = samples_cte() + """
, sc AS (
  SELECT s.ticker, f.slope * s.x - s.label AS e FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'score'
), tr AS (
  SELECT s.ticker, sqrt(avg((s.label - f.slope * s.x) ^ 2)) AS train_rmse
  FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'train' GROUP BY s.ticker
)
SELECT sc.ticker, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS bias,
       any_value(tr.train_rmse) AS train_rmse
FROM sc JOIN tr USING (ticker) GROUP BY sc.ticker
"""


def backtest_monthly_sql(origins: list[str], period: int = 90, training: int = 90) -> str:
    """The linear fit and its errors as of each origin date (ISO strings)."""
    depth = period + training + 1
    values = ", ".join(f"(DATE '{o}')" for o in origins)
    return NEWEST_BARS_CTE + f"""
, origins(origin) AS (VALUES {values})
, as_of_bars AS (
  SELECT b.ticker, o.origin, b.open, b.close,
         row_number() OVER (PARTITION BY b.ticker, o.origin ORDER BY b.date DESC) AS r,
         count(*) OVER (PARTITION BY b.ticker, o.origin) AS n
  FROM bars b JOIN origins o ON b.date <= o.origin
), ok AS (
  SELECT ticker, origin FROM as_of_bars WHERE r <= {depth} GROUP BY ticker, origin
  HAVING max(n) >= {depth}
     AND count(*) FILTER (WHERE r BETWEEN 2 AND {depth} AND (open IS NULL OR close IS NULL)) = 0
), w AS (
  SELECT a.* FROM as_of_bars a JOIN ok USING (ticker, origin) WHERE a.r BETWEEN 2 AND {depth - 1}
), fit AS (
  SELECT ticker, origin, sum(close * (open + close) / 2) FILTER (WHERE r BETWEEN {period + 2} AND {period + training})
           / sum(close * close) FILTER (WHERE r BETWEEN {period + 2} AND {period + training}) AS slope
  FROM w GROUP BY ticker, origin
)
SELECT w.ticker, w.origin, f.slope,
       sqrt(avg((f.slope * close - (open + close) / 2) ^ 2) FILTER (WHERE r BETWEEN {period + 2} AND {period + training})) AS train_rmse,
       sqrt(avg((f.slope * close - (open + close) / 2) ^ 2) FILTER (WHERE r BETWEEN 2 AND {period})) AS score_rmse
FROM w JOIN fit f USING (ticker, origin) GROUP BY w.ticker, w.origin, f.slope
"""


# Linear forecast rows as written to per-ticker files and read back.
PER_TICKER_FORECAST_FILES_SQL = samples_cte() + """
SELECT s.ticker, CAST(91 - s.rn AS INTEGER) AS line_no, s.date, s.label AS trueprice, f.slope * s.x AS predictprice
FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'score'
"""


# The refreshed forecast table: linear forecast rows with the newest file they came from.
INCREMENTAL_REFRESH_SQL = samples_cte() + """
SELECT s.ticker, s.rn, s.date, s.label AS trueprice, f.slope * s.x AS predictprice, n.file_path AS source_file
FROM smp s JOIN fit f USING (ticker) JOIN newest n USING (ticker) WHERE s.split = 'score'
"""


# Linear forecast on open and close without intercept (normal equations, minimum norm if singular).
TWO_FEATURES_SQL = samples_cte(feature="open") + """
, g AS (
  SELECT ticker, sum(o * o) AS saa, sum(o * c) AS sab, sum(c * c) AS sbb, sum(o * label) AS say,
         sum(c * label) AS sby
  FROM (SELECT s.ticker, s.label, s.x AS o, b.close AS c FROM smp s JOIN bars b ON b.ticker = s.ticker AND b.rn = s.rn
        WHERE s.split = 'train') GROUP BY ticker
), w AS (
  SELECT ticker,
         CASE WHEN saa * sbb - sab * sab > 1e-12 * saa * sbb THEN (sbb * say - sab * sby) / (saa * sbb - sab * sab)
              ELSE coalesce((saa * say + sab * sby) / nullif((saa + sbb) ^ 2, 0), 0) END AS a,
         CASE WHEN saa * sbb - sab * sab > 1e-12 * saa * sbb THEN (saa * sby - sab * say) / (saa * sbb - sab * sab)
              ELSE coalesce((sab * say + sbb * sby) / nullif((saa + sbb) ^ 2, 0), 0) END AS b
  FROM g
)
SELECT s.ticker, s.rn, s.date, w.a AS weight_open, w.b AS weight_close, s.label AS trueprice,
       w.a * s.x + w.b * b.close AS predictprice
FROM smp s JOIN w USING (ticker) JOIN bars b ON b.ticker = s.ticker AND b.rn = s.rn WHERE s.split = 'score'
"""

# This run's linear forecast beside the indexed documents for the same ticker and date.
INDEX_DRIFT_SQL = samples_cte() + r"""
, fc AS (SELECT s.ticker, s.date, s.label AS trueprice, f.slope * s.x AS predictprice
         FROM smp s JOIN fit f USING (ticker) WHERE s.split = 'score')
, old AS (
  SELECT * FROM (
    SELECT regexp_replace(doc_type, '\.csv$', '') AS ticker, CAST(try_strptime(source.date, '%Y-%m-%d') AS DATE) AS date,
           source, row_number() OVER (PARTITION BY regexp_replace(doc_type, '\.csv$', ''),
             CAST(try_strptime(source.date, '%Y-%m-%d') AS DATE) ORDER BY doc_id DESC) AS k
    FROM forecast_docs WHERE doc_index = 'predictmodels') WHERE k = 1 AND date IS NOT NULL
)
SELECT fc.ticker, fc.date, old.source.trueprice AS old_trueprice, fc.trueprice AS new_trueprice,
       old.source.predictprice AS old_predictprice, fc.predictprice AS new_predictprice,
       old.source.regressionmodel AS old_model, fc.trueprice - old.source.trueprice AS price_change
FROM fc JOIN old USING (ticker, date)
"""
