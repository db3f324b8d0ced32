"""Reference SQL (DuckDB dialect) for the bar builder, used by tests to check the Spark jobs.

``NEWEST_BARS_CTE`` is a chain of common table expressions over the
``price_lines`` view ending in ``bars(ticker, file_path, date, rn, open,
high, low, close, volume, adj_close, n_bars)``: the typed, recency-ranked
bars of every ticker whose newest file has valid, non-conflicting dates.
``NEWEST_PROFILE`` (inside the same chain) keeps every newest file with its
date checks.  Query constants append a final SELECT to the chain.
"""

NEWEST_BARS_CTE = r"""
WITH files AS (
  SELECT file_path, max(file_mtime) AS file_mtime,
         regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS ticker
  FROM price_lines GROUP BY file_path
), newest AS (
  SELECT ticker, file_path, file_mtime FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY file_mtime DESC, file_path DESC) AS k
    FROM files) WHERE k = 1
), data AS (
  SELECT n.ticker, l.file_path, l.line_no, l.date, l.open, l.high, l.low, l.close, l.volume, l.adj_close,
         CASE WHEN regexp_full_match(trim(l.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(trim(l.date), '%Y-%m-%d') AS DATE) END AS d
  FROM price_lines l JOIN newest n USING (file_path)
  WHERE l.line_no >= 1
    AND NOT (l.date = '' AND l.open IS NULL AND l.high IS NULL AND l.low IS NULL
             AND l.close IS NULL AND l.volume IS NULL AND l.adj_close IS NULL)
), uniq AS (
  SELECT DISTINCT ticker, file_path, d, date, open, high, low, close, volume, adj_close FROM data
), conflicts AS (
  SELECT ticker, d FROM uniq WHERE d IS NOT NULL GROUP BY ticker, d HAVING count(*) > 1
), newest_profile AS (
  SELECT u.ticker, u.file_path,
         count(*) FILTER (WHERE d IS NULL) AS n_bad_date,
         (SELECT count(*) FROM conflicts c WHERE c.ticker = u.ticker) AS n_conflicts,
         count(DISTINCT d) AS n_bars
  FROM uniq u GROUP BY u.ticker, u.file_path
), good AS (
  SELECT ticker, n_bars FROM newest_profile WHERE n_bad_date = 0 AND n_conflicts = 0
), bars AS (
  SELECT u.ticker, u.file_path, u.d AS date,
         row_number() OVER (PARTITION BY u.ticker ORDER BY u.d DESC) AS rn,
         CASE WHEN isfinite(TRY_CAST(trim(open) AS DOUBLE)) THEN TRY_CAST(trim(open) AS DOUBLE) END AS open,
         CASE WHEN isfinite(TRY_CAST(trim(high) AS DOUBLE)) THEN TRY_CAST(trim(high) AS DOUBLE) END AS high,
         CASE WHEN isfinite(TRY_CAST(trim(low) AS DOUBLE)) THEN TRY_CAST(trim(low) AS DOUBLE) END AS low,
         CASE WHEN isfinite(TRY_CAST(trim(close) AS DOUBLE)) THEN TRY_CAST(trim(close) AS DOUBLE) END AS close,
         CASE WHEN regexp_full_match(trim(volume), '[+-]?[0-9]+') THEN TRY_CAST(trim(volume) AS BIGINT) END AS volume,
         CASE WHEN isfinite(TRY_CAST(trim(adj_close) AS DOUBLE)) THEN TRY_CAST(trim(adj_close) AS DOUBLE) END AS adj_close,
         g.n_bars
  FROM uniq u JOIN good g USING (ticker) WHERE u.d IS NOT NULL
)"""

# Typed daily bars of every ticker's newest usable file, numbered by recency.
PRICE_BARS_SQL = NEWEST_BARS_CTE + """
SELECT ticker, date, CAST(rn AS INTEGER) AS rn, open, high, low, close, volume, adj_close FROM bars
"""

# Listed universe symbols (text before the first comma, unchanged, non-empty).
LISTED_CTE = r"""
, listed AS (
  SELECT DISTINCT split_part(line, ',', 1) AS ticker FROM ticker_lists
  WHERE starts_with(list_path, 'lists/universe_') AND split_part(line, ',', 1) <> ''
)"""


def curves_cte(length: int = 90) -> str:
    """CTE ``curves(ticker, rn, date, close, ratio, ratio_norm, base_close, mean_close)``."""
    base = length + 1
    return NEWEST_BARS_CTE + f"""
, chk AS (
  SELECT ticker, max(CASE WHEN rn = {base} THEN close END) AS base_close,
         count(*) FILTER (WHERE close IS NULL) AS n_bad, max(n_bars) AS n_bars
  FROM bars WHERE rn <= {base} GROUP BY ticker
), c0 AS (
  SELECT b.ticker, CAST(b.rn AS INTEGER) AS rn, b.date, b.close, c.base_close,
         b.close / c.base_close - 1.0 AS ratio
  FROM bars b JOIN chk c USING (ticker)
  WHERE c.n_bars >= {base} AND c.n_bad = 0 AND c.base_close <> 0 AND b.rn <= {length}
), curves AS (
  SELECT ticker, rn, date, close, ratio,
         CASE WHEN max(ratio) OVER w > min(ratio) OVER w
              THEN (ratio - min(ratio) OVER w) / (max(ratio) OVER w - min(ratio) OVER w) ELSE 0.0 END AS ratio_norm,
         base_close, avg(close) OVER w AS mean_close
  FROM c0 WINDOW w AS (PARTITION BY ticker)
)"""


# Last 90 cumulative returns of every usable ticker.
RETURN_CURVES_SQL = curves_cte(90) + """
SELECT ticker, rn, date, close, ratio, ratio_norm, base_close, mean_close FROM curves
"""


def similarity_report_sql(target: str = "QZX", length: int = 90) -> str:
    """The five similarity measures of listed candidates against ``target``."""
    t = target.replace("'", "''")
    return curves_cte(length) + LISTED_CTE + f"""
, tgt AS (SELECT rn, ratio AS t_ratio, ratio_norm AS t_norm, mean_close AS t_mean FROM curves WHERE ticker = '{t}')
, pairs AS (
  SELECT c.ticker, t.t_ratio - c.ratio AS d, t.t_norm - c.ratio_norm AS dn, c.mean_close, t.t_mean
  FROM curves c JOIN tgt t USING (rn)
  WHERE c.ticker <> '{t}' AND c.ticker IN (SELECT ticker FROM listed)
), report AS (
  SELECT '{t}' AS target, ticker, round(sum(d * d), 5) AS ssd, round(sum(dn * dn), 5) AS ssd_norm,
         round(var_samp(d), 5) AS diff_var, round(var_samp(dn), 5) AS diff_var_norm,
         abs(any_value(mean_close) - any_value(t_mean)) AS price_gap
  FROM pairs GROUP BY ticker
)"""


def recommend_sql(target: str = "QZX", length: int = 90, number: int = 6, limit: int = 10) -> str:
    """Two-stage recommendation for ``target``: ``target, rank, ticker, ssd, price_gap``."""
    return similarity_report_sql(target, length) + f"""
, short AS (
  SELECT * FROM (SELECT *, row_number() OVER (ORDER BY ssd, ticker) AS position FROM report)
  WHERE position <= {number}
)
SELECT target, CAST(rank AS INTEGER) AS rank, ticker, ssd, price_gap FROM (
  SELECT *, row_number() OVER (ORDER BY price_gap, ssd, ticker) AS rank FROM short)
WHERE rank <= {limit}
"""


def shortlist_sql(target: str = "QZX", number: int = 6) -> str:
    """The ``number`` lowest-ssd candidates for ``target`` with their position."""
    return similarity_report_sql(target) + f"""
SELECT target, CAST(position AS INTEGER) AS position, ticker, ssd, price_gap FROM (
  SELECT *, row_number() OVER (ORDER BY ssd, ticker) AS position FROM report)
WHERE position <= {number}
"""


def curve_alignment_sql(target: str = "QZX") -> str:
    """Side-by-side curves of the target and each ticker recommended for it."""
    t = target.replace("'", "''")
    return similarity_report_sql(target) + f"""
, short AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY ssd, ticker) AS p FROM report) WHERE p <= 6)
, side AS (SELECT rn, date AS target_date, ratio AS target_ratio, ratio_norm AS target_norm
          FROM curves WHERE ticker = '{t}')
SELECT '{t}' AS target, c.ticker, c.rn, g.target_date, c.date, g.target_ratio, c.ratio,
       g.target_ratio - c.ratio AS diff, g.target_norm, c.ratio_norm, g.target_norm - c.ratio_norm AS diff_norm
FROM curves c JOIN side g USING (rn) WHERE c.ticker IN (SELECT ticker FROM short)
"""
