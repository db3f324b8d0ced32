"""Reference SQL (DuckDB dialect) for the file validation jobs, used by tests."""

from pricewise.plans.bars_sql import LISTED_CTE, NEWEST_BARS_CTE

_TICKER = r"regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '')"
_DATE = (r"CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         r"THEN CAST(try_strptime(trim(date), '%Y-%m-%d') AS DATE) END")
_BLANK = ("(date = '' AND open IS NULL AND high IS NULL AND low IS NULL AND close IS NULL "
          "AND volume IS NULL AND adj_close IS NULL)")


def _num(c: str) -> str:
    return f"CASE WHEN isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _whole(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"


# Per-file validation profile.
PRICE_FILE_SUMMARY_SQL = f"""
WITH l AS (
  SELECT *, {_DATE} AS d, line_no >= 1 AND {_BLANK} AS is_blank, line_no >= 1 AND NOT {_BLANK} AS is_data
  FROM price_lines
), firsts AS (
  SELECT file_path, d, min(line_no) AS line_no FROM l WHERE is_data AND d IS NOT NULL GROUP BY file_path, d
), steps AS (
  SELECT file_path, d, lag(d) OVER (PARTITION BY file_path ORDER BY line_no) AS p FROM firsts
), ord AS (
  SELECT file_path, count(*) AS n_dates, count(*) FILTER (WHERE d > p) AS n_up,
         count(*) FILTER (WHERE d < p) AS n_down FROM steps GROUP BY file_path
), reps AS (
  SELECT file_path, count(*) AS n_distinct FROM (
    SELECT DISTINCT file_path, date, open, high, low, close, volume, adj_close FROM l WHERE is_data)
  GROUP BY file_path
)
SELECT l.file_path, {_TICKER.replace('file_path', 'l.file_path')} AS ticker, max(file_mtime) AS file_mtime,
       count(*) AS n_lines, count(*) FILTER (WHERE is_blank) AS n_blank,
       count(*) FILTER (WHERE is_data) AS n_data,
       count(*) FILTER (WHERE is_data) - coalesce(any_value(r.n_distinct), 0) AS n_repeat,
       count(*) FILTER (WHERE is_data AND d IS NULL) AS n_bad_date,
       min(d) FILTER (WHERE is_data) AS first_date, max(d) FILTER (WHERE is_data) AS last_date,
       CASE WHEN coalesce(any_value(o.n_dates), 0) < 2 THEN NULL
            WHEN any_value(o.n_up) = 0 THEN 'desc' WHEN any_value(o.n_down) = 0 THEN 'asc'
            ELSE 'mixed' END AS sort_order
FROM l LEFT JOIN ord o USING (file_path) LEFT JOIN reps r USING (file_path)
GROUP BY l.file_path
"""

# Dates on two or more different lines of one file.
CONFLICTING_BARS_SQL = f"""
WITH l AS (SELECT *, {_DATE} AS d FROM price_lines WHERE line_no >= 1)
SELECT file_path, d AS date, count(*) AS n_lines,
       count(DISTINCT (date, open, high, low, close, volume, adj_close)) AS n_versions,
       list_sort(list_distinct(list(close) FILTER (WHERE close IS NOT NULL))) AS closes
FROM l WHERE d IS NOT NULL GROUP BY file_path, d
HAVING count(DISTINCT (date, open, high, low, close, volume, adj_close)) >= 2
"""

# Lines of the newest files that cannot become clean bars, with the first reason.
QUARANTINED_LINES_SQL = NEWEST_BARS_CTE + f"""
, conf AS (
  SELECT file_path, d FROM uniq WHERE d IS NOT NULL GROUP BY file_path, d HAVING count(*) > 1
)
SELECT * FROM (
  SELECT x.file_path, x.line_no,
         CASE WHEN x.d IS NULL THEN 'bad_date'
              WHEN c.d IS NOT NULL THEN 'conflict'
              WHEN {_num('x.open')} IS NULL OR {_num('x.high')} IS NULL OR {_num('x.low')} IS NULL
                   OR {_num('x.close')} IS NULL THEN 'bad_price'
              WHEN {_whole('x.volume')} IS NULL THEN 'bad_volume' END AS reason,
         x.date
  FROM data x LEFT JOIN conf c ON c.file_path = x.file_path AND c.d = x.d)
WHERE reason IS NOT NULL
"""

# Field values that changed between each file and the next newer file of its ticker.
SNAPSHOT_RESTATEMENTS_SQL = f"""
WITH files AS (
  SELECT file_path, max(file_mtime) AS m, {_TICKER} AS ticker FROM price_lines GROUP BY file_path
), pairs AS (
  SELECT ticker, file_path AS old_file,
         lead(file_path) OVER (PARTITION BY ticker ORDER BY m, file_path) AS new_file FROM files
), u AS (
  SELECT DISTINCT file_path, {_DATE} AS d, date, open, high, low, close, volume, adj_close
  FROM price_lines WHERE line_no >= 1 AND NOT {_BLANK}
), clean AS (
  SELECT * FROM u WHERE d IS NOT NULL AND (file_path, d) IN (
    SELECT (file_path, d) FROM u WHERE d IS NOT NULL GROUP BY file_path, d HAVING count(*) = 1)
), j AS (
  SELECT p.ticker, o.d, p.old_file, p.new_file, o.open AS oo, n.open AS no_, o.high AS oh, n.high AS nh,
         o.low AS ol, n.low AS nl, o.close AS oc, n.close AS nc, o.volume AS ov, n.volume AS nv,
         o.adj_close AS oa, n.adj_close AS na
  FROM pairs p JOIN clean o ON o.file_path = p.old_file JOIN clean n ON n.file_path = p.new_file AND n.d = o.d
), f AS (
  SELECT ticker, d, old_file, new_file, 'open' AS field, trim(oo) AS old_value, trim(no_) AS new_value FROM j
  UNION ALL SELECT ticker, d, old_file, new_file, 'high', trim(oh), trim(nh) FROM j
  UNION ALL SELECT ticker, d, old_file, new_file, 'low', trim(ol), trim(nl) FROM j
  UNION ALL SELECT ticker, d, old_file, new_file, 'close', trim(oc), trim(nc) FROM j
  UNION ALL SELECT ticker, d, old_file, new_file, 'volume', trim(ov), trim(nv) FROM j
  UNION ALL SELECT ticker, d, old_file, new_file, 'adj_close', trim(oa), trim(na) FROM j
)
SELECT ticker, d AS date, field, old_file, new_file, old_value, new_value FROM f
WHERE old_value IS DISTINCT FROM new_value
"""

# One bar table merged over all files; the newest file holding a date wins.
BARS_UPSERT_SQL = f"""
WITH files AS (SELECT file_path, max(file_mtime) AS m FROM price_lines GROUP BY file_path),
u AS (
  SELECT DISTINCT file_path, {_DATE} AS d, date, open, high, low, close, volume, adj_close
  FROM price_lines WHERE line_no >= 1 AND NOT {_BLANK}
), per_file AS (
  SELECT u.file_path, {_TICKER.replace('file_path', 'u.file_path')} AS ticker, u.d, f.m,
         count(*) OVER (PARTITION BY u.file_path, u.d) AS n_versions,
         u.open, u.high, u.low, u.close, u.volume, u.adj_close
  FROM u JOIN files f USING (file_path) WHERE u.d IS NOT NULL
), ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY ticker, d ORDER BY m DESC, file_path DESC) AS k FROM per_file
)
SELECT ticker, d AS date, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('close')} AS close, {_whole('volume')} AS volume, {_num('adj_close')} AS adj_close,
       file_path AS source_file
FROM ranked WHERE k = 1 AND n_versions = 1
"""

# Distinct universe symbols, lines naming each, and whether a file has that name.
UNIVERSE_TICKERS_SQL = f"""
WITH named AS (
  SELECT split_part(line, ',', 1) AS ticker, count(*) AS n_lines FROM ticker_lists
  WHERE starts_with(list_path, 'lists/universe_') AND split_part(line, ',', 1) <> '' GROUP BY 1
), f AS (SELECT DISTINCT {_TICKER} AS ticker FROM price_lines)
SELECT n.ticker, n.n_lines, f.ticker IS NOT NULL AS has_file FROM named n LEFT JOIN f USING (ticker)
"""

# Listed tickers the similarity or regression job cannot use, with the first reason.
TICKER_REJECTIONS_SQL = NEWEST_BARS_CTE + LISTED_CTE + f"""
, sim AS (
  SELECT ticker, count(*) FILTER (WHERE rn <= 91 AND close IS NULL) AS bad,
         max(CASE WHEN rn = 91 THEN close END) AS base FROM bars GROUP BY ticker
), reg AS (
  SELECT ticker, count(*) FILTER (WHERE rn BETWEEN 2 AND 181 AND (open IS NULL OR close IS NULL)) AS bad
  FROM bars GROUP BY ticker
), st AS (
  SELECT l.ticker, l.ticker IN (SELECT {_TICKER} FROM price_lines) AS present,
         p.n_bad_date = 0 AND p.n_conflicts = 0 AS ok, coalesce(p.n_bars, 0) AS n_bars, s.bad AS sbad, s.base, r.bad AS rbad
  FROM listed l LEFT JOIN newest_profile p USING (ticker) LEFT JOIN sim s USING (ticker)
  LEFT JOIN reg r USING (ticker)
), reasons AS (
  SELECT ticker, 'similarity' AS job,
         CASE WHEN NOT present THEN 'missing' WHEN NOT ok THEN 'bad_date' WHEN n_bars < 91 THEN 'short_history'
              WHEN sbad > 0 THEN 'bad_price' WHEN base = 0 THEN 'zero_base' END AS reason FROM st
  UNION ALL
  SELECT ticker, 'regression',
         CASE WHEN NOT present THEN 'missing' WHEN NOT ok THEN 'bad_date' WHEN n_bars < 181 THEN 'short_history'
              WHEN rbad > 0 THEN 'bad_price' END FROM st
)
SELECT ticker, job, reason FROM reasons WHERE reason IS NOT NULL
"""


def calendar_gaps_sql(min_share: float = 0.5) -> str:
    """Trading days each ticker lacks against the calendar implied by all tickers."""
    return NEWEST_BARS_CTE + f"""
, spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars FROM bars GROUP BY ticker)
, dates AS (SELECT DISTINCT date FROM bars)
, cal AS (
  SELECT d.date,
         (SELECT count(*) FROM bars b WHERE b.date = d.date) AS n_present,
         (SELECT count(*) FROM spans s WHERE s.first_date <= d.date AND s.last_date >= d.date) AS n_active
  FROM dates d
), trading AS (SELECT date FROM cal WHERE n_present > 0 AND n_present >= {min_share} * n_active)
SELECT s.ticker, s.first_date, s.last_date, s.n_bars,
       (SELECT count(*) FROM trading t WHERE t.date BETWEEN s.first_date AND s.last_date) AS n_trading_days,
       (SELECT count(*) FROM trading t WHERE t.date BETWEEN s.first_date AND s.last_date)
         - (SELECT count(*) FROM bars b WHERE b.ticker = s.ticker AND b.date IN (SELECT date FROM trading)) AS n_missing,
       (SELECT count(*) FROM bars b WHERE b.ticker = s.ticker AND b.date NOT IN (SELECT date FROM trading)) AS n_off_calendar
FROM spans s
"""
