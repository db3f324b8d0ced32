"""Reference SQL (DuckDB dialect) for the many-target and request jobs, used by tests."""

from pricewise.plans.bars_sql import LISTED_CTE, NEWEST_BARS_CTE, curves_cte

_PAIRS = curves_cte(90) + LISTED_CTE + """
, lc AS (SELECT * FROM curves WHERE ticker IN (SELECT ticker FROM listed))
"""


def _pair_report(targets: str, candidates: str) -> str:
    """CTE ``report`` of all (target, candidate) pairs; the two inputs are curve CTE names."""
    return f"""
, pairs AS (
  SELECT t.ticker AS target, c.ticker, t.ratio - c.ratio AS d, t.ratio_norm - c.ratio_norm AS dn,
         t.mean_close AS t_mean, c.mean_close AS c_mean
  FROM {targets} t JOIN {candidates} c ON t.rn = c.rn AND t.ticker <> c.ticker
), report AS (
  SELECT target, ticker, round(sum(d * d), 5) AS ssd, round(sum(dn * dn), 5) AS ssd_norm,
         round(var_samp(d), 5) AS diff_var, round(var_samp(dn), 5) AS diff_var_norm,
         abs(any_value(c_mean) - any_value(t_mean)) AS price_gap
  FROM pairs GROUP BY target, ticker
), recs AS (
  SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY price_gap, ssd, ticker) AS INTEGER) AS rank,
         ticker, ssd, price_gap
  FROM (SELECT *, row_number() OVER (PARTITION BY target ORDER BY ssd, ticker) AS position FROM report)
  WHERE position <= 6
)"""


# The five measures for every ordered pair of usable listed tickers.
ALL_PAIRS_SIMILARITY_SQL = _PAIRS + _pair_report("lc", "lc") + """
SELECT target, ticker, ssd, ssd_norm, diff_var, diff_var_norm, price_gap FROM report
"""

# The recommendation list of every usable listed ticker.
RECOMMEND_ALL_TARGETS_SQL = _PAIRS + _pair_report("lc", "lc") + """
SELECT target, rank, ticker, ssd, price_gap FROM recs
"""

_REQUESTED = """
, req AS (SELECT DISTINCT ON (request_id) * FROM rec_requests)
, counts AS (SELECT q, count(*) AS n_requests FROM req WHERE q IS NOT NULL GROUP BY q)
, tc AS (SELECT * FROM curves WHERE ticker IN (SELECT q FROM counts))
"""

# Recommendations for every distinct requested target, with its request count.
RECOMMEND_REQUESTS_SQL = _PAIRS + _REQUESTED + _pair_report("tc", "lc") + """
SELECT r.target, c.n_requests, r.rank, r.ticker, r.ssd, r.price_gap
FROM recs r JOIN counts c ON c.q = r.target
"""

# A reply for every distinct logged request.
RECOMMEND_WEB_JOB_SQL = _PAIRS + _REQUESTED + _pair_report("tc", "lc") + """
, replies AS (SELECT target, string_agg(ticker, '' ORDER BY rank) AS reply FROM recs GROUP BY target)
SELECT req.request_id, req.q AS target,
       CASE WHEN req.q IS NULL THEN 'no_q' WHEN req.q NOT IN (SELECT ticker FROM curves) THEN 'no_target'
            ELSE 'ok' END AS status,
       CASE WHEN req.q IS NULL THEN 'Error' WHEN req.q NOT IN (SELECT ticker FROM curves) THEN NULL
            ELSE coalesce(r.reply, '') END AS reply
FROM req LEFT JOIN replies r ON r.target = req.q
"""

# The saved recommendation files read back: one row per target and line.
RECOMMENDATION_FILES_SQL = _PAIRS + _REQUESTED + _pair_report("tc", "lc") + """
SELECT target, rank AS line_no, ticker FROM recs
"""

# Distinct requests with the target classified and late lines flagged.
CLEAN_REQUESTS_SQL = r"""
WITH req AS (SELECT DISTINCT ON (request_id) * FROM rec_requests),
f AS (SELECT DISTINCT regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') AS ticker
      FROM price_lines)
SELECT request_id, requested_at, logged_at, q AS target,
       CASE WHEN q IS NULL THEN 'no_q' WHEN q = '' THEN 'empty'
            WHEN q IN (SELECT ticker FROM f) THEN 'ticker'
            WHEN upper(regexp_replace(q, '^\s+|\s+$', '', 'g')) IN (SELECT ticker FROM f) THEN 'case_or_space'
            ELSE 'unknown' END AS kind,
       epoch_us(logged_at) - epoch_us(requested_at) > 3600000000 AS late,
       session_id
FROM req
"""


def shared_calendar_sql(target: str = "QZX") -> str:
    """Shared dates between the target's and each listed candidate's last 90 bars."""
    t = target.replace("'", "''")
    return curves_cte(90) + LISTED_CTE + f"""
, tgt AS (SELECT rn, date AS t_date FROM curves WHERE ticker = '{t}')
SELECT '{t}' AS target, c.ticker,
       CAST(count(*) FILTER (WHERE c.date IN (SELECT t_date FROM tgt)) AS INTEGER) AS shared_dates,
       CAST(count(*) FILTER (WHERE c.date = g.t_date) AS INTEGER) AS same_position,
       CAST(max(CASE WHEN c.rn = 90 THEN c.date END) - max(CASE WHEN c.rn = 90 THEN g.t_date END) AS INTEGER)
         AS start_gap_days
FROM curves c JOIN tgt g USING (rn)
WHERE c.ticker <> '{t}' AND c.ticker IN (SELECT ticker FROM listed)
GROUP BY c.ticker
"""


# Each request's recommendation from the bars dated before its (UTC) day.
POINT_IN_TIME_SQL = curves_cte(90).split("\n, chk AS (")[0] + LISTED_CTE + """
, req AS (SELECT DISTINCT ON (request_id) request_id, q, CAST(requested_at AS DATE) AS as_of
          FROM rec_requests WHERE q IS NOT NULL)
, days AS (SELECT DISTINCT as_of AS day FROM req)
, asof_rows AS (
  SELECT b.ticker, d.day, b.close, row_number() OVER (PARTITION BY b.ticker, d.day ORDER BY b.date DESC) AS r
  FROM bars b JOIN days d ON b.date < d.day
), base AS (
  SELECT ticker, day, max(CASE WHEN r = 91 THEN close END) AS base FROM asof_rows WHERE r <= 91
  GROUP BY ticker, day HAVING count(*) = 91 AND count(close) = 91 AND max(CASE WHEN r = 91 THEN close END) <> 0
), cur AS (
  SELECT a.ticker, a.day, a.r AS rn, a.close / b.base - 1 AS ratio,
         avg(a.close) OVER (PARTITION BY a.ticker, a.day) AS mean_close
  FROM asof_rows a JOIN base b USING (ticker, day) WHERE a.r <= 90
), tg AS (SELECT DISTINCT q AS ticker, as_of AS day FROM req)
, rep AS (
  SELECT t.ticker AS target, t.day, c.ticker, round(sum((t.ratio - c.ratio) ^ 2), 5) AS ssd,
         abs(any_value(c.mean_close) - any_value(t.mean_close)) AS price_gap
  FROM cur t JOIN tg USING (ticker, day) JOIN cur c ON c.day = t.day AND c.rn = t.rn AND c.ticker <> t.ticker
  WHERE c.ticker IN (SELECT ticker FROM listed) GROUP BY t.ticker, t.day, c.ticker
), recs AS (
  SELECT target, day, CAST(row_number() OVER (PARTITION BY target, day ORDER BY price_gap, ssd, ticker) AS INTEGER)
         AS rank, ticker, ssd, price_gap
  FROM (SELECT *, row_number() OVER (PARTITION BY target, day ORDER BY ssd, ticker) AS p FROM rep) WHERE p <= 6
)
SELECT req.request_id, req.as_of, req.q AS target, r.rank, r.ticker, r.ssd, r.price_gap
FROM req JOIN recs r ON r.target = req.q AND r.day = req.as_of
"""


def calendar_aligned_sql(target: str = "QZX") -> str:
    """The similarity measures of one target with curves paired by date, beside those paired by rank."""
    t = target.replace("'", "''")

    def measures(prefix: str, by: str) -> str:
        return f"""
SELECT c.ticker, CAST(count(*) AS INTEGER) AS {prefix}n, round(sum((t.ratio - c.ratio) ^ 2), 5) AS {prefix}ssd,
       round(sum((t.ratio_norm - c.ratio_norm) ^ 2), 5) AS {prefix}ssd_norm,
       round(var_samp(t.ratio - c.ratio), 5) AS {prefix}diff_var,
       round(var_samp(t.ratio_norm - c.ratio_norm), 5) AS {prefix}diff_var_norm,
       abs(any_value(c.mean_close) - any_value(t.mean_close)) AS {prefix}price_gap
FROM curves c JOIN tgt t USING ({by}) WHERE c.ticker <> '{t}' AND c.ticker IN (SELECT ticker FROM listed)
GROUP BY c.ticker"""

    return curves_cte(90) + LISTED_CTE + f"""
, tgt AS (SELECT * FROM curves WHERE ticker = '{t}')
, by_rank AS ({measures("", "rn")})
, by_day AS ({measures("day_", "date")})
SELECT '{t}' AS target, ticker, coalesce(day_n, 0) AS shared_days, day_ssd, day_ssd_norm, day_diff_var,
       day_diff_var_norm, ssd, ssd_norm, diff_var, diff_var_norm, price_gap
FROM by_rank LEFT JOIN by_day USING (ticker)
"""


# How tickers recommended from bars 91 to 180 have followed their target over bars 1 to 90.
RECOMMENDATION_BACKTEST_SQL = NEWEST_BARS_CTE + LISTED_CTE + """
, base AS (
  SELECT ticker, max(CASE WHEN rn = 91 THEN close END) AS next_base, max(CASE WHEN rn = 181 THEN close END) AS past_base
  FROM bars WHERE rn <= 181 AND ticker IN (SELECT ticker FROM listed) GROUP BY ticker HAVING count(close) = 181
), ret AS (
  SELECT ticker, rn, rn > 90 AS past, close / (CASE WHEN rn > 90 THEN past_base ELSE next_base END) - 1 AS ratio
  FROM bars JOIN base USING (ticker) WHERE rn <= 180 AND next_base <> 0 AND past_base <> 0
), pairs AS (
  SELECT t.ticker AS target, c.ticker, round(sum(CASE WHEN t.past THEN (t.ratio - c.ratio) ^ 2 END), 5) AS past_ssd,
         round(sum(CASE WHEN NOT t.past THEN (t.ratio - c.ratio) ^ 2 END), 5) AS next_ssd
  FROM ret t JOIN ret c ON t.rn = c.rn AND t.ticker <> c.ticker GROUP BY t.ticker, c.ticker
)
SELECT target, ticker, past_ssd, next_ssd, rank() OVER (PARTITION BY target ORDER BY next_ssd) - 1 AS n_closer,
       count(*) OVER (PARTITION BY target) AS n_candidates
FROM pairs QUALIFY row_number() OVER (PARTITION BY target ORDER BY past_ssd, ticker) <= 6
"""

# The tickers whose browser sessions overlap most with those of each ticker.
CO_REQUESTED_TICKERS_SQL = r"""
WITH held AS (
  SELECT DISTINCT session_id, q AS ticker FROM rec_requests
  WHERE session_id IS NOT NULL AND q IN (
    SELECT regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\.csv$', '') FROM price_lines)
), sizes AS (SELECT ticker, count(*) AS n FROM held GROUP BY ticker)
, both_held AS (
  SELECT t.ticker AS target, c.ticker, count(*) AS n_both
  FROM held t JOIN held c ON t.session_id = c.session_id AND t.ticker <> c.ticker GROUP BY t.ticker, c.ticker
), pairs AS (
  SELECT b.*, t.n AS n_target, c.n AS n_ticker, n_both / (t.n + c.n - n_both) AS overlap
  FROM both_held b JOIN sizes t ON t.ticker = b.target JOIN sizes c ON c.ticker = b.ticker
)
SELECT target, CAST(row_number() OVER (PARTITION BY target ORDER BY overlap DESC, ticker) AS INTEGER) AS rank,
       ticker, n_both, n_target, n_ticker, overlap
FROM pairs QUALIFY rank <= 6
"""
