"""DuckDB SQL for the linear part of the prices from saved models."""

from __future__ import annotations

from pricewise.plans.bars_sql import PRICE_BARS_SQL


def saved_linear_sql(cutoff: str = "2026-03-31") -> str:
    return f"""
WITH bars AS ({PRICE_BARS_SQL}),
known AS (
    SELECT ticker, open, close, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn
    FROM bars WHERE date <= DATE '{cutoff}'),
slopes AS (
    SELECT ticker, coalesce(sum(close * (open + close) / 2) FILTER (rn BETWEEN 92 AND 180)
                            / nullif(sum(close * close) FILTER (rn BETWEEN 92 AND 180), 0), 0) AS slope
    FROM known GROUP BY ticker
    HAVING count(*) >= 181 AND count(*) FILTER (rn BETWEEN 2 AND 181 AND (open IS NULL OR close IS NULL)) = 0)
SELECT ticker, date, (open + close) / 2 AS trueprice, slope * close AS lrm
FROM bars JOIN slopes USING (ticker)
WHERE date > DATE '{cutoff}' AND open IS NOT NULL AND close IS NOT NULL
"""
