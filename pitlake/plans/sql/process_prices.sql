-- Stored prices computed directly: clean, keep the newest delivery per (ticker, session),
-- divide by later known splits, flag >50% moves on days without a split.
WITH bars AS (
  SELECT ticker, CAST(bar_ts AT TIME ZONE 'America/New_York' AS DATE) AS date,
         open, high, low, close, volume, stock_splits, landed_at
  FROM price_bars
  WHERE bar_ts IS NOT NULL AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date
                               ORDER BY landed_at DESC, close DESC, volume DESC NULLS LAST) AS rn
  FROM bars
),
one AS (SELECT * FROM ranked WHERE rn = 1),
splits AS (
  SELECT DISTINCT ticker, CAST(event_ts AT TIME ZONE 'America/New_York' AS DATE) AS date, split_ratio
  FROM split_events
),
factor AS (
  SELECT o.ticker, o.date, product(s.split_ratio) AS f
  FROM one o JOIN splits s ON s.ticker = o.ticker AND s.date > o.date
  GROUP BY o.ticker, o.date
),
prev AS (
  SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prev_close FROM one
)
SELECT p.date, p.ticker, p.open, p.high, p.low, p.close AS close_unadj,
       p.close / coalesce(f.f, 1.0) AS close_adj, p.volume,
       coalesce(p.volume = 0, false) AS volume_zero,
       coalesce(abs(p.close / p.prev_close - 1) > 0.5 AND p.stock_splits = 0, false) AS price_gap_flag
FROM prev p LEFT JOIN factor f ON f.ticker = p.ticker AND f.date = p.date
