"""Point-in-time equity data on Spark.

Answers, for any table of (ticker, date) requests, what was known about each
stock on each date: cleaned and split-adjusted daily prices, as-filed
fundamentals with trailing-twelve-month figures, index membership and
valuation ratios.  Every operator is a DataFrame -> DataFrame function over
all tickers at once, so one lookup, one universe and a 25-year panel run as
the same Spark plan.
"""

__version__ = "0.1.0"
