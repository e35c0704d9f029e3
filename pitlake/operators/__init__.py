"""DataFrame -> DataFrame operators over all tickers and companies at once."""
