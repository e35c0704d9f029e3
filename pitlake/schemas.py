"""Declared schemas, column orders and vocabularies of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Time zone whose wall-clock date is the trading session date of a bar.
EXCHANGE_TZ = "America/New_York"

# Stored price table, in its fixed column order.
PRICE_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close_unadj", T.DoubleType()),
        T.StructField("close_adj", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("volume_zero", T.BooleanType()),
        T.StructField("price_gap_flag", T.BooleanType()),
    ]
)
PRICE_COLUMNS = [f.name for f in PRICE_SCHEMA.fields]

SPLIT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("split_ratio", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
    ]
)

DIVIDEND_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("dividend_amount", T.DoubleType()),
        T.StructField("ticker", T.StringType()),
    ]
)

# Filing index columns as declared for the quarterly data sets.
SUBMISSION_SCHEMA = T.StructType(
    [
        T.StructField("adsh", T.StringType()),
        T.StructField("cik", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("period", T.LongType()),
        T.StructField("filed", T.LongType()),
        T.StructField("prevrpt", T.ByteType()),
        T.StructField("source_quarter", T.StringType()),
    ]
)

NUMERIC_FACT_SCHEMA = T.StructType(
    [
        T.StructField("adsh", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("ddate", T.LongType()),
        T.StructField("qtrs", T.ByteType()),
        T.StructField("uom", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("source_quarter", T.StringType()),
    ]
)

FUNDAMENTALS_SCHEMA = T.StructType(
    [
        T.StructField("adsh", T.StringType()),
        T.StructField("cik", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("filed_date", T.DateType()),
        T.StructField("period_date", T.DateType()),
        T.StructField("form", T.StringType()),
        T.StructField("is_amendment", T.BooleanType()),
        T.StructField("tag", T.StringType()),
        T.StructField("qtrs", T.ByteType()),
        T.StructField("uom", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("fact_date", T.DateType()),
        T.StructField("quarter", T.StringType()),
    ]
)
FUNDAMENTALS_COLUMNS = [f.name for f in FUNDAMENTALS_SCHEMA.fields]

MEMBERSHIP_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("entry_date", T.DateType()),
        T.StructField("exit_date", T.DateType()),
    ]
)

CIK_MAP_SCHEMA = T.StructType(
    [
        T.StructField("position", T.LongType()),
        T.StructField("cik", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("title", T.StringType()),
    ]
)

# Filing forms kept by default: annual and quarterly reports and their amendments.
DEFAULT_FORMS = ("10-K", "10-K/A", "10-Q", "10-Q/A")

# Public US-GAAP tags kept by default, grouped as income, assets,
# liabilities and equity, cash flow, shares.
DEFAULT_TAGS = (
    "Revenues",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "OperatingIncomeLoss",
    "NetIncomeLoss",
    "EarningsPerShareBasic",
    "EarningsPerShareDiluted",
    "GrossProfit",
    "NetIncomeLossAvailableToCommonStockholdersBasic",
    "WeightedAverageNumberOfSharesOutstandingBasic",
    "WeightedAverageNumberOfDilutedSharesOutstanding",
    "Assets",
    "CashAndCashEquivalentsAtCarryingValue",
    "AssetsCurrent",
    "ShortTermInvestments",
    "AccountsReceivableNetCurrent",
    "InventoryNet",
    "AssetsNoncurrent",
    "PropertyPlantAndEquipmentNet",
    "Goodwill",
    "IntangibleAssetsNetExcludingGoodwill",
    "Liabilities",
    "LongTermDebtNoncurrent",
    "LongTermDebt",
    "StockholdersEquity",
    "LiabilitiesCurrent",
    "AccountsPayableCurrent",
    "RetainedEarningsAccumulatedDeficit",
    "NetCashProvidedByUsedInOperatingActivities",
    "PaymentsToAcquirePropertyPlantAndEquipment",
    "NetCashProvidedByUsedInInvestingActivities",
    "NetCashProvidedByUsedInFinancingActivities",
    "DepreciationDepletionAndAmortization",
    "CommonStockSharesOutstanding",
    "CommonStockSharesIssued",
)

# Flow tags whose trailing-twelve-month value feeds a snapshot field.
REVENUE_TAG = "Revenues"
REVENUE_ALT_TAG = "RevenueFromContractWithCustomerExcludingAssessedTax"
FLOW_TAGS = (
    "Revenues",
    "RevenueFromContractWithCustomerExcludingAssessedTax",
    "OperatingIncomeLoss",
    "NetIncomeLoss",
    "EarningsPerShareBasic",
    "EarningsPerShareDiluted",
    "NetCashProvidedByUsedInOperatingActivities",
    "PaymentsToAcquirePropertyPlantAndEquipment",
)
# Snapshot field fed by each flow tag (revenue handled with its fallback).
TTM_FIELDS = {
    "net_income_ttm": "NetIncomeLoss",
    "eps_basic_ttm": "EarningsPerShareBasic",
    "eps_diluted_ttm": "EarningsPerShareDiluted",
    "operating_income_ttm": "OperatingIncomeLoss",
    "operating_cash_flow_ttm": "NetCashProvidedByUsedInOperatingActivities",
    "capex_ttm": "PaymentsToAcquirePropertyPlantAndEquipment",
}

# Instant tags read from the newest filing for the balance-sheet fields.
BALANCE_FIELDS = {
    "total_assets": "Assets",
    "total_liabilities": "Liabilities",
    "stockholders_equity": "StockholdersEquity",
    "cash_and_equivalents": "CashAndCashEquivalentsAtCarryingValue",
}
DEBT_TAG = "LongTermDebtNoncurrent"
DEBT_ALT_TAG = "LongTermDebt"
BALANCE_TAGS = tuple(BALANCE_FIELDS.values()) + (DEBT_TAG, DEBT_ALT_TAG)

SHARES_TAG = "CommonStockSharesOutstanding"

# Number of newest filings whose facts feed the trailing-twelve-month figures.
RECENT_FILINGS = 8

# The 38 snapshot fields after the request key, in output order.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("as_of_date", T.DateType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("close_adj", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("is_trading_day", T.BooleanType()),
        T.StructField("is_delisted", T.BooleanType()),
        T.StructField("last_trading_date", T.DateType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("shares_outstanding", T.LongType()),
        T.StructField("latest_filing_adsh", T.StringType()),
        T.StructField("latest_filing_date", T.DateType()),
        T.StructField("latest_period_end", T.DateType()),
        T.StructField("latest_form", T.StringType()),
        T.StructField("revenue_ttm", T.DoubleType()),
        T.StructField("net_income_ttm", T.DoubleType()),
        T.StructField("eps_basic_ttm", T.DoubleType()),
        T.StructField("eps_diluted_ttm", T.DoubleType()),
        T.StructField("operating_income_ttm", T.DoubleType()),
        T.StructField("total_assets", T.DoubleType()),
        T.StructField("total_liabilities", T.DoubleType()),
        T.StructField("stockholders_equity", T.DoubleType()),
        T.StructField("cash_and_equivalents", T.DoubleType()),
        T.StructField("long_term_debt", T.DoubleType()),
        T.StructField("operating_cash_flow_ttm", T.DoubleType()),
        T.StructField("capex_ttm", T.DoubleType()),
        T.StructField("free_cash_flow_ttm", T.DoubleType()),
        T.StructField("in_sp500", T.BooleanType()),
        T.StructField("sp500_entry_date", T.DateType()),
        T.StructField("sp500_exit_date", T.DateType()),
        T.StructField("pe_ratio", T.DoubleType()),
        T.StructField("pb_ratio", T.DoubleType()),
        T.StructField("has_price", T.BooleanType()),
        T.StructField("has_fundamentals", T.BooleanType()),
        T.StructField("data_warnings", T.ArrayType(T.StringType())),
    ]
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]
