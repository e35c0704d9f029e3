-- As-filed fundamentals computed directly: kept facts joined to kept filings of the same data set.
SELECT n.adsh, s.cik, s.name,
       CAST(try_strptime(lpad(CAST(s.filed AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS filed_date,
       CAST(try_strptime(lpad(CAST(s.period AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS period_date,
       s.form, s.form LIKE '%/A' AS is_amendment, n.tag, n.qtrs, n.uom, n.value,
       CAST(try_strptime(lpad(CAST(n.ddate AS VARCHAR), 8, '0'), '%Y%m%d') AS DATE) AS fact_date,
       n.source_quarter AS quarter
FROM filing_facts n
JOIN filings s ON s.adsh = n.adsh AND s.source_quarter = n.source_quarter
WHERE s.form IN ('10-K', '10-K/A', '10-Q', '10-Q/A')
  AND n.tag IN ('Revenues', 'RevenueFromContractWithCustomerExcludingAssessedTax', 'OperatingIncomeLoss',
    'NetIncomeLoss', 'EarningsPerShareBasic', 'EarningsPerShareDiluted', 'GrossProfit',
    'NetIncomeLossAvailableToCommonStockholdersBasic', 'WeightedAverageNumberOfSharesOutstandingBasic',
    'WeightedAverageNumberOfDilutedSharesOutstanding', 'Assets', 'CashAndCashEquivalentsAtCarryingValue',
    'AssetsCurrent', 'ShortTermInvestments', 'AccountsReceivableNetCurrent', 'InventoryNet', 'AssetsNoncurrent',
    'PropertyPlantAndEquipmentNet', 'Goodwill', 'IntangibleAssetsNetExcludingGoodwill', 'Liabilities',
    'LongTermDebtNoncurrent', 'LongTermDebt', 'StockholdersEquity', 'LiabilitiesCurrent', 'AccountsPayableCurrent',
    'RetainedEarningsAccumulatedDeficit', 'NetCashProvidedByUsedInOperatingActivities',
    'PaymentsToAcquirePropertyPlantAndEquipment', 'NetCashProvidedByUsedInInvestingActivities',
    'NetCashProvidedByUsedInFinancingActivities', 'DepreciationDepletionAndAmortization',
    'CommonStockSharesOutstanding', 'CommonStockSharesIssued')
