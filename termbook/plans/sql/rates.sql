-- US dollars per unit of currency, wide enough for exact products. Other currencies count as USD.
SELECT currency, rate::DECIMAL(19,6) AS rate
FROM (VALUES ('GBP', 1.28), ('EUR', 1.12281)) AS standard(currency, rate)
