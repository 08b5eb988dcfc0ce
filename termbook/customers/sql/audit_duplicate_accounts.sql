-- Two keys are one edit apart if they agree again after their first difference.
WITH named AS (
    SELECT account_id, bu_id, regexp_replace(lower(customer_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
    FROM customer_account WHERE length(name) >= 6
), pairs AS (
    SELECT a.account_id, b.account_id AS other_account_id, bu_id, a.name AS x, b.name AS y,
           list_position([x[i] = y[i] FOR i IN range(1, length(x) + 2)], false) AS split
    FROM named a JOIN named b USING (bu_id)
    WHERE a.account_id < b.account_id AND abs(length(x) - length(y)) <= 1
      AND (left(x, 3) = left(y, 3) OR right(x, 3) = right(y, 3))
)
SELECT account_id, other_account_id, bu_id, (x <> y)::INTEGER AS distance
FROM pairs
WHERE x = y OR x[split + 1:] IN (y[split + 1:], y[split:]) OR x[split:] = y[split + 1:]
