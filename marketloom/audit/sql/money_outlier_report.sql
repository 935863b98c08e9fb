-- needs: money_values
WITH boxes AS (
    SELECT column_name, quantile_cont(amount::DECIMAL(24, 6), [0.25, 0.5, 0.75]) AS q,
           q[1] - 1.5 * (q[3] - q[1]) AS low, q[3] + 1.5 * (q[3] - q[1]) AS high
    FROM money_values
    GROUP BY column_name
)
SELECT table_name, column_name, q[1]::DOUBLE AS q1, q[2]::DOUBLE AS median, q[3]::DOUBLE AS q3,
       low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       min(amount) FILTER (amount >= low) AS whisker_low,
       max(amount) FILTER (amount <= high) AS whisker_high,
       count(*) FILTER (amount < low OR amount > high) AS outliers,
       round_even((100 * outliers / n_rows)::DECIMAL(28, 10), 2) AS pct_of_rows
FROM money_values JOIN boxes USING (column_name)
GROUP BY table_name, column_name, n_rows, q, low, high
