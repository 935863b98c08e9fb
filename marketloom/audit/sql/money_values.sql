-- needs: money_columns
SELECT table_name, column_name, len(amounts) AS n_rows, unnest(coalesce(amounts, [NULL])) AS amount
FROM money_columns
