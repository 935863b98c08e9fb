-- needs: column_profile
SELECT table_name, max(non_null + nulls) AS n_rows, count(*) AS n_columns, sum(nulls) AS total_nulls
FROM column_profile
GROUP BY ALL
