-- needs: column_profile
SELECT * EXCLUDE n_unique FROM column_profile WHERE null_rank <= 20
