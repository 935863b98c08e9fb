-- needs: segmented_buyers
SELECT * FROM segmented_buyers
