-- needs: payment_reconciliation
SELECT count(*) AS orders_compared, count(*) FILTER (is_mismatch) AS mismatched,
       100 * mismatched / nullif(orders_compared, 0) AS mismatched_pct,
       median(abs(discrepancy)::DOUBLE) AS median_abs_discrepancy
FROM payment_reconciliation
