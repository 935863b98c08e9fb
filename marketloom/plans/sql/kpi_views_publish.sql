-- needs: v_kpi_overview, v_revenue_by_month, v_revenue_by_category
-- needs: v_revenue_by_state, v_payment_type_split
SELECT 'v_kpi_overview' AS view_name, 1 AS n_rows, total_revenue AS revenue FROM v_kpi_overview
UNION ALL SELECT 'v_revenue_by_month', count(*), sum(revenue) FROM v_revenue_by_month
UNION ALL SELECT 'v_revenue_by_category', count(*), sum(revenue) FROM v_revenue_by_category
UNION ALL SELECT 'v_revenue_by_state', count(*), sum(revenue) FROM v_revenue_by_state
UNION ALL SELECT 'v_delivery_metrics', 1, NULL
UNION ALL SELECT 'v_payment_type_split', count(*), sum(revenue) FROM v_payment_type_split
