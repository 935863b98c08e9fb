-- needs: kpi_sales_scorecard, kpi_service_scorecard, segment_headlines
SELECT sales.total_revenue, total_orders, aov, avg_review_score, on_time_pct,
       champions_pct AS champions_revenue_pct
FROM kpi_sales_scorecard AS sales
POSITIONAL JOIN kpi_service_scorecard
POSITIONAL JOIN segment_headlines
