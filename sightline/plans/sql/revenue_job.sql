SELECT region, avg(revenue)::DOUBLE AS avg_revenue FROM revenue_records WHERE revenue > 0 GROUP BY region
