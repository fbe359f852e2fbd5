SELECT * FROM {silver_fact_sales}
