"""Analytics jobs that supplement the report: products, customers, baskets, orders, carriers and returns."""
