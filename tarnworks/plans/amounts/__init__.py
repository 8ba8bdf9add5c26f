"""A data product of daily mean amounts for paid trips, published only when it satisfies its data contract."""
