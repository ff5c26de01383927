"""The payments, workforce and food-delivery warehouses: staging views, intermediate tables, facts and dimensions."""
