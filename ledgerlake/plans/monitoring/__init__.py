"""Platform monitoring: data health and drift, schema changes, job runs and file deliveries."""
