"""Data quality checks and cleaning for the signed ledger, in which refunds and chargebacks are negative."""
