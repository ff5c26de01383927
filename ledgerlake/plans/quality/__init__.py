"""Data profiling, data contract checks and business rule validation for the raw tables."""
