"""Data governance: PII detection, lineage tracing and masking."""
