"""Partner file ingestion: row validation, repair, automatic remediation and triage. Each file is one batch."""
