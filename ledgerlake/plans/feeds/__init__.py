"""Daily data feeds for marketing, risk, finance, compliance and partners."""
