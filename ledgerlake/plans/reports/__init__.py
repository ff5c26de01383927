"""Analytical reports on Silver: measures, rankings, trends and estimates."""
