"""The bronze, silver and gold layers, their data quality checks and the serving layer."""
