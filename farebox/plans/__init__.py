"""End-to-end jobs that read sources and overwrite the bronze, silver and gold layers."""
