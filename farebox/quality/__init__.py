"""Data quality scores, profiles and audits for raw and landed trips."""
