"""Summaries and reports. Each covers all teams or seasons at once and reads any layout through a ``StarView``."""
