"""Continuous versions of the ingest, audits, KPIs, dedup and corrections."""
