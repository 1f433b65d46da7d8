"""Continuous and restartable ingestion of ledger lines and archives."""
