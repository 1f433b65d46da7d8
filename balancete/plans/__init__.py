"""Composed pipelines, size-checked joins and runnable jobs."""
