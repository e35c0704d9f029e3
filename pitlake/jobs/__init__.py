"""Rerunnable batch jobs: backfill, new quarters, price updates, refreshes."""
