"""Continuous and incremental maintenance of staging, current-state and history tables."""
