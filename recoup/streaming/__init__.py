"""Incremental jobs: append-only histories and period-by-period audits."""
