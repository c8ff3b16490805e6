"""Readers and writers: input tables, the invoice lake, ledger extracts."""
