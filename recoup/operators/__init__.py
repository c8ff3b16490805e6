"""DataFrame-to-DataFrame operators of the audit (ledger, audit, matching,
refunds, quality, reports and scope)."""
