"""recoup: a Spark engine for auditing supplier payments.

It matches purchase lines to electronic invoices, recomputes what each goods
receipt should have cost, nets off refunds already made and produces
overpayment claims with coverage, data-quality and history reports, for all
vendors in one DataFrame plan.
"""
