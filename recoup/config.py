"""Business constants of the purchase audit.

Every value the audit rules depend on lives here, so that a run can be
reproduced and a changed rule shows up in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Prefix of the receipt key: prefix + last 4 of the store + last 8 of the receipt.
RECEIPT_KEY_PREFIX = "11004"

# A receipt is claimed when its variance is strictly above this amount.
CLAIM_THRESHOLD = 1.0

# Refund balances or remainders at or below this amount are not applied.
REFUND_TOLERANCE = 0.005

# Tolerance of the tax cross checks and the formula hypotheses.
TAX_TOLERANCE = 0.02

# History rows are appended when a figure moves by this much or more.
HISTORY_TOLERANCE = 0.01

# Vendors without candidate invoice lines pass the gate with this share of lines
# that already carry a nonzero invoice cost.
MIN_INVOICE_COVERAGE = 0.90

# Auditor labels: any of these makes a vendor label-driven; receipts with the
# first one are claimed.
LABEL_COST_DIFFERENCE = "dif costos"
AUDIT_LABELS = ("dif costos", "sin diferencia", "sobrepago", "faltante")

# Refund kinds: an invoice refund is a document text of MR8M; a receipt refund
# is type KG with a cross reference starting with 14.
INVOICE_REFUND = "MR8M"
RECEIPT_REFUND = "KG"
RECEIPT_REFUND_XREF_PREFIX = "14"

# Cheque numbers that mean "not cleared yet" (compared trimmed, lower case).
UNCLEARED_CHEQUES = ("", "0", "0.0", "none", "nan")

# Movement types left out of invoice coverage.
EXCLUDED_MOVEMENT_TYPES = (161, 162)

# The eleven invoice-derived ledger fields ("EDI block"); the first ten are numbers.
EDI_NUMERIC_COLUMNS = (
    "canfac_edi",
    "factem_edi",
    "ctobto_edi",
    "ctonto_edi",
    "impart_edi",
    "prieps_edi",
    "imieps_edi",
    "poriva_edi",
    "impiva_edi",
    "totfactura",
)
EDI_COLUMNS = EDI_NUMERIC_COLUMNS + ("uuid",)

# Invoice text columns copied into blank ledger fields, as (ledger, invoice) pairs.
COPIED_FIELDS = (
    ("canfac_edi", "cantidad"),
    ("ctonto_edi", "valor_unitario"),
    ("poriva_edi", "tasa_iva"),
    ("impiva_edi", "iva"),
    ("prieps_edi", "tasa_ieps"),
    ("imieps_edi", "ieps"),
    ("totfactura", "total"),
    ("uuid", "uuid"),
)

# Download outcomes in the download log.
STATUS_OK = ("downloaded", "downloaded_after_recovery")
STATUS_EMPTY = "sin_valores"
STATUS_FAILED = "error"

# Plan verbs: download and run with matching; run without matching.
VERB_DOWNLOAD_AND_RUN = "Descargar/Ejecutar"
VERB_RUN = "Ejecutar"

# Years a download request may name.
FIRST_REQUEST_YEAR = 2014
LAST_REQUEST_YEAR = 2026

# Default priority of vendors missing from the priority list.
DEFAULT_PRIORITY = 99999

# Default audit range: receipts from START to END (inclusive).
AUDIT_START = "2020-01-01"
AUDIT_END = "2026-01-31"

# Spreadsheet day zero for serial dates.
SERIAL_DATE_EPOCH = "1899-12-30"

# Folder of re-run deliverables and the file name stem of every deliverable.
RERUN_FOLDER = "Reejecucion_validacion_pagos"
DELIVERABLE_PREFIX = "Validacion_"

# Reasons used by the findings reports.
REASON_COST_DIFFERENCE = "Diferencia de costos"
REASON_PARTLY_COMPENSATED = "Diferencia de costos (parcialmente compensada)"
REASON_FULLY_COMPENSATED = "Compensado totalmente"
REASON_NO_DIFFERENCES = "Sin diferencias"


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of one audit run."""

    claim_threshold: float = CLAIM_THRESHOLD
    refund_tolerance: float = REFUND_TOLERANCE
    receipt_key_prefix: str = RECEIPT_KEY_PREFIX
    default_business_unit: str = "SIN NEGOCIO"
    min_invoice_coverage: float = MIN_INVOICE_COVERAGE
    labels: tuple = field(default=AUDIT_LABELS)
