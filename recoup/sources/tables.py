"""Readers of the audit's input tables.

Each input table is one Parquet dataset named after the table under a root
folder. Readers return lazy DataFrames; filters and column selections applied
later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoup.functions import valid_pay_date

PURCHASES = "purchase_lines"
INVOICES = "invoice_lines"
PAYMENTS = "payment_movements"
DELIVERED = "delivered_claims"
RUN_CATALOG = "run_catalog"
FINDINGS_HISTORY = "findings_history"
AUDIT_PLAN = "audit_plan"
VENDOR_PRIORITY = "vendor_priority"
VENDOR_TAX_IDS = "vendor_tax_ids"
DOWNLOAD_REQUESTS = "download_requests"
DOWNLOAD_LOG = "download_log"
ARCHIVES = "downloaded_archives"
PURCHASES_RECENT = "purchase_lines_recent"
PLAN_VOLUMES = "plan_volumes"
EDITED_PARTS = "edited_ledger_parts"

PAYMENT_COLUMNS = (
    "movement_seq",
    "vndnbr",
    "invnbr",
    "strnbr",
    "rcpnbr",
    "grsinvamt",
    "chknbr",
    "chkdt",
    "cod_type_code",
    "doc_text",
    "bsak_bsik_xref3",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table as a lazy DataFrame."""
    return spark.read.parquet(table_path(root, name))


def read_purchases(sources, start: str, end: str) -> DataFrame:
    """Purchase lines of several sources, each trusted only inside its own year range.

    ``sources`` is a list of ``(name, lines, first_year, last_year)``. The requested
    window, both days included, is intersected with each source's range; sources
    with an empty intersection are not read at all, and rows a source holds outside
    its range are never returned. A line's day is its receipt date, or its order date
    without one. ``source`` tells where a line is from.
    """
    parts = []
    for name, lines, first_year, last_year in sources:
        lo = max(start, f"{first_year:04d}-01-01")
        hi = min(end, f"{last_year:04d}-12-31")
        if lo > hi:
            continue
        # Stated on the plain columns, so that the scan can skip row groups by date.
        window = F.to_date(F.lit(lo)), F.to_date(F.lit(hi))
        received, ordered = F.col("rcvdt"), F.col("podt")
        inside = received.between(*window) | (received.isNull() & ordered.between(*window))
        parts.append(lines.filter(inside).withColumn("source", F.lit(name)))
    if not parts:
        raise ValueError("no purchase source covers the requested dates")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def read_payments(payments: DataFrame, start: str, end: str) -> DataFrame:
    """Payment movements of a payment-date window, set apart from the audit period
    because refunds post months after the receipt they offset. Placeholder dates
    (in or before 1900) and undated rows are left out."""
    chkdt = valid_pay_date("chkdt")
    return payments.select(*PAYMENT_COLUMNS).filter(
        chkdt.isNotNull()
        & (F.col("chkdt") >= F.lit(start).cast("date"))
        & (F.col("chkdt") <= F.lit(end).cast("date"))
    )


def scratch_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints; jobs write their tables
    under it. A session on a cluster must name one; a single-machine session
    (``local`` master) that names none gets a fresh folder of its own."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        root = tempfile.mkdtemp(prefix="recoup-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared scratch root."""
    return f"{scratch_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
