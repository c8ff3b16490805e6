"""Shared fixtures: a local Spark session and small input tables built per test.

The folder holding the sample tables (sf0.001, sf0.01, sf0.1 and odd) comes
from the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "purchase_lines",
    "invoice_lines",
    "payment_movements",
    "delivered_claims",
    "run_catalog",
    "findings_history",
    "audit_plan",
    "vendor_priority",
    "vendor_tax_ids",
    "download_requests",
    "download_log",
)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("recoup-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(str(checkpoints))
    yield session


@pytest.fixture(scope="session")
def schemas(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    return {name: spark.read.parquet(os.path.join(base, f"{name}.parquet")).schema for name in TABLES}


@pytest.fixture
def build_tables(spark, schemas, tmp_path):
    """Writes the given rows (dicts by column name; missing columns are null) as
    the input tables of a fresh folder and returns that folder. Tables not
    given are written empty."""
    counter = {"n": 0}

    def build(**tables) -> str:
        counter["n"] += 1
        root = tmp_path / f"tables{counter['n']}"
        for name in TABLES:
            schema = schemas[name]
            rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
        return str(root)

    return build


def line(**values) -> dict:
    """A purchase ledger line with the usual defaults of a received item."""
    row = {
        "vndnbr": "100",
        "cnpj": "AAA010101AAA",
        "strnbr": "1",
        "rcvnbr": "5000",
        "podt": datetime.date(2024, 3, 1),
        "rcvdt": datetime.date(2024, 3, 4),
        "can_rec": 1.0,
        "fact_empaq": 1.0,
        "ctouni": 100.0,
        "iva_t007s": 0.0,
        "ieps_t007s": 0.0,
    }
    row.update(values)
    return row
