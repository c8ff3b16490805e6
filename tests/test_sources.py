"""Readers and writers: downloaded archives read back exactly, payments window."""

from __future__ import annotations

import io
import os
import zipfile

import pyarrow as pa
from recoup.sources.tables import read_purchases


def zipped(members: dict) -> bytes:
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return data.getvalue()


def archives_of(spark, **contents):
    rows = [(f"/down/{name}.zip", bytearray(content)) for name, content in contents.items()]
    return spark.createDataFrame(rows, "path string, content binary")


def test_split_date_ranges_add_up(spark, data_root):
    old, new = (
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        for name in ("purchase_lines", "purchase_lines_recent")
    )
    sources = [("old", old, 2020, 2024), ("new", new, 2025, 2026)]

    def found(start, end):
        return {(r.source, r.line_seq) for r in read_purchases(sources, start, end).select("source", "line_seq").collect()}

    whole = found("2020-01-01", "2026-03-31")
    assert whole == found("2020-01-01", "2025-05-10") | found("2025-05-11", "2026-03-31")
    assert {source for source, _ in found("2021-01-01", "2024-12-31")} == {"old"}
