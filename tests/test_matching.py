"""Invoice matching on small hand-built ledgers and invoice downloads."""

from __future__ import annotations

from recoup.plans import matching_jobs, runs
from tests.conftest import line

TAX = "AAA010101AAA"


def invoice(**values) -> dict:
    """One downloaded invoice line (all text), as in the sample in the docs."""
    row = {
        "rfc": TAX, "year": "2024", "request_id": "100", "zip_name": "100_a.zip", "csv_name": "cfdi_2024.csv",
        "serie": "FN", "folio": "21226", "no_identificacion": "7500001", "cantidad": "10", "valor_unitario": "25.50",
        "tasa_iva": "0.16", "iva": "40.80", "tasa_ieps": "0", "ieps": "0", "total": "295.80", "uuid": "uuid-21226",
    }
    row.update(values)
    return row


def rows_by_seq(df):
    return {r["line_seq"]: r for r in df.collect()}


def test_blank_invoice_block_is_filled_and_derived(spark, build_tables):
    ledger = [line(line_seq=1, cnpj=TAX, invnbr="FN-21226", codbarra="7500001", fact_empaq=4.0)]
    root = build_tables(purchase_lines=ledger, invoice_lines=[invoice()])
    r = rows_by_seq(matching_jobs.invoice_blank_fill(spark, root))[1]
    assert (r["factem_edi"], r["ctobto_edi"], round(r["impart_edi"], 2), r["cells_filled"]) == (4.0, 102.0, 1183.2, 11)
    assert r["uuid"] == "uuid-21226"


def test_present_values_are_kept(spark, build_tables):
    ledger = [
        line(line_seq=1, cnpj=TAX, invnbr="FN21226", codbarra="7500001", ctonto_edi=20.0),
        line(line_seq=2, cnpj=TAX, invnbr="FN21226", codbarra="7500001", ctonto_edi=0.0),
    ]
    root = build_tables(purchase_lines=ledger, invoice_lines=[invoice()])
    got = rows_by_seq(matching_jobs.invoice_blank_fill(spark, root))
    assert (got[1]["ctonto_edi"], got[1]["canfac_edi"]) == (20.0, 10.0)
    assert (got[2]["ctonto_edi"], got[2]["canfac_edi"]) == (0.0, 10.0)


def test_exact_copies_match_and_conflicts_do_not(spark, build_tables):
    ledger = [
        line(line_seq=1, cnpj=TAX, invnbr="FN-1", codbarra="7500001"),
        line(line_seq=2, cnpj=TAX, invnbr="FN-2", codbarra="7500002"),
        line(line_seq=3, cnpj=TAX, invnbr=None, codbarra=None),
    ]
    invoices = [
        invoice(folio="1"), invoice(folio="1"),
        invoice(folio="2", no_identificacion="7500002"),
        invoice(folio="2", no_identificacion="7500002", valor_unitario="26.50"),
        # Made-up line with a blank barcode: never matches.
        invoice(folio="3", no_identificacion=" "),
    ]
    root = build_tables(purchase_lines=ledger, invoice_lines=invoices)
    got = {k: r["match_tier"] for k, r in rows_by_seq(matching_jobs.invoice_line_match(spark, root)).items()}
    assert got == {1: "strong", 2: None, 3: None}
    ambiguous = {(r["tier"], r["ambiguous_keys"], r["conflict_rows"]) for r in
                 matching_jobs.ambiguous_invoice_keys(spark, root).collect()}
    assert ambiguous == {("strong", 1, 2), ("weak", 1, 2)}


def test_weak_key_only_when_unambiguous(spark, build_tables):
    ledger = [
        line(line_seq=1, cnpj=TAX, invnbr="A-7", codbarra="7500001"),
        line(line_seq=2, cnpj=TAX, invnbr="7", codbarra="7500001"),
        line(line_seq=3, cnpj=TAX, invnbr="-21226", codbarra="7500001"),
    ]
    invoices = [invoice(serie="A", folio="7"), invoice(serie="B", folio="7", valor_unitario="30"), invoice()]
    root = build_tables(purchase_lines=ledger, invoice_lines=invoices)
    got = {k: (r["match_tier"], r["inv_unit_cost"]) for k, r in rows_by_seq(matching_jobs.invoice_line_match(spark, root)).items()}
    assert got == {1: ("strong", "25.50"), 2: (None, None), 3: ("weak", "25.50")}


def test_snapshot_choice_and_primary_download(spark, build_tables):
    invoices = (
        [invoice(year="2024", request_id="1")] * 3 + [invoice(year="2025", request_id="1")] * 3
        + [invoice(year="2025", request_id="2"), invoice(year="2026", request_id="2")]
        # A request ID written with leading zeros is a different request.
        + [invoice(year="2024", request_id="001")]
    )
    root = build_tables(invoice_lines=invoices)
    chosen = {(r["year"], r["request_id"]) for r in matching_jobs.snapshot_selection(spark, root).collect()}
    assert chosen == {(2024, "1"), (2025, "1"), (2026, "2")}
    primary = matching_jobs.primary_snapshot(spark, root).collect()[0]
    assert (primary["primary_request"], primary["primary_years"], primary["missing_years"]) == ("1", [2024, 2025], [2026])
    assert primary["redundant_requests"] == ["001"]


def test_quality_flags_count_conflicts_of_own_barcodes_and_wrong_taxes(spark, build_tables):
    ledger = [
        line(line_seq=1, cnpj=TAX, invnbr="FN21226", codbarra="7500001"),
        line(line_seq=2, cnpj=TAX, codbarra="7500002", totfactura=116.0, poriva_edi=0.16, impiva_edi=20.0),
        line(line_seq=3, cnpj=TAX, codbarra="7500002", totfactura=116.0, poriva_edi=0.16, impiva_edi=16.0),
        line(line_seq=4, vndnbr="200", cnpj=TAX, codbarra="7500003"),
    ]
    conflicting = [invoice(), invoice(valor_unitario="26.50")]
    root = build_tables(purchase_lines=ledger, invoice_lines=conflicting)
    found = {row.vendor_id: tuple(row)[1:] for row in matching_jobs.match_quality_flags(spark, root).collect()}
    # Both rows are unusable by the strong key and by the weak one.
    assert found == {"100": (3, 4, 1, 0), "200": (1, 0, 0, 0)}


def test_match_run_covers_lines_outside_the_plan(spark, build_tables):
    ledger = [
        line(line_seq=1, cnpj=TAX, invnbr="FN21226", codbarra="7500001"),
        line(line_seq=2, cnpj=TAX, invnbr="FN9", codbarra="7500001"),
        line(line_seq=3, vndnbr="200", cnpj="BBB010101BBB", codbarra="7500001"),
    ]
    plan = [{"anio": 2024, "prov": 200, "accion": "Descargar2024"}]
    root = build_tables(purchase_lines=ledger, invoice_lines=[invoice()], audit_plan=plan)
    metrics = runs.invoice_match_run(spark, root).select("vendor_id", "lines", "strong_matches", "unmatched", "cells_filled")
    assert {tuple(row) for row in metrics.collect()} == {("100", 2, 1, 1, 11), ("200", 1, 0, 1, 0)}
