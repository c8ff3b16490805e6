"""Hand-computed cases of the line audit, receipt totals, claim selection, keys,
dates and period labels, on small tables built by each test."""

from __future__ import annotations

import datetime

import pytest

from recoup.plans import ledger_jobs, scope_jobs
from tests.conftest import line


def by_seq(df, *cols):
    return {r["line_seq"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_audit_takes_lower_cost_and_applicable_rates(spark, build_tables):
    rows = [
        line(line_seq=1, ctouni=12.0, ctonto_edi=11.0, can_rec=100.0, iva_t007s=0.16, poriva_edi=0.16),
        line(line_seq=2, ctouni=5.0, ctonto_edi=7.0, can_rec=50.0),
        line(line_seq=3, ctouni=10.0, can_rec=10.0, iva_t007s=0.16),
        line(line_seq=4, ctouni=10.0, ctonto_edi=10.0, can_rec=10.0, iva_t007s=0.16, poriva_edi=0.0),
        line(line_seq=5, ctouni=10.0, ctonto_edi=0.0, can_rec=10.0, iva_t007s=0.16),
        # Odd rows: blank uuid only, and a line with every number missing.
        line(line_seq=6, ctouni=10.0, can_rec=10.0, iva_t007s=0.16, uuid="   "),
        line(line_seq=7, ctouni=None, can_rec=None, iva_t007s=None, uuid="u-7"),
    ]
    got = by_seq(ledger_jobs.audit_lines(spark, build_tables(purchase_lines=rows)), "has_invoice", "audited_amount")
    assert got[1] == (True, 1276.0)
    assert got[2] == (True, 250.0)
    assert got[3] == (False, 116.0)
    assert got[4] == (True, 100.0)
    assert got[5] == (True, 100.0)
    assert got[6] == (False, 116.0)
    assert got[7] == (True, 0.0)


def test_rounding_is_half_to_even_at_four_places(spark, build_tables):
    # 1/32 and 3/32 are exact binary fractions whose fifth decimal is a tie.
    rows = [line(line_seq=1, ctouni=0.03125, can_rec=1.0), line(line_seq=2, ctouni=0.09375, can_rec=1.0)]
    got = by_seq(ledger_jobs.audit_lines(spark, build_tables(purchase_lines=rows)), "audited_cost")
    assert got[1] == (0.0312,)
    assert got[2] == (0.0938,)


def test_receipt_due_paid_and_variance(spark, build_tables):
    rows = [
        line(line_seq=1, ctouni=12.0, ctonto_edi=11.0, can_rec=100.0, iva_t007s=0.16, poriva_edi=0.16, tot_pagado_ne=1626.0),
        line(line_seq=2, ctouni=5.0, ctonto_edi=7.0, can_rec=50.0, tot_pagado_ne=1626.0),
    ]
    out = ledger_jobs.receipt_variance(spark, build_tables(purchase_lines=rows)).collect()
    assert len(out) == 1
    assert (out[0]["lines"], out[0]["due"], out[0]["paid"], out[0]["variance"]) == (2, 1526.0, 1626.0, 100.0)


def test_paid_source_is_chosen_per_vendor(spark, build_tables):
    rows = [
        # Vendor 100 has tot_pagado_ne on one line, so its other receipt is paid 0.
        line(line_seq=1, rcvnbr="1", tot_pagado_ne=50.0, paynetamt=500.0),
        line(line_seq=2, rcvnbr="2", paynetamt=500.0),
        # Vendor 200 never has it and falls back to paynetamt.
        line(line_seq=3, vndnbr="200", rcvnbr="1", paynetamt=130.0),
    ]
    out = {(r["vendor_id"], r["receipt_key"]): r["paid"] for r in
           ledger_jobs.receipt_variance(spark, build_tables(purchase_lines=rows)).collect()}
    assert out[("100", "11004000100000001")] == 50.0
    assert out[("100", "11004000100000002")] == 0.0
    assert out[("200", "11004000100000001")] == 130.0


def test_threshold_is_strict(spark, build_tables):
    rows = [
        line(line_seq=1, rcvnbr="1", ctouni=100.0, tot_pagado_ne=101.0),
        line(line_seq=2, rcvnbr="2", ctouni=100.0, tot_pagado_ne=101.0001),
        # No receipt number: never claimed, however overpaid.
        line(line_seq=3, rcvnbr=None, ctouni=1.0, tot_pagado_ne=900.0),
    ]
    out = ledger_jobs.claim_selection(spark, build_tables(purchase_lines=rows)).collect()
    assert [(r["receipt_key"], r["rule"]) for r in out] == [("11004000100000002", "threshold")]


def test_labels_drive_selection_when_a_vendor_has_them(spark, build_tables):
    rows = [
        line(line_seq=1, rcvnbr="1", tot_pagado_ne=100.0, concepto="  DIF COSTOS "),
        line(line_seq=2, rcvnbr="2", tot_pagado_ne=900.0, concepto="sin diferencia"),
        line(line_seq=3, vndnbr="200", rcvnbr="3", tot_pagado_ne=900.0),
    ]
    out = {r["vendor_id"]: (r["receipt_key"], r["rule"]) for r in
           ledger_jobs.claim_selection(spark, build_tables(purchase_lines=rows)).collect()}
    assert out == {"100": ("11004000100000001", "label"), "200": ("11004000100000003", "threshold")}


def test_receipt_and_invoice_keys(spark, build_tables):
    rows = [
        line(line_seq=1, vndnbr="100.0", strnbr="354.0", rcvnbr="243772", invnbr=" FN-21226 "),
        line(line_seq=2, strnbr="123456", rcvnbr=None, invnbr=None),
    ]
    got = by_seq(ledger_jobs.receipt_keys(spark, build_tables(purchase_lines=rows)), "receipt_key", "invoice_key")
    assert got[1] == ("11004035400243772", "100|354|FN-21226")
    assert got[2] == ("11004345600000000", "100|123456|")


@pytest.mark.parametrize(
    "invoice, strong, weak",
    [("FN-21226", "FN21226", "21226"), ("fn21226", "FN21226", "21226"), ("-21226", "21226", "21226"),
     ("123.0", "123", "123"), (None, "", "")],
)
def test_ledger_match_keys(spark, build_tables, invoice, strong, weak):
    rows = [line(line_seq=1, invnbr=invoice, codbarra="7.50102E+12"), line(line_seq=2, invnbr=invoice, codbarra="0075001")]
    got = by_seq(ledger_jobs.ledger_match_keys(spark, build_tables(purchase_lines=rows)), "barcode_key", "strong_key", "weak_key")
    assert got[1] == ("", strong, weak)
    assert got[2] == ("75001", strong, weak)


def test_text_dates(spark, build_tables):
    rows = [
        line(line_seq=1, invdt="45292", paychkdt="1900-01-01", paychkdt_ne="31/12/2023"),
        line(line_seq=2, invdt="2024-02-30", paychkdt="  ", paychkdt_ne="yesterday"),
    ]
    got = by_seq(ledger_jobs.ledger_date_parsing(spark, build_tables(purchase_lines=rows)),
                 "invoice_date", "pay_date", "paid_invoice_pay_date", "unparsed")
    assert got[1] == (datetime.date(2024, 1, 1), None, datetime.date(2023, 12, 31), [])
    assert got[2] == (None, None, None, ["invdt", "paychkdt_ne"])


def test_period_labels(spark, build_tables):
    d = datetime.date
    rows = [
        line(line_seq=1, vndnbr="1", rcvdt=d(2025, 5, 1)),
        *[line(line_seq=10 + y, vndnbr="2", rcvdt=d(y, 1, 1)) for y in range(2020, 2026)],
        *[line(line_seq=30 + y, vndnbr="3", rcvdt=d(y, 6, 1)) for y in (2020, 2022, 2025)],
        line(line_seq=50, vndnbr="4", rcvdt=None),
    ]
    got = {r["vendor_id"]: r["label"] for r in
           ledger_jobs.vendor_period_labels(spark, build_tables(purchase_lines=rows)).collect()}
    assert got == {"1": "2025", "2": "2020-2025", "3": "2020, 2022, 2025", "4": "2020-2025"}


def test_year_specs_and_rejects(spark, build_tables):
    requests = [
        {"rfc": " abc010101aaa", "fechas": "2024 - 2025"},
        {"rfc": "ABC010101AAA", "fechas": "2024"},
        {"rfc": "DEF010101AAA", "fechas": "2025-2020"},
        {"rfc": "GHI010101AAA", "fechas": "2013"},
        {"rfc": "  ", "fechas": "2021"},
        {"rfc": None, "fechas": "  "},
    ]
    root = build_tables(download_requests=requests)
    years = sorted((r["tax_id"], r["year"]) for r in scope_jobs.year_spec_expansion(spark, root).collect())
    assert years == [("ABC010101AAA", 2024), ("ABC010101AAA", 2025), ("ABC010101AAA", 2026)]
    rejected = sorted(r["reason"] for r in scope_jobs.rejected_year_specs(spark, root).collect())
    assert rejected == ["blank_tax_id", "reversed_range", "year_out_of_range"]
