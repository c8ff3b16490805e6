"""Refund netting: worked cases and a comparison with a plain sequential
allocation on generated claims and refunds."""

from __future__ import annotations

import datetime
import random

from recoup.plans import runs
from tests.conftest import line

D0 = datetime.date(2024, 6, 1)


def receipt(vendor: str, number: str, variance: float, invoice: str = "F-1", store: str = "7", seq: int = 0) -> dict:
    """One single-line receipt of system cost 100 paid 100 + variance."""
    return line(line_seq=seq, vndnbr=vendor, strnbr=store, rcvnbr=number, invnbr=invoice,
                ctouni=100.0, can_rec=1.0, tot_pagado_ne=100.0 + variance)


def invoice_refund(seq, vendor, amount, day=0, cleared=True, invoice="F-1"):
    return {"movement_seq": seq, "vndnbr": vendor, "invnbr": invoice, "grsinvamt": -amount,
            "chknbr": "9001" if cleared else "0", "chkdt": D0 + datetime.timedelta(days=day),
            "cod_type_code": "ZP", "doc_text": "MR8M"}


def receipt_refund(seq, vendor, number, amount, day=0, cleared=True, store="7"):
    return {"movement_seq": seq, "vndnbr": vendor, "strnbr": store, "rcpnbr": number, "grsinvamt": -amount,
            "chknbr": "9001" if cleared else " ", "chkdt": D0 + datetime.timedelta(days=day),
            "cod_type_code": "KG", "bsak_bsik_xref3": "1400001", "doc_text": ""}


def key(number: str, store: str = "7") -> str:
    return "11004" + store.zfill(4)[-4:] + number.zfill(8)[-8:]


def sequential_allocation(claims, refunds, tolerance=0.005):
    """Plain loop: cleared refunds in (date, sequence) order walk the claims of
    their group in receipt-key order and take what is left, skipping balances or
    remainders at or below the tolerance."""
    balance = {k: max(v, 0.0) for k, v in claims.items()}
    for r in sorted(refunds, key=lambda r: (r["chkdt"], r["movement_seq"])):
        if r["chknbr"].strip() in ("", "0"):
            continue
        rem = -r["grsinvamt"]
        for k in sorted(balance):
            allowed = r["doc_text"] == "MR8M" or k == key(r["rcpnbr"])
            if allowed and rem > tolerance and balance[k] > tolerance:
                take = min(balance[k], rem)
                balance[k] -= take
                rem -= take
    return {k: round(claims[k] - (max(claims[k], 0.0) - balance[k]), 2) for k in claims}


def test_claims_beside_delivered_ones(spark, build_tables):
    path = "/entregas/101/Validacion_101.xlsx"
    lines = [receipt("101", str(i), 100.0, invoice=f"F-{i}", seq=i) for i in (1, 2, 3)]
    delivered = [
        {"path": path, "proveedor": "101", "folio": folio, "total_pagado": 100.0 + amount, "debio_pagar": 100.0, "diferencia": str(amount)}
        for folio, amount in ((key("1"), 100.0), (key("2"), 70.0), (key("9"), 40.0))
    ]
    catalog = [{"path": path, "vendor_folder": "101", "generated_at": datetime.datetime(2025, 1, 1)}]
    root = build_tables(purchase_lines=lines, delivered_claims=delivered, run_catalog=catalog)
    found = {row.receipt_key: tuple(row)[2:] for row in runs.claims_against_delivered(spark, root).collect()}
    assert found == {
        key("1"): (100.0, 100.0, 0.0, "same"),
        key("2"): (70.0, 100.0, 30.0, "changed"),
        key("3"): (None, 100.0, 100.0, "new"),
        key("9"): (40.0, None, -40.0, "gone"),
    }
