"""Whole-run jobs: equal results by different paths, and runs that are safe to repeat."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from recoup.operators import audit
from recoup.plans import ledger_jobs, runs
from recoup.plans.audit_chain import claim_table, claims_chain
from recoup.sources.tables import new_run_dir
from recoup.streaming import commits, incremental
from tests.conftest import line


def sample(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_chunked_audit_equals_one_pass(spark, data_root):
    root = sample(data_root)
    chunked = runs.period_chunked_audit_resume(spark, root)
    one_pass = claim_table(runs.matched_audit(spark, root).surviving)
    cols = ("vendor_id", "receipt_key", "due", "paid", "variance", "adjusted_variance")
    found = rows(chunked, *cols)
    assert found and found == rows(one_pass, *cols)


def test_matched_audit_keeps_only_what_claims_are_made_from(spark, data_root):
    result = runs.matched_audit(spark, sample(data_root))
    derived = {*audit.AUDIT_COLUMNS}
    assert set(result.audited.columns) - derived == set(audit.CLAIM_INPUTS)
    assert result.detail.columns == list(audit.DETAIL_COLUMNS)


def test_adding_a_period_equals_reauditing(spark, data_root):
    root = sample(data_root)
    cols = ("vendor_id", "receipt_key", "lines", "due", "paid", "variance")
    assert rows(runs.incremental_period_audit(spark, root), *cols) == rows(ledger_jobs.receipt_variance(spark, root), *cols)


def test_deliveries_of_one_quarter_add_up(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet"))
    out = new_run_dir(spark, "deliveries-test")
    even = F.col("line_seq") % 2 == 0
    incremental.write_partials(lines.filter(even), out, "first")
    incremental.write_partials(lines.filter(~even), out, "second")
    incremental.write_partials(lines.filter(~even), out, "second")  # a retry
    whole = audit.receipt_totals(audit.audit_lines(lines))
    cols = ("vendor_id", "receipt_key", "lines", "due", "paid", "variance")
    assert rows(incremental.merged_receipts(lines, out), *cols) == rows(whole, *cols)


def test_totals_without_commit_do_not_count(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet"))
    out = new_run_dir(spark, "stopped-test")
    incremental.write_partials(lines, out, "whole")
    before = incremental.merged_receipts(lines, out).count()
    # A stop after the receipt totals leaves a delivery without vendor totals.
    stopped = os.path.join(out, incremental.RECEIPT_PARTIALS)
    half = spark.read.parquet(stopped).drop("version").limit(20)
    half.write.parquet(f"{stopped}/version=stopped")
    merged = incremental.merged_receipts(lines, out)
    assert merged.count() == before and merged.agg(F.sum("lines")).first()[0] == lines.count()


def test_corrected_delivery_that_lost_a_quarter_replaces_the_old_one(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet"))
    out = new_run_dir(spark, "correction-test")
    corrected = lines.filter(F.year(F.coalesce("rcvdt", "podt")) != 2022)
    incremental.write_partials(lines, out, "whole")
    incremental.write_partials(corrected, out, "whole")
    cols = ("vendor_id", "receipt_key", "lines", "due", "paid", "variance")
    assert rows(incremental.merged_receipts(lines, out), *cols) == rows(audit.receipt_variance(audit.audit_lines(corrected)), *cols)


def test_quarters_resume_where_they_stopped(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet")).filter("podt >= '2024-06-01'")
    out, whole = new_run_dir(spark, "quarters-test"), audit.receipt_variance(audit.audit_lines(lines))
    incremental.deliver_quarters(lines, out, "ledger", most=2)
    first = commits.valid_versions(spark, out)
    incremental.deliver_quarters(lines, out, "ledger")
    after = commits.valid_versions(spark, out)
    assert len(first) == 2 < len(after) and first.items() <= after.items()
    cols = ("vendor_id", "receipt_key", "lines", "due", "paid", "variance")
    assert rows(incremental.merged_receipts(lines, out), *cols) == rows(whole, *cols)
    # Delivered a second time, no receipt changes, and the state before stays readable.
    incremental.deliver_quarters(lines, out, "again")
    assert incremental.changed_receipts(lines, out, after, commits.valid_versions(spark, out)).isEmpty()
    assert not incremental.changed_receipts(lines, out, first, after).isEmpty()


def test_edited_payments_count_in_a_reaudit(spark, build_tables):
    root = build_tables(purchase_lines=[line(line_seq=1, paynetamt=150.0)])
    lines = spark.read.parquet(f"{root}/purchase_lines.parquet")
    edited = runs.reaudit(lines).withColumn("paynetamt", F.col("paynetamt") + 1000)
    assert rows(runs.reaudit(edited), "receipt_paid", "receipt_variance") == [(1150.0, 1050.0)]


def test_gate_wants_candidates_of_the_vendors_own_tax_id(spark, build_tables):
    # The invoice of vendor 200's tax ID has an article that only vendor 100 bought.
    first, second = "7500000000017", "7500000000024"
    lines = [line(line_seq=1, vndnbr="100", cnpj="AAA010101AAA", invnbr="F-10", codbarra=first),
             line(line_seq=2, vndnbr="200", cnpj="BBB020202BBB", invnbr="F-10", codbarra=second)]
    invoices = [{"rfc": rfc, "year": "2024", "request_id": "1", "zip_name": "1", "csv_name": "1", "serie": "F",
                 "folio": "10", "no_identificacion": first} for rfc in ("AAA010101AAA", "BBB020202BBB")]
    plan = [{"anio": 2024, "prov": prov, "accion": "Descargar/Ejecutar2024"} for prov in (100, 200)]
    root = build_tables(purchase_lines=lines, invoice_lines=invoices, audit_plan=plan)
    found = rows(runs.coverage_gate(spark, root), "vendor_id", "candidate_lines", "status")
    assert found == [("100", 1, "match"), ("200", 0, "reject")]


def test_reaudit_twice_changes_nothing(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet"))
    once = runs.reaudit(lines)
    twice = runs.reaudit(once)
    cols = ("line_seq", "audited_amount", "receipt_due", "receipt_paid", "receipt_variance", "invoice_variance")
    assert rows(once, *cols) == rows(twice, *cols)


def test_claim_detail_sums_to_amount_due(spark, data_root):
    lines = spark.read.parquet(os.path.join(sample(data_root), "purchase_lines.parquet"))
    result = claims_chain(lines, spark.read.parquet(os.path.join(sample(data_root), "payment_movements.parquet")))
    due = {(r["vendor_id"], r["receipt_key"]): r["due"] for r in claim_table(result.surviving).collect()}
    detail = result.detail.groupBy("vendor_id", "receipt_key").agg(F.sum("audited_amount").alias("s")).collect()
    assert due and {(r["vendor_id"], r["receipt_key"]) for r in detail} == set(due)
    for r in detail:
        assert abs(r["s"] - due[(r["vendor_id"], r["receipt_key"])]) < 1e-6


def test_history_append_is_idempotent(spark, data_root):
    from recoup.operators import reports
    from recoup.plans.report_jobs import summary_as_history, vendor_findings_summary

    root = sample(data_root)
    path = os.path.join(new_run_dir(spark, "history-test"), "history")
    history = spark.read.parquet(os.path.join(root, "findings_history.parquet"))
    history.limit(0).write.parquet(path)
    summary = summary_as_history(vendor_findings_summary(spark, root))
    ts = datetime.datetime(2027, 1, 1)
    first_rows = reports.history_changes(spark.read.parquet(path), summary, ts).collect()
    assert len(first_rows) == summary.count() > 0
    incremental.append_rows(spark.createDataFrame(first_rows, history.schema), path)
    second = reports.history_changes(spark.read.parquet(path), summary, ts)
    assert second.count() == 0


def test_vendor_audit_run_claims_are_overpaid_and_reconciled(spark, data_root):
    claims = runs.vendor_audit_run(spark, sample(data_root))
    bad = claims.filter(
        (F.abs(F.col("variance") - F.round(F.col("paid") - F.col("due"), 4)) > 1e-6)
        | (F.abs(F.col("adjusted_variance") - F.round(F.col("variance") + F.col("applied"), 2)) > 0.011)
    )
    assert claims.count() > 0
    assert bad.count() == 0


def test_second_refresh_reads_only_changed_files(spark, tmp_path):
    from recoup.streaming.incremental import refresh_findings

    def catalog(*rows):
        return spark.createDataFrame(rows, "path string, fingerprint string")

    def found(files, delivered):
        return {(row.path, row.n, row.fingerprint) for row in refresh_findings(files, delivered, str(tmp_path)).collect()}

    first, later = (spark.createDataFrame([(path, n) for path in "abcd"], "path string, n int") for n in (1, 2))
    assert found(catalog(("a", "x"), ("b", "x"), ("d", "x")), first) == {("a", 1, "x"), ("b", 1, "x"), ("d", 1, "x")}
    assert found(catalog(("a", "x"), ("b", "y"), ("c", "x")), later) == {("a", 1, "x"), ("b", 2, "y"), ("c", 2, "x")}
    assert found(catalog(("a", "x")), later.limit(0)) == {("a", 1, "x")}


def test_an_amount_that_appears_is_a_change(spark, data_root):
    from recoup.operators.reports import history_changes

    schema = spark.read.parquet(os.path.join(sample(data_root), "findings_history.parquet")).schema
    day = datetime.datetime(2026, 1, 1)
    history = spark.createDataFrame([(day, vendor, "n", 3, amount, 0.0, 0.0, "f") for vendor, amount in (("1", None), ("2", 5.0))], schema)
    now = spark.createDataFrame([(day, vendor, "n", 3, 5.0, 0.0, 0.0, "f") for vendor in "12"], schema).drop("fecha")
    assert [row.proveedor for row in history_changes(history, now, day).collect()] == ["1"]


def test_two_match_runs_of_one_time_give_one_current_row(spark, tmp_path):
    from recoup.streaming.incremental import match_history_append

    metrics = spark.createDataFrame([("12", 3)], "vendor_id string, matched int")
    match_history_append(str(tmp_path / "history"), metrics, "2026-01-01 00:00:00", "a")
    for origin in "bcde":
        current = match_history_append(str(tmp_path / "history"), metrics, "2026-01-01 00:00:00", origin).collect()
        assert [row.origin for row in current] == [origin]


def test_absurd_year_specs_are_rejected(spark):
    from recoup.operators.scope import expand_year_specs

    specs = ["1-2000000000", "2020-99999999999", "2020-2021"]
    requests = spark.createDataFrame([("AAA010101AAA", spec) for spec in specs], "rfc string, fechas string")
    result = expand_year_specs(requests)
    assert {row.fechas for row in result["rejected"].collect()} == set(specs[:2])
    assert {row.year for row in result["years"].collect()} == {2020, 2021}


def test_compacted_ledger_keeps_every_line(spark, data_root):
    from recoup.plans.runs import ledger_compaction

    root = os.path.join(data_root, "sf0.001")
    found = ledger_compaction(spark, root)
    assert found.count() == spark.read.parquet(f"{root}/purchase_lines.parquet").count()
    assert found.filter("line_seq is null").isEmpty()


def test_plan_takes_coverage_after_matching(spark):
    from recoup.operators.scope import plan_with_uplift

    plan = spark.createDataFrame(
        [(year, vendor, "Ejecutar2024", 900_000, 90_000, 0.1) for vendor, year in [(1, 2023), (1, 2024), (1, 2025), (2, 2024)]],
        "anio int, prov bigint, accion string, reg_compras bigint, reg_edi bigint, pct double",
    )
    # Vendor 1 was counted in two parts in 2024, and not at all in 2025. Vendor 2 has no invoices.
    volumes = spark.createDataFrame(
        [(1, 2023, 10, 1), (1, 2024, 6, 1), (1, 2024, 4, 1), (2, 2024, 10, 5)],
        "prov bigint, anio int, reg_compras bigint, reg_edi bigint",
    )
    uplift = spark.createDataFrame(
        [("1", 2024, 7, True), ("1", 2025, 3, True), ("2", 2024, 5, False)],
        "vendor_id string, year int, lines_with_cost_after bigint, has_invoices boolean",
    )
    found = rows(plan_with_uplift(plan, uplift, volumes), "prov", "anio", "edi_after", "pct_before", "pct_after", "gain", "lines_gained", "uplift_status")
    assert found == [
        (1, 2023, 1, 0.1, 0.1, 0.0, 0, "pending"),
        (1, 2024, 7, 0.2, 0.7, 0.5, 5, "measured"),
        (1, 2025, None, 0.1, 0.1, 0.0, 0, "pending"),
        (2, 2024, 5, 0.5, 0.5, 0.0, 0, "pending"),
    ]


def test_history_names_the_file_of_the_run(spark, data_root):
    from recoup.plans.report_jobs import findings_history_append

    root = sample(data_root)
    known = {row.path for row in spark.read.parquet(f"{root}/run_catalog.parquet").select("path").collect()}
    files = {row.archivo for row in findings_history_append(spark, root).collect()}
    assert files and files <= known
