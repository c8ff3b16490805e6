"""Invoice lake snapshots and ledger-to-invoice matching.

The lake holds overlapping downloads of each tax ID. A snapshot choice keeps
one request per (tax ID, year). Matching then looks ledger lines up in an
index of unambiguous invoice lines, first on the strong invoice key and, for
lines that missed, on the weak one. Snapshot ranking works on aggregated
(tax ID, request, year) rows, and the index is one grouped aggregate whose
``min``/``max`` of the payload tell a unique key from a conflicting one, so
neither step ever gathers invoice lines of one key into a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoup import config
from recoup.functions import (
    barcode_key,
    invoice_strong_key,
    invoice_weak_key,
    is_blank,
    nonblank_or_null,
    parse_number,
    tax_id,
    trim_ws,
)
from recoup.operators.audit import tax_disagrees
from recoup.operators.common import join_small
from recoup.operators.ledger import vendor_id, vendor_tax_ids, with_match_keys
from recoup.sources.tables import new_run_dir

PAYLOAD_FIELDS = tuple(inv for _, inv in config.COPIED_FIELDS)


def lake_year():
    """The year column as an integer; null unless it is a 4-digit year."""
    y = trim_ws("year")
    return F.when(y.rlike(r"^[0-9]{4}$"), y.cast("int"))


def with_invoice_keys(invoices: DataFrame) -> DataFrame:
    """Adds tax_id, lake_year and the barcode, strong and weak keys to invoice lines."""
    return invoices.withColumns(
        {
            "tax_id": tax_id("rfc"),
            "lake_year": lake_year(),
            "barcode_key": barcode_key("no_identificacion"),
            "strong_key": invoice_strong_key("serie", "folio"),
            "weak_key": invoice_weak_key("folio"),
        }
    )


def invoice_match_keys(invoices: DataFrame) -> DataFrame:
    return with_invoice_keys(invoices).select(
        "tax_id", "request_id", "barcode_key", "strong_key", "weak_key", "valor_unitario"
    )


def _request_rank_order():
    """Most distinct years, then most rows, then lowest request ID as a number, then as text."""
    numeric = F.when(F.col("request_id").rlike(r"^[0-9]+$"), F.col("request_id").cast("decimal(38,0)"))
    return [
        F.col("years_in_request").desc(),
        F.col("rows_in_request").desc(),
        numeric.asc_nulls_last(),
        F.col("request_id").asc(),
    ]


def request_years(invoices: DataFrame) -> DataFrame:
    """Rows per (tax ID, request, year): the only grain snapshot ranking needs."""
    return (
        invoices.select(tax_id("rfc").alias("tax_id"), "request_id", lake_year().alias("year"))
        .groupBy("tax_id", "request_id", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def request_summary(per_year: DataFrame) -> DataFrame:
    """Per (tax ID, request): sorted years, their count and all rows."""
    return per_year.groupBy("tax_id", "request_id").agg(
        F.array_sort(F.collect_list("year")).alias("years"),
        F.count("year").cast("int").alias("years_in_request"),
        F.sum("rows").alias("rows_in_request"),
    )


def snapshot_selection(invoices: DataFrame) -> DataFrame:
    """One request per (tax ID, year) among overlapping downloads."""
    per_year = request_years(invoices)
    summary = request_summary(per_year)
    candidates = per_year.filter(F.col("year").isNotNull()).join(summary, ["tax_id", "request_id"])
    w = Window.partitionBy("tax_id", "year").orderBy(*_request_rank_order())
    return (
        candidates.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") == 1)
        .select(
            "tax_id",
            "year",
            "request_id",
            "years_in_request",
            F.col("rows_in_request").cast("bigint").alias("rows_in_request"),
        )
    )


def chosen_invoice_lines(invoices: DataFrame) -> DataFrame:
    """Invoice lines of the chosen request of each (tax ID, year); null years drop out."""
    chosen = snapshot_selection(invoices).select(
        "tax_id", F.col("year").alias("lake_year"), "request_id", F.lit(True).alias("chosen")
    )
    keyed = invoices.withColumns({"tax_id": tax_id("rfc"), "lake_year": lake_year()})
    return join_small(keyed, chosen, ["tax_id", "lake_year", "request_id"], "inner").drop("chosen")


def primary_snapshot(invoices: DataFrame) -> DataFrame:
    """The best single download per tax ID, its years, the years it misses and
    the requests whose years it already covers."""
    summary = request_summary(request_years(invoices))
    w = Window.partitionBy("tax_id").orderBy(*_request_rank_order())
    ranked = summary.withColumn("rank", F.row_number().over(w))
    primary = ranked.filter(F.col("rank") == 1).select(
        "tax_id", F.col("request_id").alias("primary_request"), F.col("years").alias("primary_years")
    )
    joined = ranked.join(primary, "tax_id")
    covered = F.size(F.array_except(F.col("years"), F.col("primary_years"))) == 0
    out = joined.groupBy("tax_id", "primary_request", "primary_years").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("years")))).alias("all_years"),
        F.array_sort(F.collect_list(F.when(covered & (F.col("rank") > 1), F.col("request_id")))).alias(
            "redundant_requests"
        ),
    )
    return out.select(
        "tax_id",
        "primary_request",
        F.col("primary_years").cast("array<int>").alias("primary_years"),
        F.array_sort(F.array_except("all_years", "primary_years")).cast("array<int>").alias("missing_years"),
        "redundant_requests",
    )


def prune_candidates(invoices: DataFrame, ledger: DataFrame) -> DataFrame:
    """Invoice lines that could match some ledger line: barcode key among the
    ledger's, and strong key or weak key among the ledger's. Changes no match.
    Returns the invoice rows with their keys added."""
    keyed_ledger = with_match_keys(ledger)
    barcodes = keyed_ledger.select(nonblank_or_null("barcode_key").alias("barcode_key")).dropna().distinct()
    strong = keyed_ledger.select(nonblank_or_null("strong_key").alias("strong_key")).dropna().distinct()
    weak = keyed_ledger.select(nonblank_or_null("weak_key").alias("weak_key")).dropna().distinct()
    keyed = with_invoice_keys(invoices).filter(F.col("barcode_key") != "")
    keyed = keyed.join(barcodes, "barcode_key", "left_semi")
    # Rows without a key look for a fingerprint instead, so they spread over all tasks.
    spread = F.xxhash64("barcode_key", "uuid").cast("string")
    for tier, keys in (("strong", strong), ("weak", weak)):
        key = F.col(f"{tier}_key")
        sought = keys.select(key.alias("sought"), F.lit(True).alias(f"{tier}_hit"))
        keyed = keyed.withColumn("sought", F.when(key != "", key).otherwise(spread)).join(sought, "sought", "left").drop("sought")
    hit = (F.col("strong_hit") & (F.col("strong_key") != "")) | (F.col("weak_hit") & (F.col("weak_key") != ""))
    return keyed.filter(F.coalesce(hit, F.lit(False))).drop("strong_hit", "weak_hit")


def candidates_per_tax_id(invoices: DataFrame, keyed_ledger: DataFrame) -> DataFrame:
    """Per tax ID, the invoice lines whose barcode and strong or weak key occur among
    the ledger lines of the same tax ID. ``keyed_ledger`` has tax IDs and match keys."""
    keys = {tier: index_key(key, tier) for tier, key in TIERS}
    present = F.col("key").isNotNull()
    bought = keyed_ledger.select(F.explode(F.array(*keys.values())).alias("key")).filter(present).distinct()
    offered = with_invoice_keys(invoices).groupBy("tax_id", *[key.alias(tier) for tier, key in keys.items()]).agg(
        F.count(F.lit(1)).alias("rows")
    )
    sought = offered.select("*", F.explode(F.array(*keys)).alias("key")).filter(present)
    found = sought.join(bought, "key", "left_semi").drop("key").distinct()
    return found.groupBy("tax_id").agg(F.sum("rows").alias("candidate_lines"))


def _payload():
    return F.struct(*[F.col(c) for c in PAYLOAD_FIELDS])


TIERS = (("strong", "strong_key"), ("weak", "weak_key"))


def index_key(tier_key: str, tier: str | None = None):
    """Tax ID + barcode + tier key, prefixed by the tier when given; null when
    any part is blank."""
    tax, barcode, invoice = (nonblank_or_null(part) for part in ("tax_id", "barcode_key", tier_key))
    prefix = F.lit("" if tier is None else f"{tier}|")
    return F.concat(prefix, tax, F.lit("|"), barcode, F.lit("|"), invoice)


def invoice_index(candidates: DataFrame) -> DataFrame:
    """Unambiguous invoice lines per key of both tiers, in one table.

    Each candidate line gives one row per tier whose key it has; keys carry
    their tier as a prefix. Lines identical in key and payload text collapse to
    one. A key left with different payloads is ambiguous and is kept only as a
    conflict: ``unique`` is false and it matches nothing. ``min`` and ``max`` of
    the payload decide this in one partial aggregation, and both tier lookups
    join this same table, so the invoice side is aggregated and shuffled once.
    """
    keys = F.array(*[index_key(key, tier) for tier, key in TIERS])
    keyed = candidates.select(F.explode(keys).alias("key"), _payload().alias("payload")).filter(
        F.col("key").isNotNull()
    )
    agg = keyed.groupBy("key").agg(F.min("payload").alias("lo"), F.max("payload").alias("hi"))
    return agg.select("key", F.col("lo").eqNullSafe(F.col("hi")).alias("unique"), F.col("lo").alias("payload"))


def conflicting_rows(candidates: DataFrame) -> DataFrame:
    """Ambiguous keys of both tiers with the number of distinct invoice rows they have."""
    keys = F.array(*[F.struct(F.lit(tier).alias("tier"), index_key(key).alias("key")) for tier, key in TIERS])
    rows = (
        candidates.select("tax_id", "barcode_key", F.explode(keys).alias("at"), _payload().alias("payload"))
        .select("tax_id", "barcode_key", "at.*", "payload")
        .filter(F.col("key").isNotNull())
        .distinct()
    )
    per_key = rows.groupBy("tax_id", "barcode_key", "tier", "key").agg(F.count(F.lit(1)).alias("rows"))
    return per_key.filter(F.col("rows") >= 2)


def ambiguous_keys(candidates: DataFrame) -> DataFrame:
    """Per tax ID and tier: keys discarded as ambiguous and their distinct rows."""
    return (
        conflicting_rows(candidates)
        .groupBy("tax_id", "tier")
        .agg(F.count(F.lit(1)).alias("ambiguous_keys"), F.sum("rows").alias("conflict_rows"))
        .select("tax_id", "tier", "ambiguous_keys", "conflict_rows")
    )


def quality_flags(filled: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Per vendor: its lines, conflicting invoice rows of barcodes it bought, and lines
    whose VAT or excise disagrees with the invoice total. ``filled`` is the matched
    ledger with its blanks filled, ``conflicts`` come from ``conflicting_rows``."""
    vat, excise = (tax_disagrees(amount, rate) for amount, rate in (("impiva_edi", "poriva_edi"), ("imieps_edi", "prieps_edi")))
    bought = filled.groupBy("vendor_id", "tax_id", "barcode_key").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(vat).alias("vat_flags"), F.count_if(excise).alias("excise_flags")
    )
    unusable = conflicts.groupBy("tax_id", "barcode_key").agg(F.sum("rows").alias("conflict_rows"))
    return (
        bought.join(unusable, ["tax_id", "barcode_key"], "left")
        .groupBy("vendor_id")
        .agg(
            F.sum("lines").alias("lines"),
            F.coalesce(F.sum("conflict_rows"), F.lit(0)).alias("conflict_rows"),
            F.sum("vat_flags").alias("vat_flags"),
            F.sum("excise_flags").alias("excise_flags"),
        )
    )


def resolved_tax_ids(ledger: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """One tax ID per vendor: the first one in its own lines, else that of
    ``fallback`` (vendor_id, tax_id), else ''.

    The table is written and read back, so that the planner knows its size before
    it plans joins with the ledger and spares the ledger a shuffle while one row
    per vendor is small enough to broadcast."""
    taxes = vendor_tax_ids(ledger)
    if fallback is not None:
        extra = fallback.select("vendor_id", F.col("tax_id").alias("fallback_tax_id"))
        own = F.when(F.col("tax_id") != "", F.col("tax_id"))
        taxes = taxes.join(extra, "vendor_id", "left").select(
            "vendor_id", F.coalesce(own, "fallback_tax_id", F.lit("")).alias("tax_id")
        )
    path = new_run_dir(ledger.sparkSession, "vendor_tax_ids")
    taxes.write.parquet(path)
    return ledger.sparkSession.read.schema(taxes.schema).parquet(path)


def ledger_with_tax_ids(ledger: DataFrame, taxes: DataFrame, scope: str | None = None) -> DataFrame:
    """Ledger lines with their vendor's tax ID (``taxes``: vendor_id, tax_id) and match
    keys. With ``scope`` (a boolean column) only lines in scope get one."""
    keyed = with_match_keys(ledger.withColumn("vendor_id", vendor_id()))
    resolved = taxes.select("vendor_id", F.col("tax_id").alias("resolved_tax_id"))
    tax = F.when(F.col(scope), F.col("resolved_tax_id")) if scope else F.col("resolved_tax_id")
    return join_small(keyed, resolved, "vendor_id", "left").withColumn("tax_id", tax).drop("resolved_tax_id")


def _salted(key, line_seq):
    """A key that never joins for rows without one, spread by line instead of
    collecting every keyless row into one shuffle partition."""
    return F.coalesce(key, F.concat(F.lit("~"), line_seq.cast("string")))


def match_invoices(ledger_keyed: DataFrame, index: DataFrame) -> DataFrame:
    """Left lookup of every ledger line: strong key first, weak key for misses.
    The row count never changes; all copied fields come from one tier. Lines
    without a tax ID (none resolved, or out of matching scope) have no key."""
    s = index.select(
        F.col("key").alias("s_key"), F.col("unique").alias("s_unique"), F.col("payload").alias("s_payload")
    )
    w = index.select(
        F.col("key").alias("w_key"), F.col("unique").alias("w_unique"), F.col("payload").alias("w_payload")
    )
    staged = ledger_keyed.withColumn("s_key", _salted(index_key("strong_key", "strong"), F.col("line_seq")))
    staged = staged.join(s, "s_key", "left")
    strong_hit = F.coalesce(F.col("s_unique"), F.lit(False))
    staged = staged.withColumn("strong_hit", strong_hit)
    weak_key = F.when(~F.col("strong_hit"), index_key("weak_key", "weak"))
    staged = staged.withColumn("w_key", _salted(weak_key, F.col("line_seq")))
    staged = staged.join(w, "w_key", "left")
    weak_hit = ~F.col("strong_hit") & F.coalesce(F.col("w_unique"), F.lit(False))
    tier = F.when(F.col("strong_hit"), F.lit("strong")).when(weak_hit, F.lit("weak"))
    payload = F.when(F.col("strong_hit"), F.col("s_payload")).when(weak_hit, F.col("w_payload"))
    return staged.withColumn("match_tier", tier).withColumn("matched", payload).drop(
        "s_key", "s_unique", "s_payload", "w_key", "w_unique", "w_payload", "strong_hit"
    )


def chosen_index(invoices: DataFrame) -> DataFrame:
    """The index of the chosen snapshots' invoice lines.

    It is joined on the exact (tax ID, barcode, invoice) key, so invoice lines no
    ledger line can reach never match; pruning them first with prune_candidates
    would cost one more shuffle of the invoice side and change no match."""
    return invoice_index(with_invoice_keys(chosen_invoice_lines(invoices)))


def match_ledger(ledger: DataFrame, invoices: DataFrame, taxes: DataFrame | None = None,
                 scope: str | None = None) -> DataFrame:
    """Matches ledger lines to invoice lines of the chosen snapshots. ``taxes``
    (vendor_id, tax_id) are resolved from the ledger unless given. With ``scope``
    (a boolean column of ``ledger``) only lines in scope are matched; the others
    pass through in the same plan with no tax ID and no match."""
    taxes = resolved_tax_ids(ledger) if taxes is None else taxes
    return match_invoices(ledger_with_tax_ids(ledger, taxes, scope), chosen_index(invoices))


def matched_values(matched: DataFrame) -> DataFrame:
    """Each ledger line with its match tier and the invoice's unit cost and ID."""
    return matched.select(
        "line_seq",
        "match_tier",
        F.col("matched.valor_unitario").alias("inv_unit_cost"),
        F.col("matched.uuid").alias("inv_uuid"),
    )


FILLED_NUMERIC = ("canfac_edi", "ctonto_edi", "poriva_edi", "impiva_edi", "prieps_edi", "imieps_edi", "totfactura")


def fill_blanks(matched: DataFrame, scope: str | None = None) -> DataFrame:
    """Copies matched invoice values into blank ledger fields only, derives case
    cost and line amount, and counts the cells changed from blank. With
    ``scope`` (a boolean column) lines out of scope are left untouched."""
    in_scope = F.col(scope) if scope else F.lit(True)
    m = F.col("matched")
    is_match = m.isNotNull()
    before = {c: F.col(c) for c in config.EDI_NUMERIC_COLUMNS}
    updates = {}
    for ledger_col, inv_col in config.COPIED_FIELDS:
        if ledger_col == "uuid":
            continue
        updates[ledger_col] = F.when(is_match & F.col(ledger_col).isNull(), parse_number(m.getField(inv_col))).otherwise(
            F.col(ledger_col)
        )
    inv_uuid = trim_ws(m.getField("uuid"))
    updates["uuid"] = F.when(is_match & is_blank("uuid") & (inv_uuid != ""), inv_uuid).otherwise(F.col("uuid"))
    updates["factem_edi"] = F.when(is_match & F.col("factem_edi").isNull(), F.col("fact_empaq")).otherwise(
        F.col("factem_edi")
    )
    staged = matched.withColumns({f"_before_{c}": before[c] for c in before}).withColumn(
        "_before_uuid", F.col("uuid")
    )
    staged = staged.withColumns(updates)
    cost = F.col("ctonto_edi")
    pack = F.coalesce(F.col("factem_edi"), F.lit(0.0))
    qty = F.coalesce(F.col("canfac_edi"), F.lit(0.0))
    vat = F.coalesce(F.col("poriva_edi"), F.lit(0.0))
    staged = staged.withColumns(
        {
            "ctobto_edi": F.when(in_scope & cost.isNotNull() & F.col("ctobto_edi").isNull(), cost * pack).otherwise(
                F.col("ctobto_edi")
            ),
            "impart_edi": F.when(
                in_scope & cost.isNotNull() & F.col("impart_edi").isNull(), cost * pack * qty * (F.lit(1.0) + vat)
            ).otherwise(F.col("impart_edi")),
        }
    )
    changed = [
        (F.col(f"_before_{c}").isNull() & F.col(c).isNotNull()).cast("int") for c in config.EDI_NUMERIC_COLUMNS
    ]
    changed.append((is_blank("_before_uuid") & ~is_blank("uuid")).cast("int"))
    cells = changed[0]
    for c in changed[1:]:
        cells = cells + c
    return staged.withColumn("cells_filled", cells.cast("int")).drop(
        *[f"_before_{c}" for c in config.EDI_NUMERIC_COLUMNS], "_before_uuid"
    )


def match_metrics(filled: DataFrame, by=("vendor_id",)) -> DataFrame:
    """Lines, matches per tier, unmatched lines, match rate and cells filled."""
    agg = filled.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("match_tier") == "strong").alias("strong_matches"),
        F.count_if(F.col("match_tier") == "weak").alias("weak_matches"),
        F.sum("cells_filled").alias("cells_filled"),
    )
    matched = F.col("strong_matches") + F.col("weak_matches")
    return agg.select(
        *by,
        F.col("lines").cast("bigint"),
        F.col("strong_matches").cast("bigint"),
        F.col("weak_matches").cast("bigint"),
        (F.col("lines") - matched).cast("bigint").alias("unmatched"),
        F.when(F.col("lines") > 0, F.rint(matched / F.col("lines") * 1e4) / 1e4).otherwise(F.lit(0.0)).alias(
            "match_rate"
        ),
        F.coalesce(F.col("cells_filled"), F.lit(0)).cast("bigint").alias("cells_filled"),
    )
