"""Quality rules kept as a ledger of failure bits.

Each rule is evaluated once per document. The ledger keeps what was measured
and one bit per failed rule, so that any policy (a named set of rules) can be
applied, compared or changed later without reading the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoup.llm.columns import let, words

WINDOW = 8

# Rule name -> condition on the measurements under which a document fails it.
# A rule's place in this table is its bit; new rules go to the end.
RULES = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "n_exclamations > n_words",
    "long_words": "word_chars > 40 * n_words",
}

# Policy version -> the rules that reject a document under it.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "1": tuple(RULES),
}


def _repeat_words(tokens: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    hashes = F.transform(tokens, lambda word: F.xxhash64(word))
    windows = let(
        hashes,
        lambda h: F.transform(
            F.sequence(F.lit(0), F.size(h) - WINDOW),
            lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]),
        ),
    )

    def covered(found: Column) -> Column:
        placed = F.array_sort(F.transform(found, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        starts = let(
            placed,
            lambda p: F.array_sort(
                F.transform(
                    F.filter(
                        F.transform(
                            p,
                            lambda x, k: F.struct(
                                x["i"].alias("i"),
                                (
                                    F.coalesce(F.get(p, k - 1)["w"] == x["w"], F.lit(False))
                                    | F.coalesce(F.get(p, k + 1)["w"] == x["w"], F.lit(False))
                                ).alias("twice"),
                            ),
                        ),
                        lambda x: x["twice"],
                    ),
                    lambda x: x["i"],
                )
            ),
        )
        # A window adds the words up to the next repeated window's start, eight at most.
        return let(
            starts,
            lambda s: F.aggregate(
                F.transform(s, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )

    counted = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(tokens) > WINDOW, counted).otherwise(0).cast("long")


def _measurements(text: Column) -> Column:
    """A struct of everything the rules look at."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_words = let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )
    by_lines = let(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        ),
    )
    return F.struct(
        by_words.alias("words"),
        by_lines.alias("lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(body, F.lit("!")).cast("long").alias("n_exclamations"),
    )


def rule_ledger(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: ``doc`` (the row as it came, so no column name can
    clash), the measurements and ``failed_rules``, one bit per rule of ``RULES``.

    A null text counts as empty and fails ``few_words``. Repeated rows are judged
    each for itself; an empty table gives an empty ledger.
    """
    measured = documents.select(F.struct("*").alias("doc"), _measurements(F.col(text)).alias("m")).select(
        "doc", "m.words.*", "m.lines.*", "m.n_symbols", "m.n_exclamations"
    )
    bits = [F.when(F.expr(rule), F.lit(1 << bit)).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents failing it (``failed``) and those
    that would be kept without it (``only_this``). One pass over the failure bits."""
    mask = policy_mask(policy)
    failed = F.col("failed_rules").bitwiseAND(F.lit(mask))
    bits = {rule: 1 << bit for bit, rule in enumerate(RULES) if mask >> bit & 1}
    counts = ledger.agg(
        F.array(
            *[
                F.struct(
                    F.lit(rule).alias("rule"),
                    F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias("failed"),
                    F.count_if(failed == bit).alias("only_this"),
                )
                for rule, bit in bits.items()
            ]
        ).alias("rules")
    )
    return counts.select(F.inline("rules"))
