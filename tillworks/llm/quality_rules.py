"""Rule-based quality filtering, with rule failures stored as a bitmask.

Texts are scanned once: every rule is evaluated, and its result is stored as one bit alongside the
text metrics. A policy is a mask over those bits, so applying another policy version or running a
rule ablation only takes bitwise operations on the small results table.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.sql import comma_list, named
from tillworks.llm.measurements import DEFAULT_BLOCKLIST, measure_text
from tillworks.llm.tables import read_corpus, store

# Maps each rule name to its failure condition. A rule's position determines its bit, and persisted
# results depend on that, so add new rules at the end. Most thresholds are those published for the
# Gopher corpus (Rae et al., 2021).
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "repeated_line_words": "100 * dup_line_words > 30 * n_words",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "shouting": "100 * n_capitals > 40 * word_chars",
    "few_letters": "100 * (n_symbols + n_digits + n_stops + n_other_marks) > 30 * word_chars",
    "abusive": "n_blocked_words >= 2 AND 100 * n_blocked_words >= n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document that fails any of them is rejected."""

    version: int
    rules: frozenset[str]

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum(RULE_BITS[rule] for rule in self.rules)

    @property
    def keeps(self) -> str:
        """SQL predicate on the rule results that is true for documents passing this policy."""
        return f"(failures & {self.mask}) = 0"


MINIMAL_POLICY = Policy(1, frozenset({"too_short", "repeated_phrases"}))
# Avoid false positives: books are long, and good pages can repeat a few short lines.
STANDARD_POLICY = Policy(2, frozenset(RULES) - {"too_long", "repeated_lines"})
STRICT_POLICY = Policy(3, frozenset(RULES))


def evaluate_rules(
    docs: DataFrame, blocked_words: Sequence[str] = DEFAULT_BLOCKLIST
) -> DataFrame:
    """Return ``doc_id``, all full-text metrics and the ``failures`` bitmask for each row.

    Null or empty text has all-zero metrics and fails only ``too_short``. Rows are evaluated
    independently, including duplicates. A value exactly at a threshold passes.
    """
    return _entries(docs, F.col("doc_id"), blocked_words)


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add ``policy_version``, ``kept`` and ``reasons`` (the policy rules that failed)."""
    return rule_results.withColumns(
        {
            "policy_version": F.lit(policy.version),
            "kept": F.expr(policy.keeps),
            "reasons": F.expr(_decode_rule_names(f"failures & {policy.mask}")),
        }
    )


def ablate(rule_results: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Report the effect of toggling each rule in the policy, omitting rules that never fail.

    ``failed`` counts the documents that fail the rule. ``decided`` and ``decided_words`` are the
    document and word counts for those that no other policy rule rejects: removing a rule that is
    ``in_policy`` would keep them, and adding one that is not would reject them. ``always_with``
    lists the other rules that fail whenever this one does.
    """
    counts_by_mask = rule_results.groupBy("failures").agg(
        *named(docs="count(*)", words="sum(n_words)")
    )
    rules = comma_list(
        f"struct('{rule}' AS rule, {bit}L AS bit)" for rule, bit in RULE_BITS.items()
    )
    failed = counts_by_mask.selectExpr("*", f"inline(array({rules}))").where(
        "(failures & bit) != 0"
    )
    passes_other_rules = f"(failures & {policy.mask} & ~bit) = 0"
    effects = failed.groupBy(
        "rule", *named(in_policy=f"(bit & {policy.mask}) != 0")
    ).agg(
        *named(
            failed="sum(docs)",
            decided=f"sum(if({passes_other_rules}, docs, 0))",
            decided_words=f"sum(if({passes_other_rules}, words, 0))",
            always_with="bit_and(failures & ~bit)",
        )
    )
    return effects.withColumn("always_with", F.expr(_decode_rule_names("always_with")))


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = STANDARD_POLICY,
    blocked_words: Sequence[str] = DEFAULT_BLOCKLIST,
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Requires no shuffle."""
    rule_results = _entries(docs, F.struct("*").alias("row"), blocked_words)
    return rule_results.where(policy.keeps).select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics and results under the minimal and standard policies."""
    return apply_policy(store(evaluate_rules(read_corpus(spark, data_dir)))).selectExpr(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        f"NOT {MINIMAL_POLICY.keeps} AS base_failed",
        "kept",
        "failures",
        "array_join(reasons, ',') AS reasons",
    )


def _entries(
    docs: DataFrame, passthrough_col: Column, blocked_words: Sequence[str]
) -> DataFrame:
    metrics = docs.select(
        passthrough_col, measure_text("text", blocked_words).alias("measures")
    )
    mask_expr = " | ".join(
        f"if({RULES[rule]}, {bit}L, 0L)" for rule, bit in RULE_BITS.items()
    )
    return (
        metrics.select("*", "measures.*")
        .drop("measures")
        .selectExpr("*", f"{mask_expr} AS failures")
    )


def _decode_rule_names(mask_expr: str) -> str:
    names = (
        f"if(({mask_expr} & {bit}) != 0, '{rule}', NULL)"
        for rule, bit in RULE_BITS.items()
    )
    return f"array_compact(array({comma_list(names)}))"
