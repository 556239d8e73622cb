"""Heuristic quality rules in pure Spark SQL, with failures recorded as a bitmask per document.

Scanning the text is the expensive step, so it is done once: :func:`build_ledger` produces the
*ledger*, a table of each document's metrics with a bit set for every rule that it fails. A
:class:`FilterPolicy` is just a mask over those bits, so applying another policy or running rule
ablations needs only the stored ledger.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from planloom.functions.expressions import let, literal, aliased_columns, struct
from planloom.llm.frames import TEXT, flatten_struct, temp_column_name

REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """A SQL failure condition on the text metrics. Stored ledgers rely on ``bit`` never changing."""

    bit: int
    name: str
    fails_if: str


# The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. The word-level
# thresholds are relaxed to allow for non-English text and short texts containing a phone number.
RULES = (
    QualityRule(0, "too_few_words", "n_words < 10"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 20 * n_words"),
    QualityRule(2, "short_words", "word_chars < 2 * n_words"),
    QualityRule(3, "long_words", "word_chars > 15 * n_words"),
    QualityRule(4, "many_symbols", "100 * n_symbols > 25 * n_words"),
    QualityRule(5, "few_alphabetic_words", "100 * n_letterless_words > 40 * n_words"),
    QualityRule(6, "shouting", "2 * n_capitals > word_chars"),
    QualityRule(7, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    QualityRule(8, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    QualityRule(9, "ellipsis_lines", "100 * n_ellipsis_lines > 30 * n_lines"),
    QualityRule(10, "short_text", "n_words < 50"),
    QualityRule(11, "huge_text", "n_words > 100000"),
)


@dataclass(frozen=True)
class FilterPolicy:
    """A versioned set of rules. A document is kept only if it passes all of them."""

    version: str
    rules: Sequence[QualityRule]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum({1 << rule.bit for rule in self.rules})

    @property
    def rejects(self) -> str:
        """A SQL predicate that is true for the ledger rows this policy rejects."""
        return f"(failed_bits & {self.mask}L) <> 0"


BASE_POLICY = FilterPolicy("base-1", RULES[:2])
STANDARD_POLICY = FilterPolicy("standard-1", (*RULES[:7], *RULES[8:10]))
STRICT_POLICY = FilterPolicy("strict-1", RULES)


def build_ledger(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Replace ``text`` with its metrics and ``failed_bits``, row by row and without a shuffle.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Null text is treated as
    empty: all its metrics are zero, so it fails the minimum word count rules.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    metrics_col = temp_column_name()
    # The explode stops the optimiser from inlining the metrics into every rule that uses them.
    ledger = docs.selectExpr(
        "* EXCEPT (text)", f"explode(array({_metrics_expression()})) AS {metrics_col}"
    )
    bit_exprs = [f"IF({rule.fails_if}, {1 << rule.bit}L, 0L)" for rule in rules]
    return flatten_struct(ledger, metrics_col).withColumn(
        "failed_bits", expr(" | ".join(["0L", *bit_exprs]))
    )


def apply_policy(
    ledger: DataFrame, policy: FilterPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag, and the names of the policy's ``failed_rules``."""
    name_exprs = (
        f"IF(getbit(failed_bits, {r.bit}) = 1, {literal(r.name)}, NULL)"
        for r in policy.rules
    )
    failed_rules = (
        f"CAST(array_compact(array({', '.join(name_exprs)})) AS ARRAY<STRING>)"
    )
    return ledger.withColumns(
        {
            "policy": lit(policy.version),
            "kept": ~expr(policy.rejects),
            "failed_rules": expr(failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame,
    policies: Sequence[FilterPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
) -> DataFrame:
    """Compute the impact of each rule in each policy, in one aggregation over distinct bitmasks.

    ``n_kept`` documents pass the policy and ``n_failing`` fail the rule. Removing the rule would
    keep ``n_regained`` more documents, containing ``words_regained`` words. ``implied_bits`` marks
    the policy's other rules that reject every document this rule rejects; any one of them makes it
    redundant. An empty ledger returns no rows.
    """
    bitmask_counts = ledger.groupBy("failed_bits").agg(
        *aliased_columns(n="count(*)", n_words="sum(n_words)")
    )
    rule_structs = ", ".join(
        f"struct({literal(policy.version)}, {policy.mask}L, {literal(rule.name)}, {1 << rule.bit}L)"
        for policy in policies
        for rule in policy.rules
    )
    fails_rule = "(failed_bits & bit) <> 0"
    fails_only_rule = "(failed_bits & mask) = bit"
    return (
        bitmask_counts.selectExpr(
            "*", f"inline(array({rule_structs})) AS (policy, mask, rule, bit)"
        )
        .groupBy("policy", "rule")
        .agg(
            *aliased_columns(
                n_kept="sum(IF((failed_bits & mask) = 0, n, 0))",
                n_failing=f"sum(IF({fails_rule}, n, 0))",
                n_regained=f"sum(IF({fails_only_rule}, n, 0))",
                words_regained=f"sum(IF({fails_only_rule}, n_words, 0))",
                implied_bits=f"nvl(bit_and(failed_bits & mask & ~bit) FILTER (WHERE {fails_rule}), 0)",
            )
        )
    )


def _metrics_expression() -> str:
    """Build a SQL struct of all the metrics used by the rules. The text is split only once."""
    metrics = {
        "n_words": "size(_words)",
        "word_chars": "length(concat_ws('', _words))",
        "n_symbols": "regexp_count(_text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(_text, r'\p{Lu}')",
        "n_letterless_words": r"size(filter(_words, _word -> NOT _word RLIKE r'\p{L}'))",
        "n_repeat_words": _count_words_in_repeated_windows("_words", REPEAT_WINDOW),
        "n_lines": "size(_lines)",
        "n_dup_lines": "size(_lines) - size(array_distinct(_lines))",
        "n_bullet_lines": _count_lines("left(ltrim(_line), 2) RLIKE '[-*•] '"),
        "n_ellipsis_lines": _count_lines(r"right(_line, 4) RLIKE r'(\.{3}|…)\s?$'"),
    }
    body = struct(f"CAST({sql} AS BIGINT) AS {name}" for name, sql in metrics.items())
    body = let("_words", r"regexp_extract_all(_text, r'[^\x20\x09-\x0D]+', 0)", body)
    lines = r"filter(split(_text, '\n'), _line -> _line RLIKE r'[^\x20\x09-\x0D]')"
    return let("_text", TEXT, let("_lines", lines, body))


def _count_lines(condition: str) -> str:
    return f"size(filter(_lines, _line -> {condition}))"


def _count_words_in_repeated_windows(words: str, width: int) -> str:
    """Build a SQL expression counting the words covered by duplicate n-grams of ``width`` words."""
    n_windows = f"size({words}) - {width - 1}"
    shifted_slices = ", ".join(
        f"slice({words}, {n + 1}, {n_windows})" for n in range(width)
    )
    hashes = f"transform(arrays_zip({shifted_slices}), _window -> xxhash64(_window))"
    window = f"concat_ws(' ', slice({words}, _n + 1, {width}))"
    # Sorting makes duplicate windows adjacent. The sort compares words only when hashes are equal.
    entry = f"named_struct('hash', _hash, 'words', {window}, 'start', _n)"
    sorted_entries = f"sort_array(transform(_hashes, (_hash, _n) -> {entry}))"
    is_duplicate = (
        "_entry.words IN (get(_sorted, _n - 1).words, get(_sorted, _n + 1).words)"
    )
    duplicates = f"filter(_sorted, (_entry, _n) -> {is_duplicate})"
    starts = let("_sorted", sorted_entries, f"sort_array({duplicates}.start)")
    # Count each window's words only up to the next window's start, so overlaps count once. For the
    # last window the next start is null, which ``least`` ignores.
    word_counts = f"transform(_starts, (_start, _n) -> least({width}, get(_starts, _n + 1) - _start))"
    n_covered = let(
        "_starts", starts, f"aggregate({word_counts}, 0, (_sum, _more) -> _sum + _more)"
    )
    count_expr = f"IF(size(array_distinct(_hashes)) = size(_hashes), 0, {n_covered})"
    return f"IF(size({words}) <= {width}, 0, {let('_hashes', hashes, count_expr)})"
