"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

A naive Bayes classifier gives each document a posterior over domains, and its tokens count towards
each domain in that proportion. They also count in full towards its known source. Each document gets
a sampling rate, fitted by projected gradient descent on the squared residuals of all expected token
totals. Everything runs as Spark SQL. Only one total per domain is collected to the driver; source
totals stay in a table, so the number of sources is unbounded.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from planloom.functions.expressions import literal, lookup, aliased_columns
from planloom.llm.corpus import hash_sample
from planloom.llm.frames import ROW_KEY, temp_column_name, with_lookup_columns
from planloom.llm.scratch import ScratchDir, stored
from planloom.operators.joins import skew_join

MAX_EXAMPLES = 10_000
MAX_DOMAINS = 64
WORD_BUCKETS = 2**15

# Broadcast the residuals for up to this many sources. Above that, use a shuffle join.
BROADCAST_SOURCES = 50_000

# Every token counts twice, for a domain and for a source, so any step size below 1 converges.
STEP_SIZE = 0.7
MAX_STEPS = 100
STEPS_PER_CHECKPOINT = 12

# The fit has converged when a step changes no total by more than this fraction of the budget.
TOLERANCE = 2e-4

_WORDS = r"split(text, r'\s+')"
_BUCKET = f"IF(word <> '', pmod(hash(word), {WORD_BUCKETS}), NULL)"


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model: ``domains``, their log priors, and log likelihoods per word ``bucket``."""

    domains: Sequence[str]
    log_priors: Sequence[float]
    likelihoods: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    """The target composition of the mixed corpus.

    Weights are relative, and unlisted names have weight zero. The source key None covers all
    unlisted and null sources as one group. Weights that are not specified default to the corpus's
    token totals raised to the power ``flattening``. ``budget`` is a fraction of the corpus's tokens,
    and ``max_rate`` caps the expected number of copies of a document.
    """

    domain_weights: Mapping[str, float] | None = None
    source_weights: Mapping[str | None, float] | None = None
    flattening: float = 0.5
    budget: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self):
        weights = [
            *(self.domain_weights or {}).values(),
            *(self.source_weights or {}).values(),
        ]
        if not all(
            0 <= value < math.inf for value in (*weights, self.budget, self.max_rate)
        ):
            raise ValueError("weights, budget and rate must be finite and not negative")


def fit_domain_model(
    labelled: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DomainModel:
    """Fit a model predicting ``domain`` from ``text`` on at most ``max_examples`` distinct rows.

    Rows are sampled by hash, and those with a null in either column are ignored. If no rows remain,
    the model has the single domain ``unknown``.
    """
    rows = labelled.filter("text IS NOT NULL AND domain IS NOT NULL")
    rows = rows.selectExpr("xxhash64(text, domain) AS pick", "text", "STRING(domain)")
    with ScratchDir(labelled.sparkSession) as scratch:
        sampled_keys = hash_sample(
            scratch.store(rows.select("pick").distinct()), "pick", max_examples
        )
        examples = scratch.store(
            rows.join(broadcast(sampled_keys), "pick").dropDuplicates(["pick"])
        )
        domain_sizes = (
            examples.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
        )
        if len(domain_sizes) > MAX_DOMAINS:
            raise ValueError(f"there may be at most {MAX_DOMAINS} domains")
        domain_sizes = dict(domain_sizes) or {"unknown": 1}
        count_exprs = {
            f"n{i}": f"count_if(domain = {literal(name)})"
            for i, name in enumerate(domain_sizes)
        }
        buckets, totals = scratch.store_with(
            examples.selectExpr("domain", f"explode({_WORDS}) AS word")
            .filter("word <> ''")
            .groupBy(expr(f"{_BUCKET} AS bucket"))
            .agg(*aliased_columns(**count_exprs)),
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        )
        smoothed = (
            f"ln(({name} + 1) / {totals[name] + WORD_BUCKETS})" for name in count_exprs
        )
        likelihoods = stored(
            buckets.selectExpr("bucket", f"array({', '.join(smoothed)}) AS logs")
        )
    return DomainModel(
        list(domain_sizes), list(map(math.log, domain_sizes.values())), likelihoods
    )


def plan_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add sampling plan columns to a DataFrame with ``doc_id``, ``text`` and ``source``.

    Adds ``n_tokens`` (word count), ``posteriors`` by domain, the fitted sampling ``rate``, and an
    integer number of ``copies`` drawn by hash with that mean. If the targets cannot all be met, the
    rates are the least-squares solution. A null or empty text has no tokens and rate zero. Rows that
    are duplicates in all three columns are each counted, and get the same result.
    """
    join_key = f"struct({ROW_KEY} AS row_key, source)"
    with ScratchDir(docs.sparkSession) as scratch:
        members = scratch.store(_compute_domain_posteriors(docs, model))
        rates = _fit_rates(members, model.domains, config, scratch)

        posterior_entries = ", ".join(
            f"{literal(name)}, p{i}" for i, name in enumerate(model.domains)
        )
        uniform_draw = (
            f"shiftrightunsigned(xxhash64(row_key, {config.seed}), 32) / pow(2, 32)"
        )
        plan = rates.withColumn("rate", expr("IF(n_tokens > 0, rate, 0)")).selectExpr(
            "struct(row_key, source) AS key",
            "n_tokens DIV n_rows AS n_tokens",
            f"map({posterior_entries}) AS posteriors",
            "rate",
            f"INT(floor(rate + {uniform_draw})) AS copies",
        )
        return with_lookup_columns(docs, join_key, stored(plan))


def apply_mixture(planned: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row from :func:`plan_mixture` ``copies`` times."""
    copy_col = temp_column_name()
    return planned.selectExpr(
        "*", f"explode(array_repeat(0, copies)) AS {copy_col}"
    ).drop(copy_col)


def _compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Compute ``n_rows``, total ``n_tokens`` and posteriors ``p0``, ``p1``, ... per distinct row.

    Words are aggregated map-side, so only one row per document is shuffled.
    """
    domain_indices = range(len(model.domains))
    log_likelihoods = (
        docs.selectExpr(f"{ROW_KEY} AS row_key", "source", "text")
        .selectExpr("row_key", "source", f"posexplode_outer({_WORDS}) AS (place, word)")
        .withColumn("bucket", expr(_BUCKET))
        # Safe to broadcast: the model has at most WORD_BUCKETS rows.
        .join(broadcast(model.likelihoods), "bucket", "left")
        .groupBy("row_key", "source")
        .agg(
            *aliased_columns(
                n_rows="count_if(coalesce(place, 0) = 0)", n_tokens="count(bucket)"
            ),
            *aliased_columns(
                **{f"log{i}": f"coalesce(sum(logs[{i}]), 0)" for i in domain_indices}
            ),
        )
    )
    # Words are not independent, so damp the evidence to grow with the square root of the length.
    # This keeps the posteriors of mixed documents from collapsing to a single domain.
    damping = "sqrt(greatest(n_tokens, 1) * n_rows)"
    logits = {
        f"log{i}": expr(f"log{i} / {damping} + {prior}D")
        for i, prior in enumerate(model.log_priors)
    }
    posteriors = [f"odds[{i}] / all_odds AS p{i}" for i in domain_indices]
    odds = [
        f"exp(log{i} - array_max(array({', '.join(logits)})))" for i in domain_indices
    ]
    return (
        log_likelihoods.withColumns(logits)
        .selectExpr("*", f"array({', '.join(odds)}) AS odds")
        .selectExpr(
            "*", "aggregate(odds, 0D, (total, more) -> total + more) AS all_odds"
        )
        .selectExpr("row_key", "source", "n_rows", "n_tokens", *posteriors)
    )


def _fit_rates(
    members: DataFrame,
    domains: Sequence[str],
    config: MixtureConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Fit bounded sampling rates that minimise the sum of ``(expected - target) ** 2 / available``.

    Each step is one aggregation. Gradients are taken per token, so updates do not depend on document
    length, and rates start uniform and stay as uniform as the targets allow. Rates are checkpointed
    periodically; steps since the last checkpoint are replayed from their residuals (``misses``).
    """
    pool_expr, weight_expr = _source_pool_expressions(config)
    members = members.selectExpr("*", f"{pool_expr} AS pool", "1D AS rate")
    sum_exprs = {f"n{i}": f"coalesce(sum(n{i}), 0)" for i in range(len(domains))}
    pools = _compute_expected_tokens(members, len(domains)).selectExpr(
        "*", f"{weight_expr} AS weight"
    )
    pools, metrics = scratch.store_with(
        pools, n_pools="count(*)", weight="sum(weight)", **sum_exprs
    )
    should_broadcast = metrics["n_pools"] <= BROADCAST_SOURCES
    available = [metrics[name] for name in sum_exprs]
    budget = config.budget * sum(available)
    shares = _compute_domain_shares(domains, available, config)

    initial_rate = min(config.budget, config.max_rate)
    totals = [initial_rate * n for n in available]
    pools = pools.selectExpr(
        "pool",
        "total AS available",
        f"{budget / (metrics['weight'] or 1)}D * weight AS target",
        f"{initial_rate}D * total AS total",
    )
    checkpoint = members.withColumn("rate", lit(float(initial_rate)))
    gradients = []
    for _ in range(MAX_STEPS):
        # Round away floating-point noise from Spark's summation order, so runs are deterministic.
        residual = "round((total - target) / greatest(available, 1), 8)"
        residuals = (
            f"array_append(misses, {residual})" if gradients else f"array({residual})"
        )
        pools = pools.selectExpr(
            "pool", "available", "target", "total AS last", f"{residuals} misses"
        )
        pools = broadcast(pools) if should_broadcast else pools
        domain_gradient = " + ".join(
            f"p{i} * {(total - budget * share) / max(n, 1):.8f}D"
            for i, (total, share, n) in enumerate(zip(totals, shares, available))
        )
        gradients.append(f"{domain_gradient} + misses[{len(gradients)}]")
        rates = _apply_gradient_steps(checkpoint, pools, gradients, config.max_rate)
        if len(gradients) == STEPS_PER_CHECKPOINT:
            checkpoint = rates = scratch.store(rates)
            gradients = []

        pools = skew_join(
            _compute_expected_tokens(rates, len(domains)),
            pools,
            ["pool"],
            nulls_match=True,
        )
        pools, metrics = scratch.store_with(
            pools, moved="coalesce(max(abs(total - last)), 0)", **sum_exprs
        )
        previous_totals, totals = totals, [metrics[name] for name in sum_exprs]
        deltas = [
            metrics["moved"],
            *(abs(new - old) for new, old in zip(totals, previous_totals)),
        ]
        if max(deltas) <= TOLERANCE * budget:
            break
    return rates


def _source_pool_expressions(config: MixtureConfig) -> tuple[str, str]:
    """Return SQL expressions for a row's ``pool`` (sources sharing a target) and a pool's weight."""
    if config.source_weights is None:
        return "source", f"IF(total > 0, pow(total, {config.flattening}D), 0D)"
    named_weights = {
        name: weight
        for name, weight in config.source_weights.items()
        if name is not None
    }
    pool_expr = "STRING(NULL)"
    weight_expr = f"{config.source_weights.get(None, 0)}D"
    if named_weights:
        pool_expr = (
            f"IF(source IN ({', '.join(map(literal, named_weights))}), source, NULL)"
        )
        weight_expr = lookup("pool", named_weights, default=weight_expr)
    return pool_expr, f"IF(total > 0, {weight_expr}, 0D)"


def _compute_domain_shares(
    domains: Sequence[str], available: Sequence[float], config: MixtureConfig
) -> list[float]:
    """Return each domain's share of the budget, which is zero for domains without tokens."""
    configured_weights = config.domain_weights
    weights = [
        (
            0
            if not n
            else (
                n**config.flattening
                if configured_weights is None
                else configured_weights.get(name, 0)
            )
        )
        for name, n in zip(domains, available)
    ]
    return [weight / (sum(weights) or 1) for weight in weights]


def _apply_gradient_steps(
    rates: DataFrame, pools: DataFrame, gradients: Sequence[str], max_rate: float
) -> DataFrame:
    """Apply one descent step per gradient, clipping the rates to ``[0, max_rate]`` after each."""
    rates = skew_join(rates, pools.select("pool", "misses"), ["pool"], nulls_match=True)
    for gradient in gradients:
        projected = (
            f"least(greatest(rate - {STEP_SIZE}D * ({gradient}), 0D), {max_rate}D)"
        )
        rates = rates.withColumn("rate", expr(projected))
    return rates.drop("misses")


def _compute_expected_tokens(rates: DataFrame, n_domains: int) -> DataFrame:
    """Compute the expected tokens per ``pool``, in ``total`` and by domain (``n0``, ``n1``, ...)."""
    sum_exprs = {f"n{i}": f"sum(rate * n_tokens * p{i})" for i in range(n_domains)}
    return rates.groupBy("pool").agg(
        *aliased_columns(total="sum(rate * n_tokens)", **sum_exprs)
    )
