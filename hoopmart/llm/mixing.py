"""Mix sources to target weights with exact word counts, using only Spark expressions.

Each source's documents are ordered pseudo-randomly by a hash. A source's word budget is split into full epochs and a
remainder, which is filled from the start of that order using prefix sums of the document sizes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.text import literal
from hoopmart.llm.corpus import persist_result, get_unique_column_name, with_text
from hoopmart.operators.frames import aggregate, with_global_aggregate
from hoopmart.operators.ordered import OrderedGroups, number_rows

# Wrapping the source in a struct makes the join key null-safe.
_SOURCE_KEY_EXPR = "struct(source) AS source_key"


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: ``share`` is the fraction of all words to sample, ``max_epochs`` the limit on passes per source."""

    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    @property
    def key(self) -> str:
        return f"xxhash64({self.seed}, doc_id, text)"


def assign_cyclic_weights(
    documents: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code point order, nulls last."""
    distinct_sources = persist_result(
        documents.selectExpr("source", "source IS NULL AS is_null").distinct()
    )
    sources = number_rows(distinct_sources, "number", ["is_null", "source"])
    weights_sql = ", ".join(literal(float(weight)) for weight in cycle)
    return sources.selectExpr(
        "source", f"array({weights_sql})[int((number - 1) % {len(cycle)})] AS weight"
    )


def plan_mix(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many words to sample from each (``doc_id``, ``source``, ``text``) row.

    Returns ``doc_id``, ``size`` (words delimited by ASCII whitespace), the source's ``source_size`` and ``target``,
    ``taken`` (including repeats) and ``source``. Targets are proportional to ``weights`` (``source``, ``weight``); any
    excess over a source's epoch limit is redistributed to the other sources by weight. Each source contributes exactly
    its rounded target, and the result is deterministic.

    Null text has size 0, and a null source is treated as a separate source. Sources without a positive weight
    contribute nothing; duplicate weight entries are summed. Duplicate rows share a sort key; if the cutoff falls on
    that key, they split the remaining words equally, rounded down. Other columns are ignored, and empty input produces
    empty output.
    """
    sizes = _compute_document_sizes(documents, config)
    last_epoch_words = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(cut_words, size) ELSE 0 END"
    taken_expr = f"epochs * size + {last_epoch_words}"
    df = sizes.join(_compute_source_cutoffs(sizes, weights, config), "source_key")
    return df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        f"{taken_expr} AS taken",
        "source_key.source",
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the corpus described by ``plan_mix``, with one row per sampled document and zero-based ``epoch``.

    The document at a source's cutoff is truncated in its last epoch. An existing ``epoch`` column is overwritten.
    Text is not shuffled as long as the per-source table is small enough for Spark to broadcast.
    """
    cutoff_col = get_unique_column_name(documents, "cut")
    cutoffs = _compute_source_cutoffs(
        _compute_document_sizes(documents, config), weights, config
    ).selectExpr(f"struct(*) AS {cutoff_col}")
    df = documents.join(cutoffs, F.expr(f"source <=> {cutoff_col}.source_key.source"))
    in_last_epoch = f"{config.key} < {cutoff_col}.cut_key OR ({config.key} = {cutoff_col}.cut_key AND {cutoff_col}.cut_words > 0)"
    num_epochs = f"int({cutoff_col}.epochs) + IF({in_last_epoch}, 1, 0)"
    df = df.withColumn(
        "epoch", F.expr(f"explode(slice(sequence(0, {num_epochs}), 1, {num_epochs}))")
    )
    prefix_pattern = (
        f"concat({literal(r'\A(?:\s*+\S++){')}, {cutoff_col}.cut_words, '}}+')"
    )
    is_truncated = (
        f"epoch = {cutoff_col}.epochs AND {config.key} = {cutoff_col}.cut_key"
    )
    return with_text(
        df, f"IF({is_truncated}, regexp_extract(text, {prefix_pattern}, 0), text)"
    ).drop(cutoff_col)


def _compute_document_sizes(documents: DataFrame, config: MixConfig) -> DataFrame:
    size_expr = f"bigint(coalesce(regexp_count(text, {literal(r'\S+')}), 0))"
    return persist_result(
        documents.selectExpr(
            "doc_id", _SOURCE_KEY_EXPR, f"{config.key} AS key", f"{size_expr} AS size"
        )
    )


def _allocate_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` by water-filling: its weight times a common level, capped at its epoch limit.

    Sources saturate in order of their limit-to-weight ratio. For each source, assuming that only the preceding sources
    are saturated gives a lower bound on the level. The bound is tight when the assumption is correct, so the level is
    the maximum of these bounds.
    """
    sources = sources.selectExpr("*", f"{config.max_epochs} * source_size AS most")
    sources = sources.selectExpr("*", "try_divide(most, weight) AS fills_at")
    ordered = OrderedGroups.of(sources, [], ["fills_at", "source_key"])
    df = ordered.running_totals(full="IF(weight > 0, most, 0)", passed="weight").rows
    df = with_global_aggregate(
        with_global_aggregate(df, "words", "sum(source_size)"),
        "all_weight",
        "max(passed)",
    )
    bound_expr = f"try_divide({literal(float(config.share))} * words - (full - most), all_weight - passed + weight)"
    df = with_global_aggregate(
        persist_result(
            df.selectExpr("*", f"IF(weight > 0, {bound_expr}, 0D) AS bound")
        ),
        "level",
        "max(bound)",
    )
    return df.selectExpr(
        "source_key",
        "source_size",
        "n_rows",
        "least(double(most), level * weight) AS target",
    )


def _compute_source_cutoffs(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's full ``epochs`` and where its partial epoch ends: ``cut_words`` words into ``cut_key``."""
    source_weights = aggregate(
        weights.filter("weight > 0"), [_SOURCE_KEY_EXPR], "sum(weight) AS weight"
    )
    totals = aggregate(
        sizes, ["source_key"], "sum(size) AS source_size", "count(*) AS n_rows"
    )
    sources = totals.join(source_weights, "source_key", "left").withColumn(
        "weight", F.expr("double(coalesce(weight, 0))")
    )
    budget = "bigint(round(target))"
    epoch_size = "greatest(source_size, 1)"
    budgets = _allocate_source_targets(persist_result(sources), config).selectExpr(
        "*", f"{budget} DIV {epoch_size} AS epochs", f"{budget} % {epoch_size} AS rest"
    )
    prefix_sums = _compute_prefix_sums(sizes, budgets).join(
        budgets.select("source_key", "rest"), "source_key"
    )
    cutoffs = prefix_sums.filter("before < rest AND rest <= before + size")
    cutoffs = cutoffs.selectExpr(
        "source_key", "key AS cut_key", "(rest - before) DIV copies AS cut_words"
    )
    return persist_result(budgets.join(cutoffs, "source_key", "left"))


def _compute_prefix_sums(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute the total ``size``, row count (``copies``) and exclusive prefix sum (``before``) per source and key.

    Keys are uniformly distributed, so equal-width key ranges form balanced buckets. With sqrt(n) buckets for a source
    of n rows, neither the sort within a bucket nor the sum across buckets gives a task more than about sqrt(n) rows.
    """
    key_range_expr = (
        "floor((key / 18446744073709551616D + 0.5D) * ceil(sqrt(n_rows))) AS key_range"
    )
    bucketed = sizes.join(
        sources.select("source_key", "n_rows"), "source_key"
    ).selectExpr("*", key_range_expr)
    bucket_offsets = aggregate(
        bucketed, ["source_key", "key_range"], "sum(size) AS size"
    ).selectExpr(
        "source_key",
        "key_range",
        "sum(size) OVER (PARTITION BY source_key ORDER BY key_range) - size AS earlier",
    )
    key_totals = aggregate(
        bucketed,
        ["source_key", "key_range", "key"],
        "sum(size) AS size",
        "count(*) AS copies",
    )
    offset_in_bucket = (
        "sum(size) OVER (PARTITION BY source_key, key_range ORDER BY key) - size"
    )
    return key_totals.join(bucket_offsets, ["source_key", "key_range"]).selectExpr(
        "*", f"earlier + {offset_in_bucket} AS before"
    )
