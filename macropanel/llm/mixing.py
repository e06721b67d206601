"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), balanced on word count.

A source's target sets the expected number of copies of each of its documents, for example 1.4. The
integer part is always included. For the fractional part, pairs of documents randomly transfer their
word allocations until one of the two is either selected for an extra copy or rejected. Each step preserves
the total word count and each document's inclusion probability, so a source misses its target by at most
half a document.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import (
    ROW_KEY,
    WORD_PATTERN,
    ScratchColumns,
    row_key,
    text_or_empty,
)
from macropanel.operators.ordering import with_row_index
from macropanel.scratch import staged

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]
# Approximate number of documents per node of the reduction tree.
FAN_IN = 256


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a weight function that looks up each source's weight by name."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("weights must not be negative")
    weight_cases = [
        F.when(F.col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*weight_cases, F.lit(float(default)))
    )


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that assigns weights round-robin to sources in code point order, nulls last."""
    if min(weights) < 0:
        raise ValueError("weights must not be negative")

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked, _ = with_row_index(
            sources.withColumn("unnamed", F.isnull("source")),
            ["unnamed", "source"],
            "rank",
        )
        weight = F.lit([float(weight) for weight in weights])[
            F.col("rank") % len(weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    volume: float,
    max_epochs: float,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of copies of each row without shuffling any text.

    A budget of ``volume`` times the corpus word count is split across sources by weight. Each target is capped at
    ``max_epochs`` times the source's word count, and the excess is redistributed to the other sources. Each output
    row has ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and the row key. The result
    depends only on the input rows and the seed.

    A null source is treated as its own source. Texts with no words are never sampled. Duplicate rows
    each count towards their source's size and all get the same number of copies.
    """
    if volume < 0 or max_epochs < 0 or fan_in < 2:
        raise ValueError(
            "volume and max_epochs must not be negative, and fan_in must be at least 2"
        )
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    document_sizes = staged(
        documents.select(
            *row_key("source"), "doc_id", "source", word_count.alias("size")
        )
    )
    sources = staged(
        document_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("rows")
        )
    )
    targets = _with_targets(weight_fn(sources), volume, max_epochs).select(
        "source", "source_size", "rows", "target"
    )

    scratch = ScratchColumns(document_sizes)
    source_stats = scratch.look_up([F.col("source")], targets, usually_small=True)
    epochs = F.when(
        F.col("size") > 0, source_stats["target"] / source_stats["source_size"]
    ).otherwise(0.0)
    document_epochs = scratch.finish(
        epochs=epochs,
        **{name: source_stats[name] for name in ("source_size", "rows", "target")}
    )

    candidates = (
        document_epochs.filter(F.col("epochs") % 1 > 0)
        .groupBy("source", "rows", "epochs", *ROW_KEY)
        .agg(F.sum("size").alias("size"))
        .select(
            "source",
            "rows",
            F.struct(
                "size", *ROW_KEY, (F.col("epochs") % 1 * F.col("size")).alias("words")
            ),
        )
        .toDF("source", "rows", "claim")
    )
    scratch = ScratchColumns(document_epochs)
    extra_copy = scratch.look_up(
        [F.col(name) for name in ROW_KEY],
        _sample_extra_copies(candidates, seed, fan_in),
    )["extra"]
    return scratch.finish(
        copies=F.floor("epochs") + F.coalesce(extra_copy, F.lit(0))
    ).drop("rows", "epochs")


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row ``copies`` times, with columns unchanged. ``plan`` must be built from the same ``documents``."""
    scratch = ScratchColumns(documents)
    copies = scratch.look_up(
        row_key("source"), plan.select(*ROW_KEY, "copies").distinct()
    )["copies"]
    scratch.hold(F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return scratch.finish()


def _with_targets(sources: DataFrame, volume: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum("source_size") * float(volume) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped


def _sample_extra_copies(candidates: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Return the row keys selected for an extra copy, using a tree reduction.

    Each node resolves all but one of its candidates and passes that one to the next level. Tree depth
    grows with the source's row count. At the root, the last inclusion probability is rounded to 0 or 1.
    """
    selected_by_level = []
    for level in count(1):
        n_nodes = F.ceil(F.col("rows") / float(fan_in**level))
        node_id = F.pmod(
            F.xxhash64(F.lit(seed), F.lit(-level), "claim.id", "claim.version"), n_nodes
        )
        # Process large documents first so that the unresolved candidate is likely to be small.
        queue = F.sort_array(F.collect_list("claim"), asc=False)
        node_results = staged(
            candidates.groupBy("source", "rows", node_id.alias("node"))
            .agg(queue.alias("queue"))
            .select(
                "source",
                "rows",
                _run_pivotal_sampling(F.col("queue"), seed, level).alias("outcome"),
            )
        ).select("source", "rows", "outcome.*")
        rounds_up = (n_nodes == 1) & (2 * F.col("claim.words") >= F.col("claim.size"))
        selected = F.when(rounds_up, F.array_append("won", F.col("claim"))).otherwise(
            F.col("won")
        )
        selected_by_level.append(node_results.select(F.inline(selected)))
        candidates = node_results.filter(n_nodes > 1).drop("won")
        if candidates.isEmpty():
            return reduce(DataFrame.union, selected_by_level).select(
                *ROW_KEY, F.lit(1).alias("extra")
            )


def _run_pivotal_sampling(queue: Column, seed: int, level: int) -> Column:
    """Run sequential pivotal sampling. Return the selected candidates (``won``) and the unresolved one (``claim``)."""

    def sample_pair(acc: Column, incoming: Column) -> Column:
        current = acc["claim"]
        total_words = current["words"] + incoming["words"]
        upper = F.least(total_words, current["size"])
        lower = F.greatest(total_words - incoming["size"], F.lit(0.0))
        uniform_draw = (
            F.xxhash64(F.lit(seed), F.lit(level), incoming["id"], incoming["version"])
            / 2.0**64
            + 0.5
        )

        def transfer(recipient: Column, donor: Column) -> Column:
            recipient_selected = make_state(
                F.array_append(acc["won"], recipient),
                donor.withField("words", total_words - recipient["size"]),
            )
            donor_rejected = make_state(
                acc["won"], recipient.withField("words", total_words)
            )
            return F.when(
                total_words >= recipient["size"], recipient_selected
            ).otherwise(donor_rejected)

        current_is_recipient = uniform_draw * (upper - lower) < current["words"] - lower
        return F.when(current_is_recipient, transfer(current, incoming)).otherwise(
            transfer(incoming, current)
        )

    def make_state(selected: Column, unresolved: Column) -> Column:
        return F.struct(selected.alias("won"), unresolved.alias("claim"))

    return F.aggregate(
        F.slice(queue, 2, F.size(queue)),
        make_state(F.slice(queue, 1, 0), queue[0]),
        sample_pair,
    )
