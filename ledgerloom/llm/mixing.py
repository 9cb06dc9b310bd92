"""Mix sources to target weights with hierarchical token budgets, using only built-in functions.

Documents are grouped into a tree, for example by domain, language and source. The token budget is
allocated top-down, with siblings splitting their parent's budget by weight. If a node cannot fill
its allocation, the shortfall is redistributed to its siblings, and moves up to the parent's
siblings only once they are all exhausted. A small German source is therefore supplemented with
other German text for as long as any is available.

Each leaf is sampled epoch by epoch, each in its own seeded order, until its budget is reached.
Only the cutoff of the final epoch is computed, so the text itself is never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ledgerloom.llm.columns import map_lookup, temp_column_names, with_struct_fields
from ledgerloom.operators.joins import lookup_join
from ledgerloom.sources.scratch import materialize

# Target size of a bucket ("bunch"): siblings of equal weight and capacity, budgeted together.
BUNCH_NODES = 10_000

_SIBLING_GROUP_KEYS = ["parent", "weight", "capacity"]
_BUCKET_KEYS = [*_SIBLING_GROUP_KEYS, "bunch"]


@dataclass(frozen=True)
class Level:
    """One level of the tree: its label ``column`` and each node's weight relative to its siblings.

    Weights are keyed by label (``"de"``) or path suffix (``"web/de"``), and the longest match takes
    precedence. All other nodes, including those with a null label, use ``default``.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError(
                f"the weights of {self.column} must be finite and not negative"
            )

    def weight(self, path: Sequence[Column]) -> Column:
        weights = {name: float(weight) for name, weight in self.weights.items()}
        suffix = path[-1]
        candidates = [map_lookup(suffix, weights), lit(float(self.default))]
        for label in reversed(path[:-1]):
            suffix = concat(label, lit("/"), suffix)
            candidates.insert(0, map_lookup(suffix, weights))
        return coalesce(*candidates)


@dataclass(frozen=True)
class Recipe:
    """Configuration for a mix of ``tokens`` tokens in at most ``max_epochs`` epochs.

    ``tokens`` defaults to the total token count of the input.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    max_epochs: int = 4
    seed: int = 0


def count_words(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Used as the default token count."""
    return regexp_count(text, lit(r"\S+"))


def mix_documents(
    documents: DataFrame, recipe: Recipe, tokens: Column | None = None
) -> DataFrame:
    """Sample documents according to ``recipe``, returning one row per sampled document and epoch.

    Keeps all input columns and adds ``epoch`` (zero-based), ``draw`` (the sort key within the leaf
    and epoch), ``n_tokens`` and ``n_taken``. The last two differ only when a leaf's budget cutoff
    falls inside the document. Text is not truncated, and ``n_taken`` sums exactly to the budgets.
    ``tokens`` gives a document's token count and defaults to the word count of ``text``. Sampling
    order depends only on the seed and ``doc_id``.

    Documents with a zero or null token count are never sampled. A null label is a regular node.
    Rows in a leaf with duplicate or null IDs are sampled together; if the cutoff falls among them,
    ``n_taken`` is prorated and rounded down. Existing columns with the output names are
    overwritten. A document longer than its leaf's budget is sampled once, partially. Empty input
    returns no rows.
    """
    tokens = (count_words(col("text")) if tokens is None else tokens).cast("long")
    path = array(*(col(level.column).cast("string") for level in recipe.levels))
    doc_sizes = documents.select(path.alias("path"), "doc_id", tokens.alias("tokens"))
    doc_sizes = materialize(doc_sizes).filter("tokens > 0")
    leaves = doc_sizes.groupBy("path").agg(
        F.sum("tokens").alias("available"), count("*").alias("documents")
    )
    budgets = materialize(allocate_leaf_budgets(materialize(leaves), recipe))

    leaf_col, plan_col, epoch_col, length_col = temp_column_names(
        documents, "leaf", "plan", "epoch", "length"
    )
    plans = materialize(
        _build_sampling_plans(doc_sizes, budgets, recipe.seed).toDF(leaf_col, plan_col)
    )
    full_epochs = col(plan_col)["full_epochs"]
    last_draw = col(plan_col)["last_draw"]
    in_last_epoch = coalesce(_draw(recipe.seed, full_epochs) <= last_draw, lit(False))
    num_epochs = full_epochs + in_last_epoch.cast("int")
    sampled = (
        lookup_join(documents.withColumn(leaf_col, path), plans, leaf_col)
        .filter(num_epochs > 0)
        .withColumn(length_col, explode(array(tokens)))
        .filter(col(length_col) > 0)
        .withColumn(epoch_col, explode(sequence(lit(0), num_epochs - 1)))
    )
    draw = _draw(recipe.seed, col(epoch_col))
    is_at_cutoff = (col(epoch_col) == full_epochs) & (draw == last_draw)
    prorated_tokens = floor(
        col(length_col) * col(plan_col)["last_taken"] / col(plan_col)["last_tokens"]
    )
    output_fields = struct(
        col(epoch_col).alias("epoch"),
        draw.alias("draw"),
        col(length_col).alias("n_tokens"),
        when(is_at_cutoff, prorated_tokens).otherwise(col(length_col)).alias("n_taken"),
    )
    return with_struct_fields(sampled, output_fields).drop(
        leaf_col, plan_col, epoch_col, length_col
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its label ``path`` and ``available`` tokens.

    Budgets are integers that sum to the recipe's token count, unless the leaves with a positive
    weight at every level cannot supply that many.
    """
    labels = [col("path")[depth] for depth in range(len(recipe.levels))]
    weights = [
        level.weight(labels[: depth + 1]) for depth, level in enumerate(recipe.levels)
    ]
    eligible_leaves = leaves.filter(array_min(array(*weights)) > 0)
    total_budget = (
        leaves.agg(F.sum("available")).first()[0]
        if recipe.tokens is None
        else recipe.tokens
    )

    budgets = None
    for depth, weight in enumerate(weights):
        nodes = _assign_buckets(
            eligible_leaves.groupBy(F.slice("path", 1, depth + 1).alias("path"))
            .agg((F.sum("available") * recipe.max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice("path", 1, depth), "weight": weight})
        )
        buckets = nodes.groupBy(_BUCKET_KEYS).agg(count("*").alias("nodes"))
        if budgets is None:
            buckets = buckets.withColumn("shared", lit(total_budget).cast("long"))
        else:
            buckets = lookup_join(buckets, budgets.toDF("parent", "shared"), "parent")
        budgets = materialize(
            _split_budget_evenly(nodes, _share_among_bunches(buckets))
        )
    return leaves.join(budgets, "path", "left").fillna(0, "budget")


def _assign_buckets(nodes: DataFrame) -> DataFrame:
    """Hash siblings of equal weight and capacity into buckets, so no task processes all siblings.

    Siblings with n tokens in total have at most sqrt(2n) distinct capacities, regardless of their
    number. The many small hosts in a crawl therefore produce few buckets.
    """
    counts = nodes.groupBy(_SIBLING_GROUP_KEYS).agg(
        ceil(count("*") / BUNCH_NODES).alias("bunches")
    )
    return lookup_join(nodes, counts, _SIBLING_GROUP_KEYS).withColumn(
        "bunch", pmod(xxhash64("path"), "bunches")
    )


def _share_among_bunches(bunches: DataFrame) -> DataFrame:
    """Split the ``shared`` budget across buckets by ``weight``, capping nodes at ``capacity``.

    Uses water-filling: in order of capacity-to-weight ratio, a bucket is exhausted if it cannot
    supply its share of the budget left by preceding buckets. The other buckets split the remainder.
    """
    capacity = col("capacity") * col("nodes")
    weight = col("weight") * col("nodes")
    sibling_window = Window.partitionBy("parent").orderBy(
        expr("capacity / weight"), "weight", "bunch"
    )
    cumulative_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_frame = sibling_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = col("shared") - zeroifnull(F.sum(capacity).over(preceding_frame))
    remaining_weight = F.sum(weight).over(full_frame) - zeroifnull(
        F.sum(weight).over(preceding_frame)
    )
    bunches = bunches.withColumn(
        "runs_dry", capacity * remaining_weight <= remaining_budget * weight
    )
    bunches = bunches.withColumn(
        "is_exhausted", bool_and("runs_dry").over(cumulative_frame)
    )

    is_exhausted = col("is_exhausted")
    uncapped_budget = col("shared") - F.sum(
        when(is_exhausted, capacity).otherwise(0)
    ).over(full_frame)
    uncapped_weight = F.sum(when(~is_exhausted, weight))

    def get_allocated_tokens(frame) -> Column:
        # Round running totals instead of individual shares so that no tokens are lost to rounding.
        fraction = try_divide(
            uncapped_weight.over(frame), uncapped_weight.over(full_frame)
        )
        return F.round(uncapped_budget * zeroifnull(fraction)).cast("long")

    share = least(
        get_allocated_tokens(cumulative_frame) - get_allocated_tokens(preceding_frame),
        capacity,
    )
    budget = when(is_exhausted, capacity).otherwise(share)
    return bunches.select(*_BUCKET_KEYS, "nodes", budget.alias("budget"))


def _split_budget_evenly(nodes: DataFrame, bunches: DataFrame) -> DataFrame:
    """Split each bucket's ``budget`` evenly across its paths. The first paths get the remainder."""
    row_num = row_number().over(Window.partitionBy(_BUCKET_KEYS).orderBy("path"))
    share = expr("budget DIV nodes") + (row_num <= expr("budget % nodes")).cast("long")
    return lookup_join(nodes, bunches, _BUCKET_KEYS).select(
        "path", share.alias("budget")
    )


def _build_sampling_plans(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Compute each leaf's full epoch count, final-epoch hash cutoff and tokens taken at the cutoff.

    A leaf with n documents is split into about sqrt(n) hash ranges. Per-range token totals locate
    the range containing the cutoff, and only that range is sorted. This limits each window
    partition to roughly sqrt(n) rows.
    """
    epochs = budgets.filter("budget > 0").select(
        "path",
        expr("budget DIV available").cast("int").alias("full_epochs"),
        (col("budget") % col("available")).alias("wanted"),
        ceil(sqrt("documents")).alias("ranges"),
    )
    hashed_docs = (
        lookup_join(doc_sizes, epochs.filter("wanted > 0"), "path")
        .withColumn("draw", _draw(seed, col("full_epochs")))
        .withColumn("range", floor(col("draw") / 2.0**64 * col("ranges")))
    )
    cutoff_ranges = _find_budget_cutoff(hashed_docs, "range").drop("tokens")
    cutoff_candidates = lookup_join(
        hashed_docs.drop("wanted"), materialize(cutoff_ranges), ["path", "range"]
    )
    cutoffs = _find_budget_cutoff(cutoff_candidates, "draw")
    cutoffs = cutoffs.toDF("path", "last_draw", "last_taken", "last_tokens")
    plan = struct("full_epochs", "last_draw", "last_taken", "last_tokens")
    return epochs.join(cutoffs, "path", "left").select("path", plan.alias("plan"))


def _find_budget_cutoff(rows: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value at which each leaf's running token total reaches ``wanted``.

    In the result, ``wanted`` is the number of tokens still needed from the rows with that value.
    """
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - col("tokens")
    return (
        rows.groupBy("path", order_col, "wanted")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("wanted", col("wanted") - preceding_tokens)
        .filter("0 < wanted AND wanted <= tokens")
    )


def _draw(seed: int, epoch: Column) -> Column:
    return xxhash64(lit(seed), epoch, "doc_id")
