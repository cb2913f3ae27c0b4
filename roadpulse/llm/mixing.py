"""Mix sources by temperature sampling, using only built-in DataFrame operations.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution, and 0 weights all
sources equally. Each source's documents are hashed into blocks, and each epoch samples those blocks in a new order
until the source's token quota is reached. Only one row per source is joined to the texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from roadpulse.llm.joins import join_groups_salted
from roadpulse.operators.joins import fits_broadcast
from roadpulse.scratch import materialize

# Each Spark job evaluates every exponent that this many bisection steps could visit.
_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling parameters for the source mixture.

    The exponent is lowered from 1 until the weights' entropy, as a fraction of its maximum, reaches `target_entropy`,
    or until lowering it further would sample a source more than `max_epochs` times. The mixture contains `budget`
    times the corpus token count, so by default documents are dropped or repeated only to reweight the sources.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be from 0 to 1")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be above 0 and at most max_epochs")


def word_count() -> Column:
    return F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))


def _evaluate_exponents(shares: DataFrame, exponents: list[float]) -> list[Row]:
    """Return the weights' `norm`, normalised `entropy` and maximum `boost` for each exponent, in ascending order."""
    grid = F.explode(
        F.expr(f"array({', '.join(f'{exponent!r}D' for exponent in exponents)})")
    )
    trials = shares.select("share", grid.alias("exponent")).withColumn(
        "raw", F.pow("share", "exponent")
    )
    raw_weight, norm = F.col("raw"), F.sum("raw")
    entropy = F.try_divide(
        F.log(norm) - F.sum(raw_weight * F.log(raw_weight)) / norm, F.log(F.count("*"))
    )
    boost = F.max(raw_weight / F.col("share")) / norm
    metrics = (
        norm.alias("norm"),
        F.coalesce(entropy, F.lit(1.0)).alias("entropy"),
        boost.alias("boost"),
    )
    return sorted(trials.groupBy("exponent").agg(*metrics).collect())


def _bisect_exponent(shares: DataFrame, mixture: MixtureConfig) -> Row:
    """Find the exponent by bisection. Entropy and maximum repetition both fall as it rises, so one search covers both."""

    def exceeds_max_epochs(result: Row) -> bool:
        return result.boost * mixture.budget > mixture.max_epochs + _ROUNDING_TOLERANCE

    def meets_stop_condition(result: Row) -> bool:
        return (
            result.entropy >= mixture.target_entropy - _ROUNDING_TOLERANCE
            or exceeds_max_epochs(result)
        )

    start, end, steps = 0.0, 1.0, 2**_HALVINGS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        results = _evaluate_exponents(
            shares, [start + (end - start) * step / steps for step in range(steps + 1)]
        )
        if meets_stop_condition(results[-1]):
            return results[-1]
        low, high = 0, steps
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (
                (middle, high)
                if meets_stop_condition(results[middle])
                else (low, middle)
            )
        start, end = results[low].exponent, results[high].exponent
    return results[high] if exceeds_max_epochs(results[low]) else results[low]


def _compute_source_quotas(doc_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute each source's weight, `whole_epochs`, and remaining token quota (`rest`) for the final partial epoch."""
    totals = doc_sizes.groupBy("source_key").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("source_tokens")
    )
    totals = materialize(totals.where("source_tokens > 0"))
    corpus_tokens = totals.agg(F.sum("source_tokens")).first()[0] or 0
    shares = totals.withColumn(
        "share", F.try_divide("source_tokens", F.lit(corpus_tokens))
    )
    solution = (
        _bisect_exponent(shares, mixture)
        if corpus_tokens
        else Row(exponent=1.0, norm=1.0)
    )
    weight = F.pow("share", F.lit(solution.exponent)) / solution.norm
    quota = F.round(weight * (mixture.budget * corpus_tokens)).cast("bigint")
    return shares.withColumns(
        {"weight": weight, "exponent": F.lit(solution.exponent), "quota": quota}
    ).selectExpr(
        "source_key",
        "n_docs",
        "weight",
        "exponent",
        "quota / source_tokens AS epochs",
        "quota DIV source_tokens AS whole_epochs",
        "quota % source_tokens AS rest",
        # Keep both the block size and the number of blocks per source at about sqrt(n_docs).
        "ceil(sqrt(n_docs)) AS n_blocks",
    )


def _make_source_joiner(sources: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins a DataFrame to `sources` and assigns each row a `block`."""
    can_broadcast = fits_broadcast(sources)

    def join_sources(df: DataFrame) -> DataFrame:
        if can_broadcast:
            joined = df.join(F.broadcast(sources), "source_key")
        else:
            joined = join_groups_salted(
                df, sources, "source_key", "n_docs", spread="draw"
            )
        return joined.withColumn("block", F.pmod("draw", "n_blocks"))

    return join_sources


def _block_shuffle_position(epoch_col: str, seed: int) -> Column:
    """Return a pseudorandom sort key that orders a source's blocks within an epoch."""
    return F.xxhash64(
        F.lit(seed), "source_key", F.col(epoch_col).cast("bigint"), "block"
    )


def _find_partial_epoch_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, seed: int
) -> DataFrame:
    """Find the `last` (turn, draw) included in each source's partial epoch. A null `draw` sorts first."""
    assigned = _make_source_joiner(quotas)(doc_sizes).withColumn(
        "turn", _block_shuffle_position("whole_epochs", seed)
    )
    blocks = assigned.groupBy("source_key", "rest", "turn").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    prior_tokens = F.sum("block_tokens").over(
        Window.partitionBy("source_key").orderBy("turn")
    ) - F.col("block_tokens")
    cutoff_blocks = blocks.withColumn("room", F.col("rest") - prior_tokens).where(
        "room >= 0 AND room < block_tokens"
    )

    # In the cutoff block, include a document if at least half of its tokens fit in the remaining budget.
    cutoff_docs = assigned.join(
        cutoff_blocks.select("source_key", "turn", "room"), ["source_key", "turn"]
    )
    draws = cutoff_docs.groupBy("source_key", "turn", "room", "draw").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    midpoint = (
        F.sum("n_tokens").over(Window.partitionBy("source_key", "turn").orderBy("draw"))
        - F.col("n_tokens") / 2
    )
    draws = draws.withColumn("draw", F.when(midpoint <= F.col("room"), F.col("draw")))
    cutoffs = draws.groupBy("source_key", "turn").agg(F.max("draw").alias("draw"))
    return cutoffs.select("source_key", F.struct("turn", "draw").alias("last"))


def _build_mixture(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None
) -> DataFrame:
    keyed_docs = docs.select(
        F.xxhash64(F.col("source").cast("string")).alias("source_key"),
        F.xxhash64(F.lit(mixture.seed), "doc_id").alias("draw"),
        F.greatest(
            (word_count() if tokens is None else tokens).cast("bigint"), F.lit(0)
        ).alias("n_tokens"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize(keyed_docs.drop("row"))
    quotas = _compute_source_quotas(doc_sizes, mixture)
    sampling_plan = materialize(
        quotas.join(
            _find_partial_epoch_cutoffs(doc_sizes, quotas, mixture.seed), "source_key"
        )
    )

    in_last_epoch = F.struct(
        _block_shuffle_position("whole_epochs", mixture.seed).alias("turn"), "draw"
    ) <= F.col("last")
    n_copies = F.col("whole_epochs") + (in_last_epoch & (F.col("rest") > 0)).cast(
        "bigint"
    )
    epochs = F.when(n_copies > 0, F.sequence(F.lit(0), n_copies - 1))
    sampled = _make_source_joiner(sampling_plan)(keyed_docs).withColumn(
        "epoch", F.explode(epochs)
    )
    position = (
        F.col("epoch") + _block_shuffle_position("epoch", mixture.seed) / 2.0**64 + 0.5
    ) / F.greatest("epochs", F.lit(_ROUNDING_TOLERANCE))
    return sampled.withColumn("position", position)


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Sample a mixture from `docs` (`doc_id`, `source`, `text`), returning each row once per epoch that includes it.

    `tokens` is each row's token count and defaults to the word count of the full text. Each source meets its quota to
    within half a document. Adds `n_tokens`, the source `weight`, `exponent`, a zero-based `epoch`, `block`, and a
    `position` from 0 to about 1. Sorting by `position` interleaves the sources' blocks evenly. Input columns with these
    names are overwritten, and all others are preserved.

    A null source is treated as its own source. Null and empty texts count as zero tokens and are sampled with their
    block, but sources with no tokens are dropped. Rows sharing an id, including null, are all counted and are sampled
    together. The result depends on the seed, not on how `docs` is partitioned. Empty input returns an empty DataFrame.
    """
    added_cols = ["n_tokens", "weight", "exponent", "epoch", "block", "position"]
    input_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    )
    return _build_mixture(docs, mixture, tokens).select(*input_cols, *added_cols)


def select_mixed_rows(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return the same rows as `mix_sources`, with only the original columns of `docs`."""
    return _build_mixture(docs, mixture, tokens).select("row.*")
