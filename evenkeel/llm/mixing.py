"""Mix sources to target weights by Poisson sampling with replacement.

A source with target share ``w`` of the mix and share ``s`` of the corpus has the repetition rate
``epochs * w / s``. Each document's copy count is Poisson distributed with that mean. Both the count and the
shuffle order are derived from hashes, so a retried task produces the same result.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.llm.expressions import let, stored_size, uniform
from evenkeel.operators.columns import require_columns
from evenkeel.operators.joins import skew_aware_join, get_shuffle_partitions
from evenkeel.sources.scratch import materialize

# Truncation bounds for the Poisson distribution. The tail mass beyond them is below a uniform sample's resolution.
TAIL_DEVIATIONS = 9
TAIL_MARGIN = 20


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF reaches ``probability``.

    Terms are scaled relative to the first count in the truncated range, since ``exp(-mean)`` underflows for
    large means.
    """
    min_count = F.greatest(F.floor(mean - TAIL_DEVIATIONS * F.sqrt(mean)), F.lit(0))
    remaining_counts = F.sequence(
        min_count + 1, F.ceil(mean + TAIL_DEVIATIONS * F.sqrt(mean)) + TAIL_MARGIN
    )

    def make_state(term: Column, mass: Column, count: Column) -> Column:
        return F.struct(term.alias("term"), mass.alias("mass"), count.alias("count"))

    def accumulate_until(target_mass: Column) -> Column:
        def add_term(acc: Column, count: Column) -> Column:
            term = acc["term"] * mean / count
            return F.when(
                acc["mass"] < target_mass, make_state(term, acc["mass"] + term, count)
            ).otherwise(acc)

        return F.aggregate(
            remaining_counts, make_state(F.lit(1.0), F.lit(1.0), min_count), add_term
        )

    return let(
        probability * accumulate_until(F.lit(math.inf))["mass"], accumulate_until
    )["count"]


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` in bytes, ``target_weight`` in the mix and repetition ``rate``.

    Args:
        weights: each source's share of the mix by bytes, normalized to sum to 1 over the sources present.
            Unlisted sources are excluded from the mix; the key None applies to rows with a null source.
        temperature: if no weights are given, shares are proportional to ``size ** (1 / temperature)``,
            which downweights large sources.
        epochs: the expected size of the mix, as a multiple of the corpus size.
    """
    if not (
        temperature > 0
        and 0 <= epochs < math.inf
        and all(0 <= w < math.inf for w in (weights or {}).values())
    ):
        raise InputError(
            "the temperature must be positive, and epochs and weights finite and not negative"
        )
    source_sizes = materialize(
        docs.groupBy("source").agg(F.sum(stored_size()).alias("size")), "source_sizes"
    )
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(weights)
    )
    # Decimal sums are independent of row order, which keeps the rates deterministic across runs.
    weighted_sources = source_sizes.withColumn("weight", weight.cast("decimal(38, 18)"))
    totals = weighted_sources.select(
        F.struct(F.sum("weight").alias("weight"), F.sum("size").alias("size"))
    ).scalar()
    target_weight = F.coalesce(
        F.try_divide(F.col("weight").cast("double"), totals["weight"]), F.lit(0.0)
    )
    rate = epochs * target_weight * totals["size"] / F.col("size")
    return weighted_sources.select(
        "source", "size", target_weight.alias("target_weight"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
    report: bool = True,
) -> DataFrame:
    """Resample and shuffle documents to the target source weights; see ``compute_repetition_rates`` for the options.

    Returns one row per copy, in a global random order determined by the seed. With ``report``, adds a zero-based
    ``copy_no`` and the source's ``target_weight`` and ``rate``, replacing any existing columns with these names.
    A null source is treated as a separate source. Null or empty text has size 1, and long text is counted in full.
    A null id is hashed like any other; rows with the same id, source and text get the same copy count.
    The result is empty if the input is empty or every source present has zero weight.
    """
    require_columns(docs, ["doc_id", "text", "source"])
    rates = materialize(
        compute_repetition_rates(docs, weights, temperature, epochs).drop("size"),
        "source_rates",
    )
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
    report_columns = ["copy_no", "target_weight", "rate"] if report else []
    hashed_docs = docs.drop(*report_columns).select(
        row_hash.alias("identity"), "source", F.struct("*").alias("row")
    )
    copy_count = poisson_quantile(uniform(F.col("identity")), F.col("rate"))
    copy_numbers = let(
        copy_count, lambda count: F.when(count > 0, F.sequence(F.lit(0), count - 1))
    )
    copies = skew_aware_join(hashed_docs, rates, ["source"]).withColumn(
        "copy_no", F.explode(copy_numbers)
    )

    # Sort keys are uniform, so equal-width range partitions give a global sort without a boundary sampling pass.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    sort_key = uniform(F.col("identity"), F.col("copy_no"))
    return (
        copies.withColumn("place", sort_key)
        .repartitionById(num_partitions, (F.col("place") * num_partitions).cast("int"))
        .sortWithinPartitions("place")
        .select("row.*", *report_columns)
    )


def _lookup_source_weight(weights: Mapping[str | None, float]) -> Column:
    pairs = [
        F.lit(item)
        for name, weight in weights.items()
        if name is not None
        for item in (name, float(weight))
    ]
    source_weight = F.create_map(*pairs).cast("map<string, double>")[F.col("source")]
    return F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.coalesce(source_weight, F.lit(0.0))
    )
