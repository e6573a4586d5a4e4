"""Compare the cardinality of candidate grouping keys and detect composite key collisions."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenkeel.errors import InputError
from evenkeel.functions.keys import COMPOSITE_KEY, composite_key, key_text, named, quote
from evenkeel.operators.columns import require_columns, small_frame, stack_columns
from evenkeel.operators.frequency import keys_above_share
from evenkeel.operators.joins import SPLITS_PER_PARTITION, get_shuffle_partitions
from evenkeel.sources.scratch import materialize

# Each additional column doubles the number of grouping sets; use ``choose_grouping`` for longer lists.
MAX_COMPARED_COLUMNS = 10

# Candidates whose cardinality is within this factor of the lowest are counted in the same pass.
CHEAP_CANDIDATE_FACTOR = 10


def find_composite_key_collisions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the composite keys shared by multiple value combinations, with the collision's ``cause``.

    The cause is ``sentinel`` if the combinations differ only in null versus ``MISSING``, and
    ``separator`` if an underscore inside a value is indistinguishable from the delimiter.
    """
    require_columns(df, columns)
    combinations = df.groupBy(*map(quote, columns)).agg(F.count("*").alias("_rows"))
    key_parts = F.array(*map(key_text, columns))
    return (
        combinations.groupBy(composite_key(columns).alias(COMPOSITE_KEY))
        .agg(
            F.count("*").alias("combinations"),
            F.sum("_rows").alias("row_count"),
            F.when(F.min(key_parts) == F.max(key_parts), "sentinel")
            .otherwise("separator")
            .alias("cause"),
        )
        .filter(F.col("combinations") > 1)
    )


def compare_groupings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the cardinality and the maximum and mean group size for every non-empty subset of ``columns``.

    The input is scanned once and aggregated to a count per full combination. A plain cube would shuffle each
    combination once per grouping set. Instead, they are repartitioned once by the first column, and all sets that
    include it are aggregated within partitions, so list the highest-cardinality column first.
    Hot keys in that column, which would overload a task, are shuffled as in a plain cube, as are the sets without it.
    """
    require_columns(df, columns)
    if len(columns) > MAX_COMPARED_COLUMNS:
        raise InputError(
            f"{len(columns)} columns have too many sets; at most {MAX_COMPARED_COLUMNS} are compared"
        )
    first_key, *other_keys = keys = [f"key_{index}" for index in range(len(columns))]
    counts = df.groupBy(
        *(key_text(column).alias(key) for column, key in zip(columns, keys))
    ).count()
    counts = materialize(counts, "combinations")

    # There are at most a few hot keys per shuffle partition, regardless of data size.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = keys_above_share(
        counts, first_key, 100 / (SPLITS_PER_PARTITION * num_partitions)
    )
    hot_keys = F.broadcast(hot_keys.select("key_value"))
    is_hot = F.col(first_key) == F.col("key_value")
    partitioned_counts = counts.join(hot_keys, is_hot, "left_anti").repartition(
        num_partitions, first_key
    )
    # Count every combination without its first key, and also with it if that key is hot.
    cube_counts = (
        counts.join(hot_keys, is_hot, "left")
        .groupBy("key_value", *other_keys)
        .agg(F.sum("count").alias("count"))
        .withColumn(
            first_key, F.explode(F.array_distinct(F.array("key_value", F.lit(None))))
        )
    )
    included_names = [F.when(F.col(key), column) for column, key in zip(columns, keys)]
    return (
        _count_grouping_sets(partitioned_counts, keys)
        .union(_count_grouping_sets(cube_counts, keys))
        .groupBy(F.concat_ws(",", *included_names).alias("column_set"))
        .agg(
            F.sum("combinations").alias("combinations"),
            F.max("max_rows").alias("max_rows"),
            (F.sum("n") / F.sum("combinations")).alias("rows_per_combination"),
        )
    )


def _count_grouping_sets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count combinations for every subset of ``keys[1:]``; each output key column flags membership in the set.

    This is a cube that leaves the first key unchanged, so that Spark preserves the partitioning
    on it. Key values are never null, so null marks a key excluded from the grouping set.
    """
    first_key, *other_keys = keys
    masked_keys = [
        F.when(F.getbit("subset", F.lit(bit)) == 1, F.col(key)).alias(key)
        for bit, key in enumerate(other_keys)
    ]
    return (
        counts.withColumn("subset", F.explode(F.lit(list(range(2 ** len(other_keys))))))
        .filter(F.isnotnull(first_key) | (F.col("subset") > 0))
        .groupBy(first_key, *masked_keys)
        .agg(F.sum("count").alias("size"))
        .groupBy(*(F.isnotnull(key).alias(key) for key in keys))
        .agg(
            F.count("*").alias("combinations"),
            F.max("size").alias("max_rows"),
            F.sum("size").alias("n"),
        )
    )


def choose_grouping(
    df: DataFrame, candidates: Sequence[str], min_rows_per_combination: int = 10
) -> DataFrame:
    """Greedily select grouping columns, adding the candidate that yields the fewest key combinations at each step.

    A step is ``accepted`` if combinations average at least ``min_rows_per_combination`` rows;
    the result ends with the first rejected step. Ties are broken by column name. Counting runs in
    Spark, and only one count per candidate is collected to the driver.
    """
    require_columns(df, candidates)
    row_count, steps = df.count(), []
    for column, cardinality in _greedy_order(df, candidates) if row_count else ():
        accepted = cardinality * min_rows_per_combination <= row_count
        steps.append((len(steps) + 1, column, cardinality, accepted))
        if not accepted:
            break
    schema = "step_no int, column_name string, combinations long, accepted boolean"
    return small_frame(df.sparkSession, steps, schema)


def _greedy_order(
    df: DataFrame, candidates: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Yield candidates in greedy order, each with the combined cardinality of the columns chosen so far.

    Low-cardinality candidates are cheap to count and usually best. The others are counted only if no lower
    bound prunes them, which avoids most large shuffles. A candidate's count from an earlier step is a lower bound,
    since adding a column never reduces cardinality, and its distinct hash count is a tighter one.
    """
    keys = df.select(*(key_text(column).alias(column) for column in candidates))
    cardinalities = _count_combinations(keys, [], candidates)
    bounds, chosen = dict(cardinalities), []
    while bounds:
        if chosen:
            cutoff = CHEAP_CANDIDATE_FACTOR * min(
                cardinalities[column] for column in bounds
            )
            cheap_counts = _count_combinations(
                keys,
                chosen,
                [column for column in bounds if cardinalities[column] <= cutoff],
            )
            bounds |= cheap_counts
            for count_fn in (_count_hashes, _count_combinations):
                unpruned = [
                    column
                    for column in bounds
                    if column not in cheap_counts
                    and bounds[column] <= min(cheap_counts.values())
                ]
                if unpruned:
                    bounds |= count_fn(keys, chosen, unpruned)
        best = min(bounds, key=lambda column: (bounds[column], column))
        chosen.append(best)
        yield best, bounds.pop(best)


def _count_combinations(
    keys: DataFrame, chosen: Sequence[str], candidates: Sequence[str]
) -> dict[str, int]:
    distinct_df = stack_columns(
        keys, [named(column) for column in candidates], "_candidate", chosen
    ).distinct()
    return {
        candidates[index]: count
        for index, count in distinct_df.groupBy("column_no").count().collect()
    }


def _count_hashes(
    keys: DataFrame, chosen: Sequence[str], candidates: Sequence[str]
) -> dict[str, int]:
    hashes = keys.select(
        *(
            F.xxhash64(*map(quote, [*chosen, column])).alias(column)
            for column in candidates
        )
    )
    return _count_combinations(hashes, [], candidates)
