"""DuckDB SQL fragments shared by the ``_SQL`` constants."""

from collections.abc import Sequence

from evenkeel.freight.warehouse import SHIPMENT_KEYS

LATEST_SHIPMENTS = """(
    SELECT * FROM fact_shipment_daily WHERE load_date = (SELECT max(load_date) FROM fact_shipment_daily))"""

LATEST_CLAIMS = """(
    SELECT * FROM fact_claim_daily
    WHERE claim_year IS NOT NULL AND claim_month IS NOT NULL AND claim_day IS NOT NULL
    QUALIFY rank() OVER (ORDER BY claim_year DESC, claim_month DESC, claim_day DESC) = 1)"""

SKEWNESS = "(p75 + p25 - 2 * p50) / nullif(p75 - p25, 0)"
IS_SKEWED = f'coalesce(abs({SKEWNESS}) > 0.5 OR (p75 = p25 AND "max" > p50), false)'


def key(column: str) -> str:
    """Normalize a join key by casting it to a string and replacing null with ``MISSING``."""
    return f"coalesce(CAST({column} AS VARCHAR), 'MISSING')"


def keys(*columns: str) -> str:
    """Build a select list of normalized join keys, aliased to their original column names."""
    return ", ".join(f"{key(column)} AS {column}" for column in columns)


def composite_key(*columns: str) -> str:
    """Concatenate normalized join keys into an underscore-delimited composite key."""
    return f"concat_ws('_', {', '.join(map(key, columns))})"


def join_condition(left: str, right: str) -> str:
    """Build an equi-join condition on normalized keys."""
    return f"{key(left)} = {key(right)}"


# Join clauses for the shipment_wide spec. The shipments table must be aliased as s.
SHIPMENT_WIDE_JOINS = f"""
LEFT JOIN dim_account a ON {join_condition("s.account_no", "a.account_no")} AND is_current = 'Y'
JOIN dim_product p ON {join_condition("s.product_code", "p.product_code")} AND is_active = 1
LEFT JOIN dim_depot ON {join_condition("origin_depot", "depot_code")}
LEFT JOIN dim_service v ON {join_condition("s.service_code", "v.service_code")}
LEFT JOIN dim_code ON {join_condition("promo_code", "code_value")} AND code_type = 'PROMO'
"""


def strip_whitespace(column: str) -> str:
    """Trim leading and trailing Unicode whitespace from a string column."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({column}, '^{whitespace}|{whitespace}$', '', 'g')"


def cell(column: str) -> str:
    """Trim a string column and convert blank values to null."""
    return f"nullif({strip_whitespace(column)}, '')"


def tag(column: str) -> str:
    """Derive a tag by lowercasing a table name and removing its underscore-delimited prefix and suffix."""
    return f"trim(regexp_replace(regexp_replace(lower({column}), '^[^_]+_', ''), '_[^_]+$', ''), '_')"


CLEAN_SHEETS = f"""(
    SELECT spec_row, db_name, spec_name,
           lower({cell("base_table")}) AS base_table,
           coalesce(upper({cell("join_type")}), 'LEFT') AS join_type,
           lower({cell("join_table")}) AS join_table,
           lower({cell("join_column_source")}) AS join_column_source,
           lower({cell("join_column_target")}) AS join_column_target,
           lower({cell("final_select_column")}) AS final_select_column,
           {cell("filter_join")} AS filter_join
    FROM join_spec)"""

RESOLVED_SHEETS = f"""(
    SELECT *, first_value(base_table) OVER (PARTITION BY db_name, spec_name ORDER BY spec_row) AS sheet_base,
           count(DISTINCT base_table) OVER (PARTITION BY db_name, spec_name) > 1 AS mixed_base
    FROM {CLEAN_SHEETS})"""


def column_names(columns: Sequence[str] = SHIPMENT_KEYS) -> str:
    """Build a subquery with one ``column_name`` row per column."""
    return f"(SELECT unnest({list(columns)}) AS column_name)"


def key_values(
    relation: str = "fact_shipment_daily", columns: Sequence[str] = SHIPMENT_KEYS
) -> str:
    """Unpivot shipment key columns into ``column_name``, raw ``value`` and normalized ``key_value``."""
    selects = (
        f"SELECT load_date, booked_at, '{column}' AS column_name, {column} AS value, "
        f"{key(column)} AS key_value FROM {relation}"
        for column in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def text_blocks(column: str) -> str:
    """Split a string's UTF-8 bytes into Spark's hash blocks: little-endian words, then sign-extended tail bytes."""

    def byte_at(position: str) -> str:
        return (
            f"('0x' || substr(hex(encode({column})), 2 * ({position}) + 1, 2))::UBIGINT"
        )

    word = " + ".join(
        f"{byte_at(f'4 * i + {offset}')} * {256**offset}" for offset in range(4)
    )
    tail = f"{byte_at('i')} + CASE WHEN {byte_at('i')} >= 128 THEN {0xFFFFFF00} ELSE 0 END::UBIGINT"
    return f"""list_transform(range(strlen({column}) // 4), lambda i: {word})
        || list_transform(range(strlen({column}) // 4 * 4, strlen({column})), lambda i: {tail})"""


def with_hash(relation: str) -> str:
    """Add the signed Murmur3 ``hash`` (seed 42) and its absolute value ``code``, given ``blocks`` and ``bytes``."""

    def multiply32(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::UBIGINT % {2**32})::UBIGINT"

    def rotate_left32(value: str, bits: int) -> str:
        return f"({multiply32(value, 2**bits)} | (({value}) >> {32 - bits}))"

    # The multipliers, rotations and shifts come from 32-bit MurmurHash3.
    mixed_block = multiply32(
        rotate_left32(multiply32("block", 0xCC9E2D51), 15), 0x1B873593
    )
    next_state = multiply32(
        f"{rotate_left32(f'xor(state, {mixed_block})', 13)} * 5 + {0xE6546B64}::UBIGINT",
        1,
    )
    return f"""(
        SELECT *, abs(hash) AS code FROM (
        SELECT *, CASE WHEN bytes IS NULL THEN 42
                       ELSE (xor(h3, h3 >> 16)::BIGINT + {2**31}) % {2**32} - {2**31} END AS hash
        FROM (SELECT *, {multiply32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3
        FROM (SELECT *, {multiply32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2
        FROM (SELECT *, xor(list_reduce(blocks::UBIGINT[], lambda state, block: {next_state}, 42::UBIGINT),
                            bytes::UBIGINT) AS h1
        FROM {relation})))))"""


def with_text_hash(relation: str, column: str = "value") -> str:
    """Add ``hash`` and ``code`` for a string column, hashing each distinct value once."""
    distinct_values = f"""(SELECT text, {text_blocks("text")} AS blocks, strlen(text) AS bytes
        FROM (SELECT DISTINCT {column} AS text FROM unhashed))"""
    return f"""(
        WITH unhashed AS {relation}
        SELECT unhashed.*, hash, code FROM unhashed JOIN {with_hash(distinct_values)} ON {column} IS NOT DISTINCT FROM text)"""


def quartiles(relation: str, group_by: str = "column_name") -> str:
    """Compute profile statistics and skew flags per group from a relation with ``value`` and ``code`` columns."""
    return f"""(
        SELECT *, {SKEWNESS} AS iqr_skewness, {IS_SKEWED} AS is_skewed FROM (
        SELECT {group_by}, count(code) AS n, count(*) - count(value) AS null_count, avg(code) AS mean,
               stddev_samp(code) AS stddev, min(code) AS "min", quantile_disc(code, 0.25) AS p25,
               quantile_disc(code, 0.5) AS p50, quantile_disc(code, 0.75) AS p75, max(code) AS "max"
        FROM {relation} GROUP BY ALL))"""


def profile(
    relation: str, columns: Sequence[str] = SHIPMENT_KEYS, nulls: str = "null_count"
) -> str:
    """Build a full profile query that returns one row per column, even for empty input."""
    return f"""
        SELECT column_name, coalesce(n, 0) AS n, coalesce(null_count, 0) AS {nulls}, mean, stddev, "min",
               p25, p50, p75, "max", iqr_skewness, coalesce(is_skewed, false) AS is_skewed
        FROM {column_names(columns)} LEFT JOIN {quartiles(relation)} USING (column_name)"""
