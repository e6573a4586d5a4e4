"""Dimension lookups shared by the freight jobs. Each factory takes the columns to output."""

from evenkeel.operators.lookups import Lookup


def current_account_lookup(*outputs: str, **options) -> Lookup:
    """Build a lookup for the current version of the payer's account."""
    return Lookup(
        "dim_account",
        "account_no",
        "account_no",
        outputs,
        where="is_current = 'Y'",
        **options
    )


def product_lookup(*outputs: str, **options) -> Lookup:
    """Build a product lookup that includes inactive products."""
    return Lookup("dim_product", "product_code", "product_code", outputs, **options)


def active_product_lookup(*outputs: str, **options) -> Lookup:
    """Build a product lookup restricted to active products."""
    return product_lookup(*outputs, where="is_active = 1", **options)


def depot_lookup(source_column: str, *outputs: str, **options) -> Lookup:
    """Build a depot lookup with ``source_column`` as the join key."""
    return Lookup("dim_depot", source_column, "depot_code", outputs, **options)


def service_lookup(*outputs: str, **options) -> Lookup:
    """Build a lookup for the booked service."""
    return Lookup("dim_service", "service_code", "service_code", outputs, **options)


def promotion_lookup(*outputs: str, **options) -> Lookup:
    """Build a lookup for the promotion code."""
    return Lookup(
        "dim_code",
        "promo_code",
        "code_value",
        outputs,
        where="code_type = 'PROMO'",
        **options
    )


def status_lookup(*outputs: str, **options) -> Lookup:
    """Build a lookup for the status code."""
    return Lookup(
        "dim_code",
        "status_code",
        "code_value",
        outputs,
        where="code_type = 'STATUS'",
        **options
    )
