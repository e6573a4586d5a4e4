"""Plan the lookups and staging tables that build a wide table from a join sheet."""
