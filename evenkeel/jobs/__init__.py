"""Jobs that read tables, write results, and can be rerun after an interruption."""
