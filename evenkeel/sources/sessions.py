"""Isolated sessions for jobs that need their own configuration. The caller's session is never modified."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def clone_session(
    spark: SparkSession, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session on the same cluster and catalog, copying the caller's config and applying ``overrides``."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **(overrides or {})}.items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame to ``session`` through a global temporary view."""
    view_name = f"moved_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)
