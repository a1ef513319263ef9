"""Session settings shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def tune_session(spark: SparkSession) -> None:
    """Session settings the replay jobs rely on.

    Constraint propagation is turned off. It only infers extra filters (such
    as ``IS NOT NULL`` on join keys), so results do not change, but its cost
    grows with the number and size of aliased expressions below a filter: the
    per-game stage aliases about forty card-list and lookup expressions, and
    a filter on top of it (for example on ``cards_seen_by_turn`` output)
    otherwise spends minutes and gigabytes of driver heap in the optimizer.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
