"""Spark-native analytics for trading-card-game replay logs.

The package answers questions about opening hands and early draws from
per-game replay exports: when a seven-card hand is worth keeping, how the
land count of the first hand relates to winning, what a late third land
costs, how a land-heavy draw relates to winning, and whether stronger
players mulligan differently.

Layout:

* ``sources``    - reading and validating replay uploads, game facts and the
  card catalogue; writing report tables.
* ``functions``  - Column-level helpers (card-list parsing, flags, bins,
  the normal quantile).
* ``operators``  - DataFrame operators: per-game features, the decision count
  table, the reports built on it, the hand-quality fit and the skill
  regression.
* ``plans``      - whole studies that chain the operators and write their
  report tables.
* ``streaming``  - continuous ingestion and a continuously maintained
  decision table.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
