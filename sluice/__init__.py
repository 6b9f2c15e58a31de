"""sluice: a Spark toolkit that lands raw records into clean, versioned, tested tables.

Landed pages and report rows are checked against declared schemas, cast and normalized
(``sluice.sources``), written with idempotent write modes (``sluice.operators.writes``),
built into SQL models with data tests and governed metrics (``sluice.plans.models``), and
tracked with watermark and run-log tables (``sluice.plans.runs``, ``sluice.plans.cursors``).
Every step is a DataFrame or Spark SQL plan so Catalyst and the executors do the work.
"""

__version__ = "0.1.0"
