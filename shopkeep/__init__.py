"""shopkeep: analytics, upkeep and data-quality jobs for an online shop, on Spark.

The package is organised by concern:

* ``shopkeep.schema``     declared tables, enums, keys, checks and defaults
* ``shopkeep.sources``    typed table loading, inline rows, database transfer
* ``shopkeep.functions``  column expressions (repeatable draws, exact money maths, enums)
* ``shopkeep.operators``  generic DataFrame operators (dedup, skew-safe running totals,
                          dense ids, ordered folds, tree walks, checked broadcasts)
* ``shopkeep.plans``      the shop jobs: reports, upkeep, checks, generation, layout
* ``shopkeep.streaming``  Structured Streaming twins of the upkeep jobs
"""

__version__ = "0.1.0"
