"""cardlens: card-payment feature engineering, scoring and blending on Spark.

The library turns wide transaction tables (a labelled period and a later scoring
period, plus optional device/identity rows) into model-ready features, trains
cross-validated gradient-boosted classifiers with Spark MLlib, and blends the
score files of many models.  Every operator is a plain function over
``DataFrame`` and ``Column`` objects so that Catalyst sees the whole plan.

Sub-packages:

* ``functions`` - scalar column expressions (time, amount, text parsing, keys).
* ``operators`` - encoders, group statistics, profiling, blending maths,
  cross-validation and the declarative feature-spec runner.
* ``sources``   - table readers, sinks and the warehouse loader.
* ``plans``     - end-to-end jobs (the named queries and feature recipes).
* ``streaming`` - resumable, batch-at-a-time appends into managed tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
