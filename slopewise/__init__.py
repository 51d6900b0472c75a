"""slopewise: a regression toolkit over Spark DataFrames.

It loads and validates listing feeds and training examples, encodes
categorical and numeric features, does vector arithmetic on array columns,
fits linear models by full-batch, stochastic or momentum descent (for a whole
table or once per key), tunes ridge and lasso pipelines, and reports
predictions, coefficients, residuals and accuracy metrics, all as DataFrames.

Subpackages:

- ``sources``: table readers with declared schemas, deduplication, validation.
- ``functions``: column expressions (vector arithmetic, parsing, splits).
- ``operators``: aggregations, trainers, encoders, models and metrics.
- ``plans``: ready-made jobs of the form ``job(spark, folder) -> DataFrame``.
- ``streaming``: Structured Streaming ingest, scoring and online training.
"""

__version__ = "0.1.0"
