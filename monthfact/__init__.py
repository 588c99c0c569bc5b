"""Monthly benefit-payment facts on Spark.

Builds and maintains a month x municipality x inferred-gender fact table from
person-level payment lines: discovers landing files, conforms raw or
pre-aggregated input, rolls payments up with exact decimal totals and a dated
uplift, replaces whole months idempotently in a month-partitioned table,
compacts and Z-order-clusters it, and reports control totals.
"""

__all__ = ["schema"]
