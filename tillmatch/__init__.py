"""Sales reconciliation on Spark.

Reconciles a restaurant chain's point-of-sale records, a delivery platform's
order exports and the accounting ledger, per store and day, where the systems
share no reliable order id: orders are paired by rank within each store-day,
and daily variances, order-level audit tables, cancellation lists and coverage
warnings are produced as DataFrames.
"""
