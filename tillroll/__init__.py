"""tillroll: receipt analytics on Spark.

Reads shop receipts (nested, decimal-comma JSON), flattens them into typed
purchase lines, labels the lines with prioritised keyword rules, searches them
by (product, store) patterns and publishes silver and gold tables.  Every
operator is a DataFrame -> DataFrame (or Column -> Column) function built on
Spark's own operators, so Catalyst plans and distributes all of the work.
"""

__all__ = ["schemas", "session"]
