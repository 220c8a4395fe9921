"""Spark jobs for a restaurant chain's order and support-ticket data.

Raw exports land in a bronze layer, are conformed into silver customer, order,
order-line and ticket tables, and feed gold marts and reports.  Every step is a
DataFrame transformation, so Catalyst plans and Spark runs the work in parallel.
"""

__all__ = ["session"]
