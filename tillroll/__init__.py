"""Retail lakehouse analytics on Spark.

Raw till, web-order, stock and master-data feeds are landed as text, cleaned into
typed silver tables, loaded into a star schema, and queried through metric views.
Every step is a DataFrame transformation, so Catalyst plans and Spark executes it.
"""

from datetime import date

DEFAULT_AS_OF = date(2026, 9, 27)

__all__ = ["DEFAULT_AS_OF"]
