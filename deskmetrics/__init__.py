"""Service-desk incident analytics on Spark.

Ticket exports (workbook sheet rows or CSV drops) are loaded into a raw table,
cleaned and classified (priority, SLA outcome, resolution speed, open age),
rolled up into daily KPIs and support-group scorecards, and served to
dashboard and data-quality reports.  Every step is a DataFrame function, so
Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
