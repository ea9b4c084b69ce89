"""Tillhouse: a retail data warehouse with analytics, built on PySpark.

CSV deliveries are validated and loaded into the shop's nine tables (``ingest``), which feed a dimensional
warehouse (``warehouse``). ``reports``, ``analytics`` and ``learning`` read from either layer.
``plans`` chains the steps into end-to-end jobs; ``streaming`` runs them continuously.
"""

__version__ = "0.1.0"
