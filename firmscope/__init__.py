"""Spark jobs and reports for a national company registry.

Monthly releases of zipped CSV files are loaded into string-typed staging tables, transformed into
typed marts, aggregated and exported for reporting. Function names are English; column names and
labels keep the registry's Portuguese vocabulary.
"""

__version__ = "0.1.0"
