"""Sales warehouse on Spark.

Raw CRM and ERP feeds are loaded into bronze tables, cleansed into silver
tables and published as a star schema (two dimensions and a sales fact) in
gold.  Analytics, reports and data-quality checks run as DataFrame functions
over those layers, so Catalyst plans every step and the work scales with the
cluster.
"""

DEFAULT_AS_OF = "2026-01-01"
