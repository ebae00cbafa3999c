"""Savings-bond analytics on Spark.

The package cleans raw landing rows of a prize-linked savings-bond business
(customers, contracts, prizes, redemptions, interest-rate payloads), loads
them into a star schema and a BI model, and computes the report tables and
dashboard measures, all as DataFrame jobs.

Layout:

* ``functions``  column expressions (text cleaning, parsing, dates, rates)
* ``sources``    landing tables, CSV, rate payloads, catalog and JDBC I/O
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      end-to-end jobs that read landing data and write tables
* ``streaming``  Structured Streaming ingestion of landing files
"""

AS_OF = "2024-12-31"
