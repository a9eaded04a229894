"""blotter: incident-report analytics on Spark.

The package turns raw police incident extracts (every column text, as a CSV
reader hands them over) into curated tables and reports: busiest months,
time-of-day splits, victim profiles in the poorest and richest ZIP codes, and
distances from incidents to their assigned and nearest stations.

Layout
------
``sources``    reading the raw tables and CSV extracts, merging extracts
``functions``  column expressions: lenient parsing, day parts, labels, geodesy
``operators``  reusable DataFrame operators: top-n per group, join strategies,
               station matching, frequent-item summaries
``plans``      the reports, as ``DataFrame -> DataFrame`` functions
``jobs``       the reports bound to a folder of tables, ``(spark, folder)``
``streaming``  the same reports kept current as extract files arrive

Every operator is lazy: nothing here creates a session, changes its
configuration or collects a table to the driver.
"""

__all__ = []
