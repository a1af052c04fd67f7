"""mercado: retail-sales analytics on Spark.

Layers: raw text tables -> typed clean tables and quarantine -> a checked,
published model; sales analytics over the clean tables; a streaming
threshold monitor; model features; and data profiling of any tables.
"""
