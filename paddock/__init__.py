"""Incremental lakehouse analytics on motor-racing results, on Spark.

Dated raw feed batches land as files; loaders turn them into typed,
lineage-stamped silver tables (snapshot overwrites for dimensions, keyed
upserts for facts); marts derive joined race results, season standings and
calculated results, recomputing only what each batch touches; reports rank
the dominant drivers and teams of all time or of an era.
"""
