"""Column expressions that standardise text, dates, names, addresses and codes.

Every function takes and returns a ``Column`` and uses only built-in Spark
functions, so the work stays inside whole-stage code generation.
"""
