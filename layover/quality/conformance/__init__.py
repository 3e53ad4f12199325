"""Validate landed schedule folders against the GTFS specification before loading.

Each snapshot folder is one *feed*. Its files are parsed into records once, and every check is then a filter,
aggregation or join within the feed. A finding has a ``rule``, a ``severity`` and, where applicable, a file, a
``line`` (the header is line 1), a field and a value.
"""
