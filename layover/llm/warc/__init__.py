"""Web archives (WARC, ISO 28500) represented as a table of chunks, so no record has to be loaded whole into memory.

Each record spans one or more rows, each with its ``record_id``, a ``chunk_no`` and a size-bounded payload chunk. Rows
from the reader also carry the payload's cumulative size and SHA-1, so the last chunk has those of the full payload.
"""
