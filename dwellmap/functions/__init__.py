"""Row-level Spark expressions: geometry, projection, map tags, timestamps and strict JSON."""
