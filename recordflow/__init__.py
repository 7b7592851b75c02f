"""recordflow: keyed-record stream jobs as Spark DataFrame operators.

A record is a row of a topic dump: ``topic``, ``partition_id``, ``log_offset``,
``created_at``, ``key`` and ``value``.  The library copies, re-cases, tokenizes,
counts, routes and keeps the latest value of such records, on batch tables and
on Structured Streaming, and serializes them to and from their wire form.

Subpackages:

* ``sources``   - declared schemas, table and stream readers, sinks, wire codecs
* ``functions`` - column expressions (word splitting, parity, wire formats)
* ``operators`` - DataFrame operators (map, flat-map, branch, aggregates,
  ordered per-key operators, keyed state, consumer offsets)
* ``plans``     - the end-to-end jobs, each a function of (spark, tables_dir)
* ``streaming`` - the same jobs on Structured Streaming, with checkpoints
"""

__version__ = "0.1.0"
