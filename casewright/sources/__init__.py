"""Table I/O: declared schemas, snapshots, shards and load files."""
