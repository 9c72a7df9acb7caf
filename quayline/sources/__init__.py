"""Data I/O: declared schemas, table readers, stored tables, reports and the shared workspace directory."""
