"""Jobs that write tables (layers, gate, refreshes, exports) and the per-query entry points."""
