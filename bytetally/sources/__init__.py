"""Storage I/O: input readers, output tables and the shared scratch directory."""
