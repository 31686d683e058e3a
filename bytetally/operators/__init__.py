"""DataFrame-to-DataFrame transformations, independent of any table name or path."""
