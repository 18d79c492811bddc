"""DataFrame-to-DataFrame operators: CDC, lookups, key-value, lake, Protobuf, generators."""
