"""DataFrame -> DataFrame operators: shaping, aggregation, windows, keyed state and HTML tiles."""
