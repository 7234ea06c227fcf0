"""DataFrame transformations that are independent of specific sources and sinks."""
