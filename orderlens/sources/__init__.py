"""Table loading, feed payload parsing and sinks."""
