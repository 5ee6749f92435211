"""Table sources, raw-log readers, output guards and artifact sinks."""
