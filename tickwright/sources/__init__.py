"""I/O for the input datasets, the tick log, the bar stores and stream replay."""
