"""Data sources and sinks: table schemas, CSV files, the sales feed and versioned outputs."""
