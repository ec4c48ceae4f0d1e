"""Structured Streaming jobs that incrementally update versioned tables as sales files arrive."""
