"""Structured Streaming jobs that incrementally update tables as files arrive.

No job uses a watermark, because late events must always be counted. Per-event state is therefore
kept in the output tables, where it can be looked up by bucket, rather than in a state store that
would grow without bound.

Each job checkpoints under its target directory and can be stopped at any time. Micro-batch writes
are idempotent, so retrying after a failure is safe. A job triggers every `interval`, such as
"5 minutes"; without an interval it processes all available data and stops.
"""
