"""Structured Streaming jobs.

Log records can arrive arbitrarily late or carry future timestamps, so no job uses a watermark, which would
drop valid events. Jobs that need the full history keep their state in a persisted table.
"""
