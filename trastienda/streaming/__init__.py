"""Structured Streaming jobs that incrementally update tables as input files arrive.

Late data is never dropped, so no job uses a watermark. Each job can be stopped at any point and
restarted on the same folder without losing or duplicating rows.
"""
