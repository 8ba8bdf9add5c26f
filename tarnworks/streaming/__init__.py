"""Structured Streaming jobs that incrementally update stored tables as files land.

By default each job processes all available data and returns, which suits a scheduler. Given a trigger interval such
as ``every="5 minutes"``, it keeps running. No job uses a watermark: late data is never dropped, so the tables
always match what a batch job would compute from all data received.
"""
