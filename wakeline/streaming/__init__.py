"""Structured Streaming jobs.

No job sets an event-time watermark, because a leaderboard may arrive days late and must still be
processed. By default, a job processes all available data and then returns. If ``every`` is set to
a trigger interval such as ``"5 minutes"``, it immediately returns a query that keeps running.
"""
