"""Continuous loads with Structured Streaming: staging by change date, and the product dimension."""
