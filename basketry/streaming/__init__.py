"""Structured Streaming jobs over the purchase topic, and their batch replays."""
