"""Structured Streaming: `live` defines the streaming jobs, and `jobs` replays stored data through them."""
