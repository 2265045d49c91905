"""Jobs that run continuously over arriving sales and requests (Structured Streaming)."""
