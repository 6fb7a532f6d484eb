"""Send requests to live or recorded model endpoints and parse the responses."""
