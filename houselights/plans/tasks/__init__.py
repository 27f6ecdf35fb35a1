"""The two scheduled tasks and the entry point that routes calls to them."""
