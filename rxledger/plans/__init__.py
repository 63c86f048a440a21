"""Multi-step jobs that write warehouse tables."""
