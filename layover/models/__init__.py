"""Models that are trained on the executors, saved for later scoring, and evaluated on held-out days."""
