"""Multi-step jobs that record their progress and resume after an interruption."""
