"""Long-running jobs: the streaming star and its running table counts."""
