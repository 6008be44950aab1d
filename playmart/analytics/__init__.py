"""Session, audience, traffic and song analytics over the staging tables."""
