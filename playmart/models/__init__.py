"""Models for recommendations, artist communities, churn, upgrades, traffic and catalog matching."""
