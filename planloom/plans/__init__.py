"""Study plan analytics: contents, readiness, prerequisites and similarity."""
