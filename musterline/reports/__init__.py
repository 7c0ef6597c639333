"""Reports on audience size, overlap, history, giving and journeys."""
