"""Input sources: capture tables, text file manifests, memberships and targets."""
