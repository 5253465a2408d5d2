"""Models trained on token usage: groups, tone, topics, token vectors and similar authors."""
