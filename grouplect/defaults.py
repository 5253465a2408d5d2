"""Default analysis settings. Operators that use them accept overrides as parameters."""

# Group assigned to authors missing from the membership table.
DEFAULT_GROUP = 7

# Minimum number of distinct authors for a token to count as frequent.
MIN_USERS = 100

# Top-N limits for the overall and per-group rankings.
TOP_OVERALL = 20
TOP_PER_GROUP = 10
