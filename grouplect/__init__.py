"""Find the vocabulary that distinguishes groups of users in a large feed of short posts."""

__version__ = "0.1.0"
