"""Spark ML estimators and transformers that compose with built-in stages in a `Pipeline` (also called a *chain*)."""
