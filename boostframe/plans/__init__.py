"""Query patterns that stay distributed under heavy key skew."""
