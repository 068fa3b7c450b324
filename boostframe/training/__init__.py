"""Gradient boosting on Spark. Gradients are aggregated per partition, and only the sums are sent over the network."""
