"""End-to-end CLI jobs that turn CSV files into predictions and saved models. These jobs print to stdout."""
