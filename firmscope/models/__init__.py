"""Models trained on the registry, each with its own evaluation metrics."""
