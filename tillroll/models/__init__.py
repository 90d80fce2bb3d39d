"""Models trained on stored sales data, each with evaluation metrics."""
