"""Models trained on historical visits. Each is fitted on one period and applied to the next."""
