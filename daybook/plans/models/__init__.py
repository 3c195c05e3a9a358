"""Training, scoring and synthetic targets for the risk, high-delay, revenue and signal neural networks."""
