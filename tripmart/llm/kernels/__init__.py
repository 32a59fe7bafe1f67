"""The array steps that operators run inside tasks, each on a bounded batch of texts."""
