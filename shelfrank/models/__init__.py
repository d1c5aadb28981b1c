"""The retrieval and ranking models: their inputs, storage, scoring and training."""
