"""Customer segmentation: segments, human-readable personas and the customer map."""
