"""Training, persistence and inference for multiclass models."""
